"""Cleaning jobs over whole exports: the nine cleaners, the scalar rules they apply,
the product medians, key de-duplication and per-step counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import ascii_fold, city_key, elapsed_days, zip_to_text
from starloom.operators import approx_group_median, group_median, impute_group_median, keep_first
from starloom.plans import cleaners as C
from starloom.plans.cleaners import UNKNOWN_CATEGORY
from starloom.sources import read_source, source_paths
from starloom.specs import ORDER_COL, ORDER_TIMESTAMPS, PRODUCT_MEASURES


def _source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, name, source_paths(source_dir)[name])


def _without_order(df: DataFrame) -> DataFrame:
    return df.drop(ORDER_COL, "lookup_row_pos")


# ------------------------------------------------------------ scalar rules

CITY_COLUMNS = [("customers", "customer_city"), ("sellers", "seller_city"),
                ("geolocation", "geolocation_city")]
ZIP_COLUMNS = [("customers", "customer_zip_code_prefix"),
               ("sellers", "seller_zip_code_prefix"),
               ("geolocation", "geolocation_zip_code_prefix")]


def _distinct_values(spark, source_dir, columns, alias) -> DataFrame:
    parts = [_source(spark, source_dir, s).select(F.col(c).alias(alias)) for s, c in columns]
    return reduce(DataFrame.union, parts).where(F.col(alias).isNotNull()).distinct()


def ascii_fold_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw city spelling with its ASCII fold and its city key.

    Cities are few compared with rows, so the Python-side decomposition runs once per
    distinct spelling.
    """
    raw = _distinct_values(spark, source_dir, CITY_COLUMNS, "raw_city")
    return raw.select("raw_city", ascii_fold("raw_city").alias("folded"),
                      city_key("raw_city").alias("city"))


def zip_to_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw zip prefix and its five-digit text."""
    raw = _distinct_values(spark, source_dir, ZIP_COLUMNS, "raw_zip")
    return raw.select("raw_zip", zip_to_text("raw_zip").alias("zip"))


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five order timestamps parsed on every raw order row."""
    orders = C.parse_order_timestamps(_source(spark, source_dir, "orders"))
    return orders.select(ORDER_COL, *ORDER_TIMESTAMPS)


def elapsed_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole days purchase-to-delivery and estimate-to-delivery on every raw order row."""
    orders = C.parse_order_timestamps(_source(spark, source_dir, "orders"))
    return orders.select(
        ORDER_COL,
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("delivery_time_days"),
        elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date")
        .alias("days_past_estimate"),
    )


# --------------------------------------------------------------- cleaners

def _cleaner_job(step: str):
    source, fn = C.CLEANERS[step]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _without_order(fn(_source(spark, source_dir, source)))

    job.__name__ = step
    job.__doc__ = f"{fn.__doc__}\n\nRuns over every row of the ``{source}`` export."
    return job


clean_geolocation = _cleaner_job("clean_geolocation")
clean_customers = _cleaner_job("clean_customers")
clean_products = _cleaner_job("clean_products")
clean_sellers = _cleaner_job("clean_sellers")
clean_reviews = _cleaner_job("clean_reviews")
clean_payments = _cleaner_job("clean_payments")
clean_order_items = _cleaner_job("clean_order_items")
clean_orders = _cleaner_job("clean_orders")
clean_categories = _cleaner_job("clean_categories")


# ------------------------------------------------------ product measures

def _categorised_products(spark, source_dir) -> DataFrame:
    products = _source(spark, source_dir, "products")
    return products.withColumn(
        "product_category_name",
        F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY)))


def group_median_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median of each product measure per category, over all rows."""
    return group_median(_categorised_products(spark, source_dir),
                        ["product_category_name"], PRODUCT_MEASURES)


def approx_category_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median per measure and category (bounded memory for huge groups)."""
    return approx_group_median(_categorised_products(spark, source_dir),
                               ["product_category_name"], PRODUCT_MEASURES)


def impute_group_median_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw product row with missing measures filled by its category's median."""
    filled = impute_group_median(_categorised_products(spark, source_dir),
                                 ["product_category_name"], PRODUCT_MEASURES)
    return filled.select(ORDER_COL, "product_category_name", *PRODUCT_MEASURES)


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole first row (lowest ``row_pos``) of each order item key."""
    items = _source(spark, source_dir, "order_items")
    return keep_first(items, ["order_id", "order_item_id"])


# ---------------------------------------------------------- step counts

def _step_key(step: str, raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """The input keys a step's input rows carry, as columns of ``raw``."""
    if step == "clean_geolocation":
        z = "geolocation_zip_code_prefix"
        return raw.withColumn(z, zip_to_text(z)), [z]
    if step == "clean_categories":
        return C.clean_categories(raw), ["product_category_name"]
    keys = {
        "clean_customers": ["customer_id"],
        "clean_products": ["product_id"],
        "clean_sellers": ["seller_id"],
        "clean_reviews": ["review_id"],
        "clean_payments": ["order_id", "payment_sequential"],
        "clean_order_items": ["order_id", "order_item_id"],
        "clean_orders": ["order_id"],
    }[step]
    return raw, keys


def _step_frames(spark, source_dir):
    for step, (source, fn) in C.CLEANERS.items():
        raw = _source(spark, source_dir, source)
        keyed, keys = _step_key(step, raw)
        yield step, raw, keyed, keys, fn(raw)


def step_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, rows out and distinct non-null input keys for each cleaner."""
    parts = []
    for step, raw, keyed, keys, out in _step_frames(spark, source_dir):
        parts.append(_side_by_side(
            step,
            keyed.agg(F.count(F.lit(1)).alias("rows_in"),
                      F.count_distinct(*keys).alias("keys_in")),
            out.agg(F.count(F.lit(1)).alias("rows_out")),
        ))
    return _combine(parts, ["rows_in", "rows_out", "keys_in"])


def _side_by_side(step: str, *aggs: DataFrame) -> DataFrame:
    """One-row aggregates of one step, as rows of a long (step, name, value) table."""
    longs = [a.unpivot([], a.columns, "name", "value") for a in aggs]
    return reduce(DataFrame.union, longs).select(F.lit(step).alias("step"), "name", "value")


def _combine(parts: list[DataFrame], names: list[str]) -> DataFrame:
    long = reduce(DataFrame.union, parts)
    return long.groupBy("step").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).cast("long").alias(n)
          for n in names])


# Below this estimate a step's keys are counted exactly (the estimate's error is a few
# percent, so every true count under 1,000 lands below it).
EXACT_BELOW = 1500


def approx_step_counts(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """As ``step_row_counts`` with a HyperLogLog estimate of the input keys.

    Small key sets are counted exactly in a second pass over just those steps.
    """
    frames = list(_step_frames(spark, source_dir))
    parts = []
    for step, raw, keyed, keys, out in frames:
        key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
        nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        parts.append(_side_by_side(
            step,
            keyed.agg(F.count(F.lit(1)).alias("rows_in"),
                      F.approx_count_distinct(F.when(nonnull, key), rsd).alias("approx")),
            out.agg(F.count(F.lit(1)).alias("rows_out")),
        ))
    estimates = {r["step"]: r for r in
                 _combine(parts, ["rows_in", "rows_out", "approx"]).collect()}
    rows = []
    for step, raw, keyed, keys, out in frames:
        est = estimates[step]
        keys_in = est["approx"]
        if keys_in < EXACT_BELOW:
            keys_in = keyed.agg(F.count_distinct(*keys)).first()[0]
        rows.append((step, est["rows_in"], est["rows_out"], int(keys_in)))
    return spark.createDataFrame(
        rows, "step string, rows_in bigint, rows_out bigint, approx_keys_in bigint")

