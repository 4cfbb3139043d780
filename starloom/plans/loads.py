"""How each warehouse table takes a staged batch.

Every load is ``(stored table, staged batch) -> table after the merge``. Dimension
policies differ per table, as the warehouse promises its readers:

- dates, zip centroids, translations, payments and fact rows are insert-only:
  a stored key never changes;
- products and sellers are overwritten whole (even with null);
- customers get a new address but keep their person id;
- orders only get their new status;
- reviews are upserted per (review, order) pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import distinct_on, insert_if_absent, upsert_all, upsert_columns
from starloom.operators.frame import pack_ids, unpack_ids
from starloom.plans.warehouse import CHANGE, CHANGED_COLUMNS, INSERT, UPDATE
from starloom.specs import ORDER_COL, TABLES

Load = Callable[[DataFrame, DataFrame], DataFrame]


def load_dim_date(target: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per day; a new day takes the batch's earliest timestamp of that day."""
    return insert_if_absent(target, batch, ["date_key"], order_by=["order_date"])


def load_dim_geolocation(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored zips are never refreshed."""
    return insert_if_absent(target, batch, ["geolocation_zip_code_prefix"])


def load_dim_product_name(target: DataFrame, batch: DataFrame) -> DataFrame:
    """A stored translation is kept; a new name takes its first translation in batch order."""
    return insert_if_absent(target, batch, ["product_category_name"])


def load_dim_products(target: DataFrame, batch: DataFrame) -> DataFrame:
    """One batch row per product (first in order, then by lookup row), overwriting all
    attributes of a known product."""
    one = distinct_on(batch, ["product_id"], [ORDER_COL, "lookup_row_pos"])
    return upsert_all(target, one, ["product_id"])


def load_dim_customers(target: DataFrame, batch: DataFrame) -> DataFrame:
    one = distinct_on(batch, ["customer_id"], [ORDER_COL])
    return upsert_columns(
        target, one, ["customer_id"],
        ["customer_zip_code_prefix", "customer_city", "customer_state"],
    )


def load_dim_sellers(target: DataFrame, batch: DataFrame) -> DataFrame:
    one = distinct_on(batch, ["seller_id"], [ORDER_COL])
    return upsert_all(target, one, ["seller_id"])


def load_dim_orders(target: DataFrame, batch: DataFrame) -> DataFrame:
    """New orders whole; a known order takes only the new status."""
    return upsert_columns(target, batch, ["order_id"], ["order_status"])


def load_dim_reviews(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert per (review_id, order_id). A review id already stored on another order is
    inserted as a new pair and left for the uniqueness check to reject."""
    typed = batch.withColumn("review_score", F.col("review_score").cast("int"))
    return upsert_all(target, typed, ["review_id", "order_id"])


def load_dim_payments(target: DataFrame, batch: DataFrame) -> DataFrame:
    return insert_if_absent(target, batch, ["order_id", "payment_sequential"])


def load_fact_order_items(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new (order, item) keys, first batch row each; a stored item keeps its price."""
    return insert_if_absent(target, batch, ["order_id", "order_item_id"])


LOADS: dict[str, Load] = {
    "dim_date": load_dim_date,
    "dim_geolocation": load_dim_geolocation,
    "dim_product_name": load_dim_product_name,
    "dim_products": load_dim_products,
    "dim_customers": load_dim_customers,
    "dim_sellers": load_dim_sellers,
    "dim_orders": load_dim_orders,
    "dim_orders_details": load_dim_reviews,
    "dim_order_payments": load_dim_payments,
    "fact_order_items": load_fact_order_items,
}

assert set(LOADS) == set(TABLES)

# Tables whose loads take a batch's rows as they are, since cleaning leaves one per key.
NOT_SHUFFLED = {"dim_orders", "dim_orders_details"}


# Columns that a load overwrites in a stored row with the same key; other tables only take new keys.
OVERWRITTEN: dict[str, list[str]] = {
    "dim_products": [c for c in TABLES["dim_products"].columns if c != "product_id"],
    "dim_customers": ["customer_zip_code_prefix", "customer_city", "customer_state"],
    "dim_sellers": [c for c in TABLES["dim_sellers"].columns if c != "seller_id"],
    "dim_orders": ["order_status"],
    "dim_orders_details": [c for c in TABLES["dim_orders_details"].columns if c not in ("review_id", "order_id")],
}


def load_changes(table: str, stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The rows that a load adds to ``stored`` (None: nothing yet) or changes in it, with their
    values after it.

    The table's columns are followed by ``change``, ``changed_columns`` and ``part``, the part
    that holds the row's former version. Only the keys of the stored table are compared with the
    batch; whole rows are read where the load may overwrite some columns, for matching keys.
    """
    spec, overwritten = TABLES[table], OVERWRITTEN.get(table, [])
    incoming = load_into_empty(batch.sparkSession, table, batch, keep=() if stored is None else spec.key)
    if stored is None:
        return incoming.select("*", F.lit(INSERT).alias(CHANGE), *(
            F.lit(None).cast(kind).alias(c) for c, kind in ((CHANGED_COLUMNS, "array<string>"), ("part", "string"))))
    keys = list(spec.key)
    part = F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)/[^/]+$", 1)
    old = F.struct(part.alias("part"), *(spec.columns if overwritten else []))
    matching = stored.select(*keys, old.alias("old")).join(incoming.select(keys), keys, "left_semi")
    both = incoming.join(matching, keys, "left")
    is_new = F.col("old").isNull()
    if not overwritten:
        return both.where(is_new).select(*spec.columns, F.lit(INSERT).alias(CHANGE),
                                         F.lit(None).cast("array<string>").alias(CHANGED_COLUMNS), "old.part")
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in overwritten)))
    values = [c if c in keys or c in overwritten else F.when(is_new, F.col(c)).otherwise(F.col(f"old.{c}")).alias(c)
              for c in spec.columns]
    return (both.withColumn(CHANGED_COLUMNS, F.when(~is_new, differing)).where(is_new | (F.size(CHANGED_COLUMNS) > 0))
            .select(*values, F.when(is_new, INSERT).otherwise(UPDATE).alias(CHANGE), CHANGED_COLUMNS, "old.part"))


def load_into_empty(spark, table: str, batch: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The table a load gives when nothing is stored yet.

    Ids are packed while rows are shuffled, except in the columns to ``keep``, by which the caller joins the result.
    """
    # Spark leaves out a join with a table that a condition empties, and with it the shuffle.
    empty = spark.createDataFrame([], TABLES[table].schema).where(F.lit(False))
    if table in NOT_SHUFFLED:
        return LOADS[table](empty, batch)
    return unpack_ids(LOADS[table](pack_ids(empty, keep), pack_ids(batch, keep)))
