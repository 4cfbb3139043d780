"""Warehouse tables kept current from streams of export rows.

Each stream is reduced by a keyed streaming aggregate whose state is exactly
what the batch load keeps per key, so the final table is the same whatever the
micro-batch sizes:

- orders: first row per order (by ``row_pos``) and the status of its last row;
- fact items: first kept row per (order, item) key;
- zip centroids: point count and coordinate means per zip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import date_key, elapsed_days, parse_timestamp, zip_to_text
from starloom.specs import FACT_SCHEMA, ORDER_COL, ORDER_TIMESTAMPS, ORDERS_SCHEMA
from starloom.specs import schema as make_schema
from starloom.specs import D, L, S
from starloom.streaming.changelog import current_view, run_to_changelog

ZIP_CENTROID_SCHEMA = make_schema(("zip", S), ("points", L), ("lat", D), ("lng", D))


# ----------------------------------------------------------------- orders

def order_updates(orders: DataFrame) -> DataFrame:
    """Per order: its first row (lowest ``row_pos``) and the status of its last row."""
    first_cols = ["customer_id", "order_status", *ORDER_TIMESTAMPS, ORDER_COL]
    return orders.groupBy("order_id").agg(
        F.min_by(F.struct(*first_cols), F.col(ORDER_COL)).alias("first"),
        F.max_by(F.col("order_status"), F.col(ORDER_COL)).alias("last_status"),
    )


def finish_orders(updates: DataFrame) -> DataFrame:
    """Clean the first row of each updated order and give it the latest status."""
    row = updates.select(
        "order_id", F.col("first.customer_id").alias("customer_id"),
        F.col("last_status").alias("order_status"),
        *[parse_timestamp(F.col(f"first.{c}")).alias(c) for c in ORDER_TIMESTAMPS])
    return row.withColumn(
        "delivery_time_days",
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date"))


def stream_orders(orders_stream: DataFrame, changelog: str, checkpoint: str):
    return run_to_changelog(order_updates(orders_stream), changelog, checkpoint, finish_orders)


def current_orders(spark: SparkSession, changelog: str) -> DataFrame:
    return current_view(spark, changelog, ["order_id"], ORDERS_SCHEMA)


# ------------------------------------------------------------- fact items

def purchase_times(orders_clean: DataFrame) -> DataFrame:
    """The static side of the item stream: each order's purchase time."""
    return orders_clean.select("order_id", "order_purchase_timestamp")


def item_updates(items_stream: DataFrame, purchases: DataFrame) -> DataFrame:
    """Cleaned items joined to their order's purchase time, first kept row per key.

    ``purchases`` should be a written table (not a plan over raw orders), so each
    micro-batch joins against stored rows instead of recomputing them.
    """
    kept = items_stream.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    enriched = kept.join(purchases, "order_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_cost"),
        "order_purchase_timestamp", ORDER_COL)
    rest = ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
            "total_item_cost", "order_purchase_timestamp", ORDER_COL]
    return enriched.groupBy("order_id", "order_item_id").agg(
        F.min_by(F.struct(*rest), F.col(ORDER_COL)).alias("first"))


def finish_items(updates: DataFrame) -> DataFrame:
    return updates.select(
        "order_id", "order_item_id", "first.product_id", "first.seller_id",
        F.lit(None).cast("string").alias("review_id"), "first.shipping_limit_date",
        "first.price", "first.freight_value", "first.total_item_cost",
        "first.order_purchase_timestamp",
        date_key("first.order_purchase_timestamp").alias("date_key"))


def stream_fact_items(items_stream: DataFrame, purchases: DataFrame, changelog: str,
                      checkpoint: str):
    return run_to_changelog(item_updates(items_stream, purchases), changelog, checkpoint,
                            finish_items)


def current_fact_items(spark: SparkSession, changelog: str) -> DataFrame:
    return current_view(spark, changelog, ["order_id", "order_item_id"], FACT_SCHEMA)


# ---------------------------------------------------------- zip centroids

def zip_updates(geo_stream: DataFrame) -> DataFrame:
    """Points and mean coordinates per zip (zip rule applied; null zips ignored)."""
    z = zip_to_text("geolocation_zip_code_prefix")
    return (
        geo_stream.select(z.alias("zip"), "geolocation_lat", "geolocation_lng")
        .where(F.col("zip").isNotNull())
        .groupBy("zip")
        .agg(F.count(F.lit(1)).alias("points"),
             F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))
    )


def stream_zip_centroids(geo_stream: DataFrame, changelog: str, checkpoint: str):
    return run_to_changelog(zip_updates(geo_stream), changelog, checkpoint)


def current_zip_centroids(spark: SparkSession, changelog: str) -> DataFrame:
    return current_view(spark, changelog, ["zip"], ZIP_CENTROID_SCHEMA)
