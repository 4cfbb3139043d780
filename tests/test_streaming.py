"""Streams give the batch answer whatever the micro-batch size, and resume cleanly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.plans.cleaners import clean_order_items, clean_orders
from starloom.operators import keep_first
from starloom.sources import read_source_dir
from starloom.specs import SOURCES
from starloom.streaming import (
    current_fact_items,
    current_orders,
    current_zip_centroids,
    purchase_times,
    stream_fact_items,
    stream_orders,
    stream_zip_centroids,
)
from starloom.functions import date_key, zip_to_text


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _as_files(df, folder, chunks):
    """Write ``df`` as ``chunks`` files in row_pos order (one write per file)."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy("row_pos")))
    for i in range(1, chunks + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode(
            "append").parquet(folder)


def _run(spark, folder, schema, start, per_trigger):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(folder)
    start(stream).awaitTermination()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("per_trigger", [1, 3, 100])
def test_orders_stream_equals_batch(spark, small, scratch, per_trigger):
    orders = read_source_dir(spark, small)["orders"]
    _as_files(orders, f"{scratch}/in", 5)
    def start(s):
        return stream_orders(s, f"{scratch}/log", f"{scratch}/ckpt")

    _run(spark, f"{scratch}/in", SOURCES["orders"].schema, start, per_trigger)
    _run(spark, f"{scratch}/in", SOURCES["orders"].schema, start, per_trigger)  # nothing new
    got = current_orders(spark, f"{scratch}/log")
    last = orders.groupBy("order_id").agg(F.max_by("order_status", "row_pos").alias("last"))
    expected = clean_orders(orders).drop("row_pos").join(last, "order_id").withColumn(
        "order_status", F.col("last")).drop("last").select(got.columns)
    assert _rows(got) == _rows(expected)


def test_fact_stream_resumes_without_loss_or_repeat(spark, small, scratch):
    src = read_source_dir(spark, small)
    purchase_times(clean_orders(src["orders"])).write.parquet(f"{scratch}/purchases")
    purchases = spark.read.parquet(f"{scratch}/purchases")
    items = src["order_items"]
    def start(s):
        return stream_fact_items(s, purchases, f"{scratch}/log", f"{scratch}/ckpt")

    first_half = items.where(F.col("row_pos") < 150)
    _as_files(first_half, f"{scratch}/in", 2)
    _run(spark, f"{scratch}/in", SOURCES["order_items"].schema, start, 1)
    _as_files(items.where(F.col("row_pos") >= 150), f"{scratch}/in", 2)
    _run(spark, f"{scratch}/in", SOURCES["order_items"].schema, start, 1)
    got = current_fact_items(spark, f"{scratch}/log")
    expected = (keep_first(clean_order_items(items), ["order_id", "order_item_id"])
                .join(purchases, "order_id", "left")
                .withColumn("review_id", F.lit(None).cast("string"))
                .withColumn("date_key", date_key("order_purchase_timestamp"))
                .select(got.columns))
    assert _rows(got) == _rows(expected)


def test_zip_stream_equals_one_shot_aggregate(spark, small, scratch):
    geo = read_source_dir(spark, small)["geolocation"]
    _as_files(geo, f"{scratch}/in", 4)
    def start(s):
        return stream_zip_centroids(s, f"{scratch}/log", f"{scratch}/ckpt")

    _run(spark, f"{scratch}/in", SOURCES["geolocation"].schema, start, 1)
    got = {r["zip"]: r for r in current_zip_centroids(spark, f"{scratch}/log").collect()}
    z = zip_to_text("geolocation_zip_code_prefix")
    expected = (geo.select(z.alias("zip"), "geolocation_lat", "geolocation_lng")
                .where("zip IS NOT NULL").groupBy("zip")
                .agg(F.count(F.lit(1)).alias("points"), F.avg("geolocation_lat").alias("lat"),
                     F.avg("geolocation_lng").alias("lng")).collect())
    assert len(got) == len(expected)
    for r in expected:
        g = got[r["zip"]]
        assert g["points"] == r["points"]
        for c in ("lat", "lng"):
            assert (g[c] is None and r[c] is None) or g[c] == pytest.approx(r[c], rel=1e-12)
