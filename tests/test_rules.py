"""Edge cases of the text and time rules, sources and rankings."""

from __future__ import annotations

import os

import pytest

from starloom.functions import parse_timestamp, zip_to_text
from starloom.jobs import modelling
from starloom.plans.model import MissingSources


@pytest.mark.parametrize("text", ["2018-1-6", "2018-01-06 1:2:3", "2018-01-06 10:00:00 UTC", " 2018-01-06", "2018-01-06\n", ""])
def test_text_that_is_not_iso_8601_fails(spark, text):
    with pytest.raises(Exception, match="not an ISO 8601 timestamp"):
        spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t")).collect()


def test_iso_8601_layouts(spark):
    texts = ["2022-05-01 13:04:05", "2022-05-01T13:04:05", "2022-05-01 13:04:05.123456", "2022-05-01", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").cast("string")).collect()
    assert [r[0] for r in got] == ["2022-05-01 13:04:05", "2022-05-01 13:04:05", "2022-05-01 13:04:05.123456",
                                   "2022-05-01 00:00:00", None]


def test_zip_with_a_line_break_is_unchanged(spark):
    got = spark.createDataFrame([("103\n",), ("103",)], "z string").select(zip_to_text("z")).collect()
    assert [r[0] for r in got] == ["103\n", "00103"]


def test_all_missing_sources_are_named(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name.startswith("shop_") and name not in ("shop_orders.parquet", "shop_sellers.parquet"):
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    with pytest.raises(MissingSources, match="orders, sellers"):
        modelling.build_star_schema(spark, str(tmp_path))
