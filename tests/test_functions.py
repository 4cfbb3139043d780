"""Column rules on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    ascii_fold,
    calendar_parts,
    city_key,
    date_key,
    elapsed_days,
    is_weekend,
    lower_stripped,
    normalise_state,
    parse_timestamp,
    strip_whitespace,
    zip_to_text,
)


def _one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ascii_fold_decomposes_and_drops_non_ascii(spark):
    values = [" São Paulo ", "4º", "d´oeste", "Straße", "ﬁm", "東京", None]
    assert _one_col(spark, values, ascii_fold) == [
        " Sao Paulo ", "4o", "d oeste", "Strae", "fim", "", None]


def test_city_key_folds_strips_and_lowers(spark):
    values = [" São Paulo ", "BRASÍLIA", "Niterói ", "goiânia ", "東京", None, "\tItu "]
    assert _one_col(spark, values, city_key) == [
        "sao paulo", "brasilia", "niteroi", "goiania", "", None, "itu"]


def test_strip_whitespace_matches_python_strip(spark):
    values = ["  x 　", "\x1cy\x1f", " a b ", "​z"]
    assert _one_col(spark, values, strip_whitespace) == [v.strip() for v in values]


def test_state_and_lookup_names(spark):
    assert _one_col(spark, [" sp ", "Df", None], normalise_state) == ["SP", "DF", None]
    assert _one_col(spark, [" Casa_Jardim ", "TOYS"], lower_stripped) == ["casa_jardim", "toys"]


def test_zip_rule(spark):
    values = ["1037", "01037", "123456", None, "7", "12a4", ""]
    assert _one_col(spark, values, zip_to_text) == [
        "01037", "01037", "123456", None, "00007", "12a4", ""]


def test_parse_timestamp_layouts(spark):
    values = ["2018-01-06", "2018-01-06T10:00:00", "2018-01-06 10:00:00.123456", None]
    assert _one_col(spark, values, parse_timestamp) == [
        dt.datetime(2018, 1, 6), dt.datetime(2018, 1, 6, 10),
        dt.datetime(2018, 1, 6, 10, 0, 0, 123456), None]


def test_parse_timestamp_fails_on_junk(spark):
    with pytest.raises(Exception, match="ISO 8601"):
        _one_col(spark, ["junk"], parse_timestamp)


def test_parse_timestamp_fails_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="ISO 8601"):
            _one_col(spark, ["2018-13-45"], parse_timestamp)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_elapsed_days_floors(spark):
    rows = [
        (dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1)),
        (dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 2, 10)),
        (dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 1, 9)),
        (dt.datetime(2018, 1, 1, 10), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [0, 1, -1, None]


def test_calendar_keys(spark):
    days = [dt.datetime(2018, 1, d, 15) for d in (5, 6, 7, 8)]
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "t timestamp_ntz")
    parts = calendar_parts("t")
    got = df.select(date_key("t"), is_weekend("t"), parts["day"], parts["month"],
                    parts["year"]).collect()
    assert [r[0] for r in got] == [20180105, 20180106, 20180107, 20180108, None]
    assert [r[1] for r in got] == [False, True, True, False, None]
    assert tuple(got[0][2:]) == (5, 1, 2018)
