"""Address versions, set-aside rows and cell differences on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.compare import cell_differences
from starloom.plans.history import customer_addresses
from starloom.plans.quarantine import is_malformed, malformed_values, split_malformed


def test_an_address_that_returns_is_a_new_version(spark):
    rows = [("c", None, "1", "x", "SP", 0), ("c", "p", "1037", "São Paulo", "sp", 1), ("c", "p", "01037", "sao paulo ", "SP", 2),
            ("c", "q", "20000", "Rio", "RJ", 3), ("c", "p", "1037", "São Paulo", "SP", 4), ("c", "p", "1037", "São Paulo", "SP", 4),
            ("d", "r", None, None, None, 5), ("d", "r", None, None, None, 6), ("e", None, "1", "x", "SP", 7)]
    customers = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                            "customer_city string, customer_state string, row_pos long")
    got = customer_addresses(customers.repartition(3)).orderBy("customer_id", "version").collect()
    assert [tuple(r) for r in got] == [
        ("c", 1, "p", "01037", "sao paulo", "SP", 1, 3, False),
        ("c", 2, "p", "20000", "rio", "RJ", 3, 4, False),
        ("c", 3, "p", "01037", "sao paulo", "SP", 4, None, True),
        ("d", 1, "r", None, None, None, 5, None, True)]


@pytest.mark.parametrize("text, bad", [
    (None, False), ("2022-05-01", False), ("2022-05-01 23:59:59", False), ("2022-05-01T00:00:00.123456", False),
    ("", True), (" 2022-05-01", True), ("2022-05-01\n", True), ("2022-5-1", True), ("2022-02-30", True), ("2022-05-01 24:00:00", True),
    ("2022-05-01 10:00", True), ("2022-05-01 10:00:00 UTC", True), ("2022-05-01 10:00:00.1234567", True), ("yesterday", True)])
def test_malformed_timestamps(spark, text, bad):
    assert spark.createDataFrame([(text,)], "t string").select(is_malformed("t")).first()[0] is bad


def test_no_row_is_lost_or_on_both_sides(spark):
    rows = [(1, "2022-05-01", None), (2, "x", "y"), (3, None, ""), (4, None, None)]
    df = spark.createDataFrame(rows, "row_pos long, a string, b string")
    parts = split_malformed(df, ["a", "b"])
    assert sorted(map(tuple, parts.good.collect())) == [rows[0], rows[3]]
    assert sorted(map(tuple, parts.bad.collect())) == [rows[1], rows[2]]
    assert sorted(map(tuple, malformed_values("s", parts.bad, ["a", "b"]).collect())) == [
        ("s", 2, "a", "x"), ("s", 2, "b", "y"), ("s", 3, "b", "")]


def test_differing_cells(spark):
    kind = "k string, n long, x double, y string"
    first = spark.createDataFrame([("a", 1, 1.5, None), ("a", 2, None, "same"), ("only", 1, 0.0, "")], kind)
    second = first.where("k = 'a'").withColumn("x", F.lit(2.5)).withColumn("y", F.coalesce("y", F.lit("now")))
    assert sorted(map(tuple, cell_differences(first, second, ["k", "n"]).collect()), key=str) == [
        ("a|1", "x", "1.5", "2.5"), ("a|1", "y", None, "now"), ("a|2", "x", None, "2.5")]


def test_differing_ids_are_reported_as_text(spark):
    schema = "order_id string, seller_id string"  # made-up ids
    first = spark.createDataFrame([("0a", "ff"), ("0b", None), ("x", "1c")], schema)
    second = spark.createDataFrame([("0a", "FF"), ("0b", "0d"), ("x", "1c")], schema)
    assert sorted(map(tuple, cell_differences(first, second, ["order_id"]).collect())) == [
        ("0a", "seller_id", "ff", "FF"), ("0b", "seller_id", None, "0d")]
