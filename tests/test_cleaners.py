"""Cleaners on small hand-made exports, and cleaning twice equals cleaning once."""

from __future__ import annotations

import pytest

from starloom.plans import cleaners as C
from starloom.sources import read_source_dir
from starloom.specs import SOURCES


def frame(spark, source, rows):
    return spark.createDataFrame(rows, SOURCES[source].schema)


def test_geolocation_one_row_per_zip(spark):
    geo = frame(spark, "geolocation", [
        ("1037", 1.0, None, None, "SP", 1),
        ("01037", 3.0, None, "Á", "RJ", 2),
        ("1037", None, None, "b", None, 3),
        (None, 5.0, 5.0, "x", "x", 0),
    ])
    assert [tuple(r) for r in C.clean_geolocation(geo).drop("row_pos").collect()] == [
        ("01037", 2.0, None, "a", "SP")]


def test_geolocation_points_are_not_sorted_before_they_are_added_up(spark, capsys):
    geo = frame(spark, "geolocation", [("1037", 1.0, 2.0, "a", "SP", 1), ("1037", 3.0, None, "b", "SP", 0)])
    cleaned = C.clean_geolocation(geo)
    assert [tuple(r) for r in cleaned.collect()] == [("01037", 2.0, 2.0, "b", "SP", 0)]
    cleaned.explain()
    nearest_to_the_rows = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in nearest_to_the_rows


def test_customers_drop_missing_person_then_keep_first(spark):
    customers = frame(spark, "customers", [
        ("c1", None, "1037", "X", " sp ", 0),
        ("c1", "u1", "1037", " São Paulo ", " sp ", 1),
        ("c1", "u2", "2000", "Other", "rj", 2),
        ("c2", None, "1", "y", "y", 3),
    ])
    got = [tuple(r) for r in C.clean_customers(customers).drop("row_pos").collect()]
    assert got == [("c1", "u1", "01037", "sao paulo", "SP")]


def test_sellers_keep_padding_of_state(spark):
    sellers = frame(spark, "sellers", [("s1", "1037", "Niterói", " sp ", 0)])
    assert tuple(C.clean_sellers(sellers).drop("row_pos").first()) == (
        "s1", "01037", "niteroi", " SP ")


def test_products_median_before_dedup(spark):
    cols = [None] * 6
    products = frame(spark, "products", [
        ("a", "toys", 1.0, *cols, 0),
        ("a", "toys", 9.0, *cols, 1),
        ("b", "toys", None, *cols, 2),
        ("c", None, None, *cols, 3),
    ])
    got = {r["product_id"]: (r["product_category_name"], r["product_name_lenght"])
           for r in C.clean_products(products).collect()}
    assert got == {"a": ("toys", 1.0), "b": ("toys", 5.0), "c": ("unknown", None)}


def test_reviews_first_order_only_and_fixed_text(spark):
    reviews = frame(spark, "order_review", [
        ("r1", "o1", 5, None, " kept \r\n ", "2018-01-06", "2018-01-07 10:00:00", 0),
        ("r1", "o2", 1, "t", "m", "2018-01-06", "2018-01-07", 1),
    ])
    row = C.clean_reviews(reviews).first()
    assert (row["order_id"], row["review_comment_title"], row["review_comment_message"]) == (
        "o1", "no comment provided", " kept \r\n ")


def test_items_drop_missing_order_or_product_only(spark):
    items = frame(spark, "order_items", [
        ("o1", 1, None, "s", "2018-01-06", 1.0, 1.0, 0),
        ("o1", 2, "p", None, "2018-01-06", 1.0, None, 1),
        ("o1", 2, "p", None, "2018-01-06", 1.0, None, 2),
    ])
    got = [(r["order_item_id"], r["seller_id"], r["total_item_cost"])
           for r in C.clean_order_items(items).collect()]
    assert got == [(2, None, None), (2, None, None)]


def test_payments_lower_only(spark):
    pay = frame(spark, "order_payment", [("o", 1, " Credit_Card", 1, 2.0, 0)])
    assert C.clean_payments(pay).first()["payment_type"] == " credit_card"


def test_orders_keep_stale_first_row(spark):
    orders = frame(spark, "orders", [
        ("o1", "c1", "shipped", "2018-01-01 23:00:00", None, None, None, "2018-01-20", 0),
        ("o1", "c1", "delivered", "2018-01-01 23:00:00", None, None, "2018-01-03 01:00:00",
         "2018-01-20", 1),
    ])
    row = C.clean_orders(orders).first()
    assert (row["order_status"], row["delivery_time_days"]) == ("shipped", None)


@pytest.mark.parametrize("step", ["clean_customers", "clean_sellers", "clean_categories",
                                  "clean_payments", "clean_orders", "clean_reviews",
                                  "clean_products"])
def test_cleaning_twice_equals_once(spark, sf001, step):
    source, fn = C.CLEANERS[step]
    once = fn(read_source_dir(spark, sf001)[source])
    twice = fn(once.select(*once.columns))
    assert once.exceptAll(twice.select(once.columns)).count() == 0
    assert twice.count() == once.count()
