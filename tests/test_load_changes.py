"""Loads write and check only what their batch changes, and their change rows tell the whole story."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators import upsert_all
from starloom.plans import load_run
from starloom.plans.load_run import LOADED, REJECTED, integrity_checks, merge_warehouse, run_warehouse_load, stage_batch
from starloom.plans.loads import LOADS, load_into_empty
from starloom.plans.warehouse import Warehouse
from starloom.sources import read_source_dir
from starloom.specs import ORDER_COL, TABLES, WAREHOUSE


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return read_source_dir(spark, os.path.join(data_dir, "sf0.001"))


def by_order(sources, pattern):
    parts = {name: sources[name].where(F.col("order_id").rlike(pattern))
             for name in ("orders", "order_items", "order_payment", "order_review")}
    return dict(sources, **parts)


def rows_of(tables):
    return {name: sorted(map(str, df.select(TABLES[name].columns).collect())) for name, df in tables.items()}


def stored_after(wh, batch):
    """What the whole-table loads make of the stored tables and a batch."""
    return {t.name: LOADS[t.name](wh.table(t.name), batch[t.name]) for t in WAREHOUSE}


def test_a_later_load_writes_only_its_changes(spark, sources, scratch):
    wh = Warehouse(spark, scratch, new=True)
    assert run_warehouse_load(wh, by_order(sources, "[0-9a-e]$")).outcome == LOADED
    before, copy = wh.row_counts(), wh.tables()
    # The second delivery is read from its last row, so addresses and statuses change too.
    late = {name: df.withColumn(ORDER_COL, -F.col(ORDER_COL)) for name, df in by_order(sources, "[ef]$").items()}
    late["customers"] = late["customers"].where("customer_id rlike '[0-3]$'")
    late["geolocation"] = late["geolocation"].limit(0)
    wh.clear_staging()
    stage_batch(wh, late)
    expected = rows_of(stored_after(wh, {t.name: wh.staged(t.stage) for t in WAREHOUSE}))
    geolocation = wh.parts("dim_geolocation")
    result = merge_warehouse(wh)
    assert result.outcome == LOADED
    assert rows_of(wh.tables()) == expected
    assert wh.row_counts() == {name: len(rows) for name, rows in expected.items()}
    assert wh.parts("dim_geolocation") == geolocation
    assert 0 < result.written["fact_order_items"].rows == wh.row_counts()["fact_order_items"] - before["fact_order_items"]

    changes = wh.changes()
    assert {"update", "insert"} == {r[0] for r in changes["dim_orders"].select("change").distinct().collect()}
    assert changes["dim_orders"].where("change = 'update' and changed_columns != array('order_status')").count() == 0
    assert "dim_geolocation" not in changes
    # A copy of the former tables catches up from the changes alone.
    caught_up = {name: upsert_all(df, changes[name], TABLES[name].key) if name in changes else df for name, df in copy.items()}
    assert rows_of(caught_up) == expected
    # Another process sees the same tables, and the same batch changes nothing more.
    again = Warehouse(spark, scratch)
    assert rows_of(again.tables()) == expected
    parts = {name: again.parts(name) for name in TABLES}
    assert run_warehouse_load(again, late).outcome == LOADED
    assert {name: again.parts(name) for name in TABLES} == parts and again.changes() == {}


def test_many_parts_become_one(spark, sources, scratch, monkeypatch):
    monkeypatch.setattr(load_run, "MAX_PARTS", 2)
    wh = Warehouse(spark, scratch, new=True)
    sources = dict(sources, order_review=sources["order_review"].limit(0))  # some are filed on two orders
    for pattern in ("[0-5]$", "[6-9]$", "[a-f]$"):
        assert run_warehouse_load(wh, by_order(sources, pattern)).outcome == LOADED
    assert len(wh.parts("fact_order_items")) == 2
    once = Warehouse(spark, scratch + "-once", new=True)
    run_warehouse_load(once, sources)
    assert rows_of({"fact_order_items": wh.table("fact_order_items")}) == rows_of({"fact_order_items": once.table("fact_order_items")})


def test_changed_rows_are_checked_against_stored_ones(spark, sources, scratch):
    wh = Warehouse(spark, scratch, new=True)
    assert run_warehouse_load(wh, by_order(sources, "[0-7]$")).outcome == LOADED
    before = rows_of(wh.tables())
    late = by_order(sources, "[89]$")
    # Made up: a stored review is filed again on a new order, and some items lose their order.
    stored_review = wh.table("dim_orders_details").select("review_id").first()[0]
    late["order_review"] = late["order_review"].withColumn(
        "review_id", F.when(F.col(ORDER_COL) == late["order_review"].agg(F.min(ORDER_COL)).first()[0], stored_review)
        .otherwise(F.col("review_id")))
    late["orders"] = late["orders"].where("order_id like '%8'")
    result = run_warehouse_load(wh, late)
    assert result.outcome == REJECTED
    assert ("dim_orders_details", "unique", "review_id", 2) in result.merge.checks
    orphans = {table for table, check, _, _ in result.merge.checks if check == "foreign_key"}
    assert {"fact_order_items", "dim_order_payments"} <= orphans
    assert rows_of(wh.tables()) == before

    wh.clear_staging()  # the findings stay
    found = wh.findings(result.merge.run)
    per_check = {(r["table_name"], r["check_name"], r["column_name"]): r["count"]
                 for r in found.groupBy("table_name", "check_name", "column_name").count().collect()}
    assert per_check == {(table, check.replace("not_null", "required"), columns): n
                         for table, check, columns, n in result.merge.checks if check != "batch_not_null"}
    twice = found.where("check_name = 'unique'").collect()
    assert {r["offending_value"] for r in twice} == {stored_review} and {r["in_batch"] for r in twice} == {True, False}
    assert all(json.loads(r["row_data"])["review_id"] == stored_review for r in twice)
    stage_batch(wh, late)
    batch = {t.name: wh.staged(t.stage) for t in WAREHOUSE}
    whole = {tuple(r) for r in integrity_checks(stored_after(wh, batch), batch).collect()}
    assert whole == set(result.merge.checks)


def test_a_missing_value_is_found_with_its_row(spark, sources, scratch):
    wh = Warehouse(spark, scratch, new=True)
    wh.clear_staging()
    stage_batch(wh, {name: df if name == "sellers" else df.limit(0) for name, df in sources.items()})
    # Made up: one staged seller without an id.
    wh.stage({"stage_sellers": wh.staged("stage_sellers").limit(1).withColumn("seller_id", F.lit(None).cast("string"))})
    result = merge_warehouse(wh, count_violations=True)
    assert result.outcome == REJECTED and result.violations["dim_sellers"] == 1
    (row,) = wh.findings(result.run).collect()
    assert tuple(row)[:6] == ("dim_sellers", "required", "seller_id", "", None, True)


def test_sql_tables_show_accepted_loads_only(spark, sources, scratch):
    wh = Warehouse(spark, scratch, new=True, sql_database="default")
    wh.create_tables()
    assert spark.table("default.dim_orders").schema == TABLES["dim_orders"].schema
    assert spark.sql("SELECT * FROM default.dim_orders").count() == 0
    few = dict(by_order(sources, "[0-7]$"), order_review=sources["order_review"].limit(0))
    assert run_warehouse_load(wh, few).outcome == LOADED
    stored = spark.table("default.dim_orders").count()
    assert stored == wh.row_counts()["dim_orders"] > 0
    rest = dict(by_order(sources, "[89]$"), order_review=few["order_review"])
    assert run_warehouse_load(wh, dict(rest, orders=sources["orders"].limit(0))).outcome == REJECTED
    assert spark.table("default.dim_orders").count() == stored
    assert run_warehouse_load(wh, rest).outcome == LOADED
    assert len(wh.parts("dim_orders")) == 2
    assert rows_of({"dim_orders": spark.table("default.dim_orders")}) == rows_of({"dim_orders": wh.table("dim_orders")})


def test_checks_count_all_keys_in_one_shuffle(spark):
    # Made up: ids that differ in case, length or a leading zero only, and one order without a customer.
    ids = ["ab", "AB", "0ab", "00ab", "g1", "", "é"]
    tables = {t.name: spark.createDataFrame([], t.schema) for t in WAREHOUSE}

    def rows(name, values):
        return spark.createDataFrame([{"customer_id": v, "customer_unique_id": v, "order_id": v} for v in values], "customer_id string, "
                                     "customer_unique_id string, order_id string").select(
            *((F.col(f.name) if f.name in ("customer_id", "customer_unique_id", "order_id") else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in TABLES[name].schema))

    tables |= {"dim_customers": rows("dim_customers", [*ids, "AB"]), "dim_orders": rows("dim_orders", [*ids, "aB", None])}
    found = integrity_checks(tables)
    assert {tuple(r) for r in found.collect()} == {
        ("dim_customers", "unique", "customer_id", 2), ("dim_orders", "foreign_key", "customer_id", 1),
        ("dim_orders", "not_null", "order_id", 1)}
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") <= 2  # by key, then by check


def test_a_first_load_joins_nothing(spark, sources):
    for name in ("dim_orders", "dim_orders_details"):
        batch = spark.createDataFrame([], TABLES[name].stage_schema).union(spark.createDataFrame([], TABLES[name].stage_schema))
        assert "Join" not in load_into_empty(spark, name, batch)._jdf.queryExecution().optimizedPlan().toString()
