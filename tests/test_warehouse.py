"""Warehouse runs over the smallest exports: all-or-nothing, reruns, recovery."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans.load_run import REJECTED, LOADED, run_warehouse_load, stage_batch
from starloom.plans.model import MissingSources, build_star_schema
from starloom.plans.warehouse import Warehouse
from starloom.sources import read_source_dir
from starloom.specs import WAREHOUSE


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _snapshot(wh):
    return {name: sorted(map(tuple, df.collect())) for name, df in wh.tables().items()}


def test_load_then_rerun_changes_nothing(spark, small, scratch):
    wh = Warehouse(spark, scratch, new=True)
    sources = read_source_dir(spark, small)
    first = run_warehouse_load(wh, sources)
    assert first.outcome == LOADED
    before = _snapshot(wh)
    assert all(before[t.name] for t in WAREHOUSE)
    second = run_warehouse_load(wh, sources)
    assert second.outcome == LOADED
    assert _snapshot(wh) == before
    assert all(n == 0 for n in wh.staged_counts().values())


def test_rejected_batch_changes_nothing_and_next_batch_loads(spark, small, scratch):
    wh = Warehouse(spark, scratch, new=True)
    sources = read_source_dir(spark, small)
    broken = dict(sources, orders=sources["orders"].where(~F.col("order_id").endswith("f")))
    assert run_warehouse_load(wh, broken).outcome == REJECTED
    assert all(n == 0 for n in wh.row_counts().values())
    assert run_warehouse_load(wh, sources).outcome == LOADED
    reference = Warehouse(spark, scratch + "-ref", new=True)
    run_warehouse_load(reference, sources)
    assert _snapshot(wh) == _snapshot(reference)


def test_interrupted_run_publishes_nothing(spark, small, scratch):
    wh = Warehouse(spark, scratch, new=True)
    sources = read_source_dir(spark, small)
    wh.create_tables()
    wh.clear_staging()
    stage_batch(wh, sources)
    assert all(n == 0 for n in wh.row_counts().values())
    # A second process opens the same root and reruns.
    again = Warehouse(spark, scratch)
    assert run_warehouse_load(again, sources).outcome == LOADED
    assert all(n == 0 for n in again.staged_counts().values())


def test_missing_sources_are_all_named(spark, small):
    sources = read_source_dir(spark, small)
    del sources["orders"], sources["sellers"]
    with pytest.raises(MissingSources, match="orders, sellers"):
        build_star_schema(sources)
