"""Month-by-month backfill over three purchase months of the smallest exports."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from starloom.jobs.warehouse_jobs import backfill_by_month
from starloom.plans.load_run import run_warehouse_load
from starloom.plans.warehouse import Warehouse
from starloom.sources import read_source_dir
from starloom.specs import WAREHOUSE


def test_backfill_carries_the_warehouse_from_month_to_month(spark, data_dir, scratch):
    sources = read_source_dir(spark, os.path.join(data_dir, "sf0.001"))
    months = F.substring("order_purchase_timestamp", 1, 7)
    sources["orders"] = sources["orders"].where(months.isin("2021-03", "2021-04", "2021-05"))
    wh = Warehouse(spark, scratch, new=True)
    rows = backfill_by_month(spark, wh, sources).collect()
    by_month = defaultdict(dict)
    outcome = {}
    for r in rows:
        by_month[r["batch_month"]][r["table_name"]] = r["row_count"]
        outcome[r["batch_month"]] = r["outcome"]
    assert sorted(by_month) == ["2021-03", "2021-04", "2021-05"]
    assert all(len(tables) == len(WAREHOUSE) for tables in by_month.values())
    previous = {t.name: 0 for t in WAREHOUSE}
    for month in sorted(by_month):
        counts = by_month[month]
        if outcome[month] == "rejected":
            assert counts == previous
        else:
            assert all(counts[t] >= previous[t] for t in counts)
        previous = counts
    # Dimensions without month batches arrive whole with the first month.
    first = by_month["2021-03"]
    assert first["dim_product_name"] > 0 and first["dim_geolocation"] > 0
    if all(o == "loaded" for o in outcome.values()):
        # Loading the same three months at once stores the same orders and items.
        kept = sources["orders"].select("order_id").distinct()
        people = sources["orders"].select("customer_id").distinct()
        together = dict(sources)
        for name in ("order_items", "order_payment", "order_review"):
            together[name] = sources[name].join(kept, "order_id", "left_semi")
        together["customers"] = sources["customers"].join(people, "customer_id", "left_semi")
        once = Warehouse(spark, scratch + "-once", new=True)
        assert run_warehouse_load(once, together).outcome == "loaded"
        final = by_month["2021-05"]
        counts = once.row_counts()
        assert final["dim_orders"] == counts["dim_orders"]
        assert final["fact_order_items"] == counts["fact_order_items"]
