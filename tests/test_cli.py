"""The command line loads a warehouse that a later command reads back."""

from __future__ import annotations

import os

from starloom.__main__ import main
from starloom.plans.warehouse import Warehouse
from starloom.sources import source_paths


def test_load_then_report(spark, data_dir, scratch, capsys):
    sources = os.path.join(data_dir, "sf0.001")
    assert main(["extract", sources]) == 0
    assert main(["load", sources, f"{scratch}/wh"]) == 0
    assert main(["report", "payment_type_mix", f"{scratch}/wh"]) == 0
    out = capsys.readouterr().out
    assert "total" in out and "loaded" in out and "value_share" in out


def test_plain_csv_exports_load_like_parquet(spark, data_dir, scratch, capsys):
    sources, landing = os.path.join(data_dir, "sf0.001"), scratch.replace("file:", "") + "/landing"
    os.makedirs(landing)
    plain = source_paths(landing, "csv")
    plain["orders"] = f"{landing}/renamed.csv"
    for name, path in source_paths(sources).items():
        spark.read.parquet(path).toPandas().sort_values("row_pos").drop(columns="row_pos").to_csv(plain[name], index=False)
    assert main(["load", sources, f"{scratch}/a"]) == 0
    assert main(["--format", "csv", "--source", f"orders={plain['orders']}", "load", landing, f"{scratch}/b"]) == 0
    a, b = (Warehouse(spark, f"{scratch}/{x}").tables() for x in "ab")
    for name in a:
        assert sorted(map(repr, a[name].collect())) == sorted(map(repr, b[name].collect())), name
    assert main(["sql", f"{scratch}/b", "select count(*) as n_products from dim_products"]) == 0
    assert "n_products" in capsys.readouterr().out
