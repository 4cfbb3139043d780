"""Reports follow their source files."""

from __future__ import annotations

import os
import shutil

from starloom.jobs.warehouse_jobs import loaded_warehouse, payment_type_mix
from starloom.sources import source_paths


def test_report_after_a_source_changed(spark, data_dir, scratch):
    folder = scratch.replace("file:", "") + "/exports"
    os.makedirs(folder)
    paths = source_paths(folder)
    for name, path in source_paths(os.path.join(data_dir, "sf0.001")).items():
        shutil.copyfile(path, paths[name])
    before = payment_type_mix(spark, folder).collect()
    assert loaded_warehouse(spark, folder) is loaded_warehouse(spark, folder)
    payments = next(path for name, path in paths.items() if "payment" in name)
    fewer = spark.read.parquet(payments).toPandas().query("payment_type != 'boleto'")
    fewer.to_parquet(payments, index=False)
    after = payment_type_mix(spark, folder).collect()
    assert "boleto" in {r["payment_type"] for r in before}
    assert {r["payment_type"] for r in after} == {r["payment_type"] for r in before} - {"boleto"}
