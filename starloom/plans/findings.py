"""The rows behind each failed check of a rejected load, for whoever has to mend the batch."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.checks import check_unique, key_text, orphan_keys
from starloom.specs import TABLES

FINDINGS_SCHEMA = ("table_name string, check_name string, column_name string, row_key string, "
                   "offending_value string, in_batch boolean, row_data string")


def _failing(tables: Mapping[str, DataFrame], table: str, check: str, columns: list[str]) -> DataFrame:
    df = tables[table]
    if check == "not_null":
        return df.where(F.col(columns[0]).isNull())
    if check == "unique":
        bad = check_unique(df, columns)
    else:
        fk = next(fk for fk in TABLES[table].foreign_keys if fk.column == columns[0])
        bad = orphan_keys(df, fk.column, tables[fk.parent], fk.parent_column)
    return df.join(bad.select(columns), columns, "left_semi")


def failed_rows(tables: Mapping[str, DataFrame], batch: Mapping[str, DataFrame],
                checks: Iterable[tuple[str, str, str, int]]) -> DataFrame | None:
    """One row per failed check and row of the merged tables that fails it; None if no such check failed.

    ``check_name`` is ``unique``, ``required`` or ``foreign_key``; ``in_batch`` tells whether the batch
    holds the row's primary key, and ``row_data`` is the whole row as JSON.
    """
    parts = []
    for table, check, names, _ in checks:
        if check == "batch_not_null":  # a row that the merge left out
            continue
        keys, columns = list(TABLES[table].key), names.split(",")
        held = batch[table].select(*(F.col(k).alias(f"_{k}") for k in keys), F.lit(True).alias("_held")).distinct()
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        parts.append(_failing(tables, table, check, columns).select(TABLES[table].columns).join(held, same, "left").select(
            F.lit(table).alias("table_name"), F.lit("required" if check == "not_null" else check).alias("check_name"),
            F.lit(names).alias("column_name"), key_text(keys).alias("row_key"),
            (F.lit(None) if check == "not_null" else key_text(columns)).cast("string").alias("offending_value"),
            F.col("_held").isNotNull().alias("in_batch"),
            F.to_json(F.struct(*TABLES[table].columns), {"ignoreNullFields": "false"}).alias("row_data")))
    return reduce(DataFrame.union, parts) if parts else None
