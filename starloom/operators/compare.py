"""Comparing two versions of a table as multisets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import unpacked_sql
from starloom.operators.checks import key_text
from starloom.operators.frame import pack_ids, unpack_ids


def _row_digest(df: DataFrame) -> Column:
    """The same for rows that are equal in all columns (of plain types), null only equal to null.

    The length before each text keeps cells apart."""
    cells = []
    for c, kind in df.dtypes:
        text = (F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string")  # -0.0 equals 0.0
        cells.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.md5(F.concat(*cells))).alias("_row")


def multiset_difference(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row: ``rows_first``, ``rows_second`` and ``changed_rows`` (rows present in one
    version and not the other, compared on all columns, repeats counted).

    Both versions are tagged and grouped on a 128-bit digest of every column at once, so the
    comparison is one aggregation and long texts aren't shuffled.
    """
    tagged = first.select(_row_digest(first), F.lit(1).alias("_in_first")).union(
        second.select(first.columns).select(_row_digest(first), F.lit(0).alias("_in_first")))
    per_row = tagged.groupBy("_row").agg(
        F.sum("_in_first").alias("a"), F.sum(1 - F.col("_in_first")).alias("b"))
    return per_row.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("rows_first"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("rows_second"),
        F.coalesce(F.sum(F.abs(F.col("a") - F.col("b"))), F.lit(0)).cast("long")
        .alias("changed_rows"),
    )


def cell_differences(first: DataFrame, second: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The cells in which two versions of a table differ, for the keys that both hold.

    Columns: ``row_key`` (key values joined by ``|``), ``column_name``, ``first_value`` and
    ``second_value``, the last two as text. Null equals null only.
    """
    keys = list(keys)
    others = [c for c in first.columns if c not in keys]
    first, second = pack_ids(first), pack_ids(second.select(first.columns))
    packed = {c for c, kind in first.dtypes if kind == "binary" and c.endswith("_id")}

    def text(side: str, c: str) -> Column:
        return (F.expr(unpacked_sql(f"{side}.{c}")) if c in packed else F.col(f"{side}.{c}")).cast("string")

    both = first.select(*keys, F.struct(*others).alias("a")).join(second.select(*keys, F.struct(*others).alias("b")), keys)
    cells = F.array_compact(F.array(*(
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.struct(
            F.lit(c).alias("column_name"), text("a", c).alias("first_value"),
            text("b", c).alias("second_value"))) for c in others)))
    return unpack_ids(both.select(*keys, F.explode(cells).alias("c"))).select(key_text(keys).alias("row_key"), "c.*")
