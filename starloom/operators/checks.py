"""Integrity checks: repeated keys, nulls in required columns, orphan foreign keys.

Each check is an aggregate first, so a hot key or a third of a table sharing one
foreign-key value is combined map-side and never sent whole to one task. Row-level
flags (for counting the rows that fail any check) join the table only against the
small sets of offending key values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F




def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows (rows with a null key column are ignored).

    Columns: the key columns and ``row_count``.
    """
    keys = list(keys)
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null count of every listed column, zero included. Columns: ``column_name``, ``null_rows``."""
    counts = df.agg(*[
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(c) for c in cols
    ])
    return counts.unpivot([], list(cols), "column_name", "null_rows").select(
        "column_name", F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows")
    )


def orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Non-null child values no parent row holds, with the rows holding each.

    Columns: ``column`` and ``rows``.
    """
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).alias(column)).distinct()
    return per_value.join(parents, column, "left_anti")


def check_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """One row: ``orphan_rows`` and ``orphan_keys`` (distinct orphan values)."""
    return orphan_keys(child, column, parent, parent_column).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    )


def failing_rows(
    df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    required: Sequence[str],
    foreign_keys: Sequence[tuple[str, DataFrame, str]],
) -> DataFrame:
    """Rows of ``df`` failing any check: a repeated key (all its rows), a null required
    column, or an orphan foreign key. Each row counts once however many checks it fails."""
    flagged = df
    flags = []
    for i, ks in enumerate(key_sets):
        bad = check_unique(df, ks).select(*ks, F.lit(True).alias(f"_dup{i}"))
        flagged = flagged.join(bad, list(ks), "left")
        flags.append(F.col(f"_dup{i}").isNotNull())
    for i, (col, parent, parent_col) in enumerate(foreign_keys):
        bad = orphan_keys(df, col, parent, parent_col).select(col, F.lit(True).alias(f"_fk{i}"))
        flagged = flagged.join(bad, col, "left")
        flags.append(F.col(f"_fk{i}").isNotNull())
    flags += [F.col(c).isNull() for c in required]
    if not flags:
        return df.limit(0)
    return flagged.where(reduce(lambda a, b: a | b, flags)).select(df.columns)


def key_text(keys: Sequence[str]):
    """Key values as text joined by ``|``, for reports that mix key shapes."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
