"""De-duplication that keeps a defined "first" row per key.

Spark rows have no order and ``dropDuplicates`` keeps an arbitrary row, so the
first row is chosen by an explicit ordering (file order by default). It is an
aggregate, ``min_by(struct(row), ordering)``: map-side partial aggregation cuts
every key, however hot, down to one row per task before the shuffle, so a key
holding a third of the table never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.specs import ORDER_COL


def _ordering(order_by: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = (ORDER_COL,),
) -> DataFrame:
    """Keep the whole first row per key; null keys form one group, like any other value.

    Rows are ranked by ``order_by`` ascending; rows that tie on it must be equal.
    Column order is preserved.
    """
    keys = list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in keys]
    if not rest:
        return df.select(keys).distinct()
    first = F.min_by(F.struct(*rest), _ordering(order_by)).alias("_first")
    out = {c: F.col(c) for c in keys} | {c: F.col("_first")[c].alias(c) for c in rest}
    return df.groupBy(*keys).agg(first).select([out[c] for c in columns])


def distinct_on(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """One row per key before an upsert, chosen by an explicit caller-given order."""
    return keep_first(df, keys, order_by)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct over the selected columns (all columns by default)."""
    return (df.select(list(cols)) if cols else df).distinct()
