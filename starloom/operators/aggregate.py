"""Grouped aggregates: mean, first non-null in file order, exact and approximate median,
and median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.specs import ORDER_COL



def first_non_null(c: str, order_col: str = ORDER_COL) -> Column:
    """First non-null value of ``c`` in file order, as an aggregate expression.

    ``min_by`` skips rows whose ordering is null, so rows with a null value are
    given a null ordering and never win.
    """
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col)))


def group_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean per key over non-null values; rows with a null key are dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*[F.avg(c).alias(c) for c in cols])
    )


def group_first(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order_col: str = ORDER_COL
) -> DataFrame:
    """First non-null value per key, separately for each column."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*[first_non_null(c, order_col).alias(c) for c in cols])
    )


def group_median(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact median per key of each column's non-null values (mean of the middle two).

    Spark's ``median`` keeps a value-to-count map per group and combines it map-side,
    so memory follows the number of distinct values of a measure, not the group size.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.median(c).cast("double").alias(c) for c in cols],
    )


def approx_group_median(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate median per key with a bounded-memory quantile sketch.

    The result is a value of the group whose rank is within ``n / accuracy`` of the middle.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.percentile_approx(c, 0.5, accuracy).cast("double").alias(c) for c in cols],
    )


def impute_group_median(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Fill each null in ``cols`` with the exact median of its row's group.

    A group whose values are all null leaves the null. The per-group medians are a
    small lookup, one row per group.
    """
    medians = group_median(df, keys, cols).select(
        *keys, *[F.col(c).alias(f"_median_{c}") for c in cols]
    )
    joined = df.join(medians, list(keys), "left")
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"_median_{c}")).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )
