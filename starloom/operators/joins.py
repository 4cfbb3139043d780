"""The two joins of the model: a lookup (usually a small side) and a
many-to-one join of a large child onto its parent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(df: DataFrame, lookup: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Left join onto a lookup; unmatched rows get nulls, a key listed twice gives two rows.

    The planner broadcasts the lookup if its bytes allow it and otherwise shuffles both
    sides (adaptive execution splits skewed partitions).
    """
    return df.join(lookup, on, "left")


def many_to_one_join(
    child: DataFrame, parent: DataFrame, on: Sequence[str] | str, columns: Sequence[str]
) -> DataFrame:
    """Left join a child onto one parent row per key, taking only ``columns`` from it.

    Both sides may be large, so the strategy is left to the planner and adaptive execution.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return child.join(parent.select(*keys, *columns), keys, "left")
