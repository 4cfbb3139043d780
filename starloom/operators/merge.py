"""Keyed merges of a batch into a stored table, as set operations.

None of them deletes rows or keeps history. Each returns the whole table after
the merge, in the target's columns; callers write it as a new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import keep_first
from starloom.specs import ORDER_COL


def _shape(batch: DataFrame, target: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in target.schema.fields}
    return batch.select([F.col(c).cast(types[c]).alias(c) for c in target.columns])


def insert_if_absent(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] | None = (ORDER_COL,),
) -> DataFrame:
    """Insert keys the target does not hold; stored rows win.

    Repeated keys within the batch collapse to their first row by ``order_by``
    (pass ``None`` when the batch is already unique on ``keys``).
    """
    keys = list(keys)
    fresh = keep_first(batch, keys, order_by) if order_by is not None else batch
    new = fresh.join(target.select(keys), keys, "left_anti")
    return target.unionByName(_shape(new, target))


def upsert_all(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert unseen keys and overwrite every other column of known keys, even with null.

    ``batch`` must hold each key once (see ``check_unique``).
    """
    keys = list(keys)
    kept = target.join(batch.select(keys), keys, "left_anti")
    return kept.unionByName(_shape(batch, target))


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
) -> DataFrame:
    """Insert unseen keys whole; on a known key overwrite only ``update`` (nulls included).

    One full outer join with presence flags; ``coalesce`` would wrongly ignore incoming nulls.
    """
    keys = list(keys)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = _shape(batch, target).withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, keys, "full_outer")
    in_batch = F.col("b._in_batch").isNotNull()
    in_target = F.col("t._in_target").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update:
            cols.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(cols)
