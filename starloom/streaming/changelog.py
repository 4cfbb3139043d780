"""A stateful stream written as an append-only changelog of updated keys.

A streaming aggregate in ``update`` mode emits, per micro-batch, the keys whose
state changed. ``foreachBatch`` appends those rows, tagged with the batch id, to
a Parquet changelog. Spark replays a batch whose commit was not recorded with
the same input and state, so a replay appends identical rows; the current view
(latest row per key by batch id) is unaffected, so no row is lost or counted
twice. Writes are O(batch), never a rewrite of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources.manifest import is_missing

BATCH_COL = "_batch"


def run_to_changelog(
    updates: DataFrame,
    changelog: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    trigger_available_now: bool = True,
    name: str | None = None,
):
    """Start ``updates`` (a streaming aggregate) writing to ``changelog``.

    ``finish`` shapes each batch's updated keys into output rows (row-local work
    such as parsing belongs here, after the aggregate). With the default trigger the
    query processes everything available, then stops; progress lives in ``checkpoint``
    so the next start resumes where this one ended.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode(
            "append").parquet(changelog)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if name:
        writer = writer.queryName(name)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_view(
    spark: SparkSession, changelog: str, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Latest row per key across the changelog (empty, with ``schema``, before any batch).

    The per-key choice is an aggregate, combined map-side, so a hot key does not
    gather its history in one task.
    """
    cols = [f.name for f in schema.fields]
    rest = [c for c in cols if c not in keys]
    try:
        log = spark.read.parquet(changelog)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], schema)
        raise
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.col(BATCH_COL)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(cols)
