"""Bulk export of warehouse tables to a relational database over JDBC.

Rows are appended in batched multi-row inserts (5,000 rows a batch by default),
bound by column name: the target table must already exist with those columns,
or Spark creates it from the DataFrame's schema. Every task writes its own
partition and commits it, so the export is not one transaction.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

DEFAULT_BATCH_ROWS = 5000


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    writers: int | None = None,
) -> None:
    """Append ``df`` to ``table``; ``writers`` caps concurrent connections."""
    if writers is not None:
        df = df.coalesce(writers)
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .options(**dict(properties or {}))
        .mode("append")
        .save()
    )


def export_tables(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> list[tuple[str, int]]:
    """Append each table to a same-named database table; returns rows written per table."""
    written = []
    for name, df in tables.items():
        export_table(df, url, name, properties, batch_rows)
        written.append((name, df.count()))
    return written
