"""Extraction of a whole manifest with a status per source.

A missing, empty or unreadable source is reported and left out; the others still
load. A source counts as loaded only after every row has been parsed: the status
job hashes every declared column, so a lazy scan cannot hide a bad row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_source

STATUS_SCHEMA = "source string, status string, row_count bigint"
REASON_SCHEMA = f"{STATUS_SCHEMA}, reason string"


@dataclass
class Extracted:
    tables: dict[str, DataFrame]
    status: list[tuple[str, str, int]]
    reasons: dict[str, str]  # why a source wasn't loaded, with its path

    def reason_frame(self, spark: SparkSession) -> DataFrame:
        """Status, rows and reason of every source; the reason is null for loaded ones."""
        return spark.createDataFrame([(*row, self.reasons.get(row[0])) for row in self.status], REASON_SCHEMA)

    def status_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.status, STATUS_SCHEMA)


def is_missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def _message(err: Exception) -> str:
    """What a failure says, with the message of the error that caused it."""
    lines = [line.strip() for line in str(err).splitlines() if line.strip()]
    causes = [line.removeprefix("Caused by: ") for line in lines if line.startswith("Caused by: ")]
    return "; ".join(dict.fromkeys(lines[:1] + causes[-1:]))


def extract_sources(
    spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet"
) -> Extracted:
    tables: dict[str, DataFrame] = {}
    status: list[tuple[str, str, int]] = []
    reasons: dict[str, str] = {}
    for name, path in paths.items():
        try:
            df = read_source(spark, name, path, fmt)
            row = df.agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(F.hash(*df.columns).cast("long") % 2).alias("parsed"),
            ).first()
        except Exception as err:  # reported per source; the others still load
            missing = is_missing(err)
            reasons[name] = f"{path}: " + ("no such file or folder" if missing else _message(err))
            status.append((name, "missing" if missing else "error", 0))
            continue
        n = int(row["n"])
        if n:
            tables[name] = df
        else:
            reasons[name] = f"{path}: no rows"
        status.append((name, "loaded" if n else "empty", n))
    return Extracted(tables, status, reasons)
