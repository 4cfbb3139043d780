"""Reading the nine marketplace exports with their declared schemas, bound by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.frame import conform
from starloom.specs import SOURCES


class MissingColumns(ValueError):
    pass


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast them; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumns(f"missing columns: {', '.join(missing)}")
    return conform(df, schema)


def source_paths(source_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Manifest of logical source name to file path, for exports laid out as ``<stem>.<fmt>``."""
    base = source_dir.rstrip("/")
    return {name: f"{base}/{spec.file_stem}.{fmt}" for name, spec in SOURCES.items()}


def read_source(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one source with its declared schema."""
    schema = SOURCES[name].schema
    if fmt == "csv":
        from starloom.sources.csv import read_csv_table

        return read_csv_table(spark, path, schema, multi_line=SOURCES[name].free_text)
    return bind_by_name(spark.read.format(fmt).load(path), schema)


def read_sources(
    spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read every manifest entry lazily; failures surface when a job first touches the data."""
    return {name: read_source(spark, name, path, fmt) for name, path in paths.items()}


def read_source_dir(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return read_sources(spark, source_paths(source_dir, fmt), fmt)
