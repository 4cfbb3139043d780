"""Projection helpers: conform to a schema, drop rows with null keys, pack ids for a shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.text import packed_sql, unpacked_sql


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Shape rows to a target schema: bind by name, cast, and fill unlisted columns with null."""
    current = df.schema
    if [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    have = set(current.fieldNames())
    return df.select([
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the listed columns under new names (``{old: new}``), in the given order."""
    return df.select([F.col(old).alias(new) for old, new in mapping.items()])


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls of each listed column with a literal."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def drop_null_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row if any listed column is null."""
    return df.dropna(how="any", subset=list(cols))


def cast_columns(df: DataFrame, cols: Iterable[str], type_name: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(type_name) for c in cols})


def pack_ids(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Turn text columns named ``*_id`` into bytes, except those to ``keep``.

    Equal ids stay equal, so rows can be grouped and joined by them. Ids of hex digits fill most
    of a shuffled row, and take half the bytes this way.
    """
    return df.withColumns({c: F.expr(packed_sql(c)) for c, kind in df.dtypes
                           if kind == "string" and c.endswith("_id") and c not in keep})


def unpack_ids(df: DataFrame) -> DataFrame:
    """Turn the columns packed by ``pack_ids`` back into text."""
    return df.withColumns({c: F.expr(unpacked_sql(c)) for c, kind in df.dtypes if kind == "binary" and c.endswith("_id")})
