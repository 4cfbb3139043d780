"""Modelling and pre-merge check jobs over whole exports."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import check_foreign_key, check_not_null, check_unique
from starloom.operators.checks import key_text
from starloom.plans import cleaners as C
from starloom.plans import model as M
from starloom.sources import read_source_dir
from starloom.sources.manifest import is_missing
from starloom.sources.tables import read_source, source_paths
from starloom.specs import TABLES, WAREHOUSE


def staged_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The ten staged tables; fails with the names of all sources that are absent."""
    found = {}
    for name, path in source_paths(source_dir).items():
        try:
            found[name] = read_source(spark, name, path)
        except AnalysisException as err:
            if not is_missing(err):
                raise
    return M.build_star_schema(found)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged date dimension: one row per distinct purchase timestamp."""
    return M.build_dim_date(C.clean_orders(read_source_dir(spark, source_dir)["orders"]))


def build_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged product dimension: cleaned products with their English category name."""
    src = read_source_dir(spark, source_dir)
    products = M.build_dim_products(C.clean_products(src["products"]),
                                    C.clean_categories(src["category"]))
    return products.select(TABLES["dim_products"].columns)


def build_fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged fact: cleaned items with their order's purchase time and day key."""
    src = read_source_dir(spark, source_dir)
    fact = M.build_fact_order_items(C.clean_order_items(src["order_items"]),
                                    C.clean_orders(src["orders"]))
    return fact.select(TABLES["fact_order_items"].columns)


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the ten staged tables (counted in one job)."""
    tables = staged_tables(spark, source_dir)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.union, counts)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by two or more staged rows, for every primary and unique key."""
    tables = staged_tables(spark, source_dir)
    parts = []
    for spec in WAREHOUSE:
        for ks in spec.key_sets:
            parts.append(check_unique(tables[spec.stage], ks).select(
                F.lit(spec.stage).alias("table_name"),
                F.lit(",".join(ks)).alias("key_columns"),
                key_text(ks).alias("key_value"),
                "row_count"))
    return reduce(DataFrame.union, parts)


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null rows of each column the warehouse requires, in the staged tables."""
    tables = staged_tables(spark, source_dir)
    parts = [
        check_not_null(tables[spec.stage], spec.required_columns).select(
            F.lit(spec.stage).alias("table_name"), "column_name", "null_rows")
        for spec in WAREHOUSE
    ]
    return reduce(DataFrame.union, parts)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and orphan values for each of the seven foreign keys, in staging."""
    tables = staged_tables(spark, source_dir)
    parts = []
    for spec in WAREHOUSE:
        for fk in spec.foreign_keys:
            parent = TABLES[fk.parent].stage
            parts.append(check_foreign_key(
                tables[spec.stage], fk.column, tables[parent], fk.parent_column
            ).select(
                F.lit(spec.stage).alias("child_table"), F.lit(fk.column).alias("child_column"),
                F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.union, parts)

