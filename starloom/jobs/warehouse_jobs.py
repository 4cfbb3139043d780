"""Warehouse jobs: the end-to-end load, its report, staging, extraction and backfill,
plus the reports over a loaded warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import key_text
from starloom.operators.compare import cell_differences, multiset_difference
from starloom.plans import analytics
from starloom.plans.cleaners import clean_order_items, clean_orders, clean_reviews
from starloom.plans.history import customer_addresses
from starloom.plans.load_run import (
    LoadRun,
    load_report as report_frame,
    merge_warehouse,
    run_frame,
    run_warehouse_load as run_load,
    stage_batch,
)
from starloom.plans.model import build_star_schema
from starloom.plans.quarantine import TIMESTAMP_COLUMNS, malformed_values, split_malformed
from starloom.plans.warehouse import Warehouse
from starloom.session import new_work_dir
from starloom.sources import extract_sources as extract, read_source, read_source_dir, read_sources, source_paths
from starloom.specs import ORDER_COL, SOURCES, TABLES, WAREHOUSE

# The last warehouse loaded in this session from each (application, source folder), with the
# state its files had. Reports share one load until a file changes.
_LOADED: dict[tuple[str, str], tuple[frozenset, tuple[Warehouse, LoadRun]]] = {}


def load_fresh(spark: SparkSession, source_dir: str) -> tuple[Warehouse, LoadRun]:
    """Load every source row into a new, empty warehouse below the work root."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), new=True)
    return wh, run_load(wh, read_source_dir(spark, source_dir))


def _file_states(spark: SparkSession, source_dir: str) -> frozenset:
    """Path, time of change and length of every source file; their contents aren't read."""
    files = spark.read.format("binaryFile").load(list(source_paths(source_dir).values()))
    return frozenset(map(tuple, files.select("path", "modificationTime", "length").collect()))


def loaded_warehouse(spark: SparkSession, source_dir: str) -> tuple[Warehouse, LoadRun]:
    key, state = (spark.sparkContext.applicationId, source_dir), _file_states(spark, source_dir)
    if key not in _LOADED or _LOADED[key][0] != state:
        _LOADED[key] = state, load_fresh(spark, source_dir)
    return _LOADED[key][1]


def run_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the nine sources, clean, model, stage, merge, check and publish; rows and
    outcome per warehouse table."""
    _, run = load_fresh(spark, source_dir)
    return run_frame(spark, run)


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows staged, rows stored, outcome and seconds per table of a full load, with a total."""
    _, run = load_fresh(spark, source_dir)
    return report_frame(spark, run)


def clear_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging row counts after a successful load: every staging table is empty."""
    wh, _ = load_fresh(spark, source_dir)
    counts = wh.staged_counts()
    return spark.createDataFrame([(t.stage, counts[t.stage]) for t in WAREHOUSE],
                                 "table_name string, row_count bigint")


def stage_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the modelled tables to empty staging twice; rows and outcome per table."""
    wh = Warehouse(spark, new_work_dir(spark, "staging"), new=True)
    wh.create_tables()
    sources = read_source_dir(spark, source_dir)
    ok = {t.stage: True for t in WAREHOUSE}
    for _ in range(2):
        results = wh.stage(build_star_schema(sources))
        for name, r in results.items():
            ok[name] = ok[name] and r.ok
    counts = wh.staged_counts()
    return spark.createDataFrame([(t.stage, counts[t.stage], ok[t.stage]) for t in WAREHOUSE],
                                 "table_name string, row_count bigint, ok boolean")


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and row count of every manifest source; failures don't stop the others."""
    return extract(spark, source_paths(source_dir)).status_frame(spark)


def rerun_same_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all rows into an empty warehouse, load them again, and compare every table."""
    wh = Warehouse(spark, new_work_dir(spark, "rerun"), new=True)
    sources = read_source_dir(spark, source_dir)
    run_load(wh, sources)
    # Each table reads the folder of the run that was current, so this snapshot stays
    # the first run's warehouse (empty tables if that run was rejected).
    first = wh.tables()
    run_load(wh, sources)
    second = wh.tables()
    per_table = [
        multiset_difference(first[t.name], second[t.name]).select(
            F.lit(t.name).alias("table_name"), "rows_first", "rows_second", "changed_rows")
        for t in WAREHOUSE
    ]
    return reduce(DataFrame.union, per_table)


def load_files(spark: SparkSession, paths: Mapping[str, str], fmt: str) -> DataFrame:
    """Load exports of any format into an empty warehouse, each from the file its caller names:
    rows, nulls (over all columns) and outcome per warehouse table."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), new=True)
    run = run_load(wh, read_sources(spark, paths, fmt))
    nulls = [wh.table(name).agg(F.lit(name).alias("table_name"), F.coalesce(F.sum(
        sum((F.col(c).isNull().cast("int") for c in spec.columns), F.lit(0))), F.lit(0)).cast("long").alias("null_values"))
        for name, spec in TABLES.items()]
    return run_frame(spark, run).join(reduce(DataFrame.union, nulls), "table_name").select(
        "table_name", "row_count", "null_values", "outcome")


def change_report(wh: Warehouse) -> DataFrame:
    """One row per warehouse row that the latest load added or changed: table_name, row_key,
    change, and the changed columns of an update."""
    empty = wh.spark.createDataFrame([], "table_name string, row_key string, change string, changed_columns string")
    return reduce(DataFrame.union, [df.select(
        F.lit(name).alias("table_name"), key_text(TABLES[name].key).alias("row_key"), "change",
        F.array_join("changed_columns", ",").alias("changed_columns")) for name, df in wh.changes().items()], empty)


def publish_sql_tables(spark: SparkSession, source_dir: str, database: str = "default") -> DataFrame:
    """Load every source row, publish the ten tables under their names in ``database``, and
    describe them from there: each column's place, type and filled rows."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), new=True, sql_database=database)
    run_load(wh, read_source_dir(spark, source_dir))
    described = []
    for name in TABLES:
        df = spark.table(f"{database}.{name}")
        columns = F.array(*(F.struct(
            F.lit(c).alias("column_name"), F.lit(place).cast("int").alias("column_position"), F.lit(kind).alias("data_type"),
            F.col("row_count"), F.col(f"n{place}").alias("filled_rows")) for place, (c, kind) in enumerate(df.dtypes, 1)))
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), *(F.count(c).alias(f"n{i}") for i, c in enumerate(df.columns, 1)))
        described.append(counts.select(F.lit(name).alias("table_name"), F.explode(columns).alias("c")).select("table_name", "c.*"))
    return reduce(DataFrame.union, described)


RECONCILED = ["dim_orders", "fact_order_items", "dim_customers", "dim_sellers", "dim_products"]


def reconcile_with_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells of the loaded warehouse that the exports correct in a later row.

    A load keeps the first row of each key. The same load of the exports in reversed order
    keeps the last one, so the cells in which both warehouses differ are outdated.
    """
    stored, _ = loaded_warehouse(spark, source_dir)
    sources = read_source_dir(spark, source_dir)
    latest = Warehouse(spark, new_work_dir(spark, "latest"), new=True)
    run_load(latest, {name: df if name == "category" else df.withColumn(ORDER_COL, -F.col(ORDER_COL))
                      for name, df in sources.items()})
    return reduce(DataFrame.union, [
        cell_differences(stored.table(name), latest.table(name), TABLES[name].key).select(
            F.lit(name).alias("table_name"), "row_key", "column_name", F.col("first_value").alias("stored_value"),
            F.col("second_value").alias("latest_value")) for name in RECONCILED])


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every address each customer has had, as versions in file order."""
    return customer_addresses(read_source_dir(spark, source_dir)["customers"])


# The second delivery's files, and how their rows are cleaned.
RESENT = {
    "orders": ("shop_resent_orders", clean_orders),
    "order_items": ("shop_resent_order_items", clean_order_items),
    "order_review": ("shop_resent_reviews", clean_reviews),
}


def quarantine_malformed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the re-sent orders, items and reviews, setting aside rows with a malformed timestamp.

    The rows set aside are stored as given, the others cleaned; the result names each bad value.
    """
    work = new_work_dir(spark, "quarantine")
    found = []
    for name, (stem, clean) in RESENT.items():
        columns = TIMESTAMP_COLUMNS[name]
        rows = split_malformed(read_source(spark, name, f"{source_dir.rstrip('/')}/{stem}.parquet"), columns)
        clean(rows.good).write.parquet(f"{work}/cleaned/{name}")
        rows.bad.write.parquet(f"{work}/set_aside/{name}")
        found.append(malformed_values(name, spark.read.schema(rows.bad.schema).parquet(f"{work}/set_aside/{name}"), columns))
    return reduce(DataFrame.union, found)


# --------------------------------------------------------------- backfill

def month_batches(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Tag the order-driven sources with their order's purchase month (``YYYY-MM``).

    The month is that of the order's cleaned purchase time (first row per order).
    """
    months = clean_orders(sources["orders"]).select(
        "order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("batch_month"),
        "customer_id")
    by_order = months.select("order_id", "batch_month")
    by_customer = months.select("customer_id", "batch_month").distinct()
    return {
        "orders": sources["orders"].join(by_order, "order_id"),
        "customers": sources["customers"].join(by_customer, "customer_id"),
        "order_items": sources["order_items"].join(by_order, "order_id"),
        "order_payment": sources["order_payment"].join(by_order, "order_id"),
        "order_review": sources["order_review"].join(by_order, "order_id"),
    }


ORDER_DRIVEN_STAGES = {"stage_date", "stage_customers", "stage_orders", "stage_orders_details",
                       "stage_order_payments", "stage_order_items"}
BACKFILL_SCHEMA = "batch_month string, table_name string, row_count bigint, outcome string"


def backfill_by_month(
    spark: SparkSession, wh: Warehouse, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Load month by month, each month an all-or-nothing load onto the previous result.

    The tagged order-driven sources are written once, partitioned by month, so each
    month's batch reads only its own partition. The first month also carries every
    product, seller, category and location row. A rejected month changes nothing and
    the next month follows.
    """
    tagged_root = f"{wh.root}/_backfill_sources"
    for name, df in month_batches(sources).items():
        cols = [f.name for f in SOURCES[name].schema.fields] + ["batch_month"]
        df.select(cols).write.partitionBy("batch_month").parquet(f"{tagged_root}/{name}")
    tagged = {name: spark.read.parquet(f"{tagged_root}/{name}")
              for name in month_batches(sources)}
    months = sorted(r[0] for r in tagged["orders"].select("batch_month").distinct().collect()
                    if r[0] is not None)
    wh.create_tables()
    rows = []
    for i, month in enumerate(months):
        batch = {name: df.where(F.col("batch_month") == month).drop("batch_month")
                 for name, df in tagged.items()}
        for name in ("products", "sellers", "category", "geolocation"):
            batch[name] = sources[name] if i == 0 else sources[name].limit(0)
        wh.ensure_empty_staging()
        # After the first month only the order-driven tables receive rows; the others
        # stay empty in staging, so the merge keeps them where they are.
        stage_batch(wh, batch, None if i == 0 else ORDER_DRIVEN_STAGES)
        result = merge_warehouse(wh)
        counts = wh.row_counts()
        rows += [(month, t.name, counts[t.name], result.outcome) for t in WAREHOUSE]
    return spark.createDataFrame(rows, BACKFILL_SCHEMA)


def incremental_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill an empty warehouse from the exports, one purchase month at a time."""
    wh = Warehouse(spark, new_work_dir(spark, "backfill"), new=True)
    return backfill_by_month(spark, wh, read_source_dir(spark, source_dir))


# ---------------------------------------------------------------- reports

def _report_job(name: str):
    fn = analytics.REPORTS[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        wh, _ = loaded_warehouse(spark, source_dir)
        return fn(wh.tables())

    job.__name__ = name
    job.__doc__ = f"{fn.__doc__}\n\nOver the warehouse loaded from every row of the exports."
    return job


monthly_weekend_revenue = _report_job("monthly_weekend_revenue")
revenue_by_category_month = _report_job("revenue_by_category_month")
top_sellers_by_revenue = _report_job("top_sellers_by_revenue")
delivery_days_by_state = _report_job("delivery_days_by_state")
late_delivery_share_by_month = _report_job("late_delivery_share_by_month")
payment_type_mix = _report_job("payment_type_mix")
review_score_by_category = _report_job("review_score_by_category")
repeat_customer_share = _report_job("repeat_customer_share")
average_order_value_by_month = _report_job("average_order_value_by_month")
freight_share_by_seller_state = _report_job("freight_share_by_seller_state")
seller_delivery_performance = _report_job("seller_delivery_performance")
customer_state_revenue = _report_job("customer_state_revenue")
build_order_mart = _report_job("build_order_mart")
freight_by_distance = _report_job("freight_by_distance")
customer_cohort_retention = _report_job("customer_cohort_retention")

