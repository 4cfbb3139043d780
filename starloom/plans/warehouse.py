"""Warehouse and staging tables on plain Parquet, published all or nothing.

Parquet has no multi-table transaction and Spark cannot overwrite a table it is
reading, so every merge writes the rows it adds or changes to the folder of a new
*run*, checks them there, and only then appends one row to the publish log. A table
is the rows of all folders (its *parts*) that the latest log row lists for it. A run
that is rejected or stopped half-way is never in the log, so it is invisible; the
previous warehouse stays current.

Staging works the same way: clearing staging starts a new, empty *generation*
(one row in the staging log), and appends go to the current generation. Nothing
is deleted; old runs and generations can be removed by retention housekeeping.

Layout under ``root``::

    _log/published/   one JSON row per published run (id, time, row counts, parts of each table)
    _log/staging/     one JSON row per staging generation
    runs/<run>/<table>/            Parquet: the rows that the run adds or changes
    runs/<run>/<table>-kept/       Parquet: unchanged rows of older parts it replaces
    findings/<run>/                Parquet: the rows that made a rejected run fail
    staging/<generation>/<stage>/  Parquet, appended

This assumes a single writer per warehouse root.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starloom.plans.findings import FINDINGS_SCHEMA
from starloom.sources.manifest import is_missing
from starloom.specs import BY_STAGE, TABLES, WAREHOUSE

PUBLISH_LOG_SCHEMA = (
    "id string, published_at double, counts map<string,bigint>, parts map<string,array<string>>, "
    "checked boolean")
STAGING_LOG_SCHEMA = "id string, created_at double"

# What a run notes beside each row that it adds or changes.
CHANGE, CHANGED_COLUMNS = "change", "changed_columns"
INSERT, UPDATE = "insert", "update"
CHANGE_FIELDS = [StructField(CHANGE, StringType()), StructField(CHANGED_COLUMNS, ArrayType(StringType()))]

# Independent table writes are submitted together so small tables do not wait
# on large ones; the scheduler shares the cluster between them.
WRITE_CONCURRENCY = 10


def new_id() -> str:
    """Sortable unique id: nanosecond clock, then random suffix."""
    return f"{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


@dataclass
class WriteResult:
    name: str
    rows: int
    ok: bool
    seconds: float
    error: str | None = None
    updates: int = 0  # rows that replace a stored one


def run_parallel(tasks: Mapping[str, Callable[[], WriteResult]]) -> dict[str, WriteResult]:
    with ThreadPoolExecutor(max_workers=min(WRITE_CONCURRENCY, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def write_parquet(df: DataFrame, path: str, mode: str, name: str) -> WriteResult:
    """Write ``df`` and count its rows, and the updates among them, during the same job.

    Most columns are ids of hex digits, which zstd packs into half the bytes.
    """
    start = time.perf_counter()
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    is_update = F.col(CHANGE) == UPDATE if CHANGE in df.columns else F.lit(False)
    try:
        df.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(is_update).alias("updates")).write.mode(
            mode).option("compression", "zstd").parquet(path)
        found = obs.get
    except Exception as err:  # reported per table; the caller decides
        return WriteResult(name, 0, False, time.perf_counter() - start, str(err).splitlines()[0])
    return WriteResult(name, int(found["rows"]), True, time.perf_counter() - start,
                       updates=int(found["updates"]))


class Warehouse:
    """A warehouse root holding published runs, their log, and staging generations."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False, sql_database: str | None = None):
        """``new=True`` declares an unused root, so its (absent) logs are not read. With
        ``sql_database``, that database shows the tables of every accepted load by name."""
        self.sql_database = sql_database
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: tuple[str, dict[str, int]] | None = None
        self._parts: dict[str, list[str]] = {}
        # Whether every published row has passed the integrity checks.
        self.checked = True
        # Rows appended to each staging table of the current generation by this object.
        self._staged_rows: dict[str, int] | None = None
        self._generation: str | None = None
        self._logs_read = new
        # Staging tables written in the current generation, when this object started it.
        self._gen_tables: set[str] | None = None

    # ------------------------------------------------------------- logs
    def _read_log(self, kind: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/_log/{kind}")
        except AnalysisException as err:
            if is_missing(err):
                return None
            raise

    def _append_log(self, kind: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(
            f"{self.root}/_log/{kind}"
        )

    def published(self) -> tuple[str, dict[str, int]] | None:
        """Id and row counts of the current run, or None for a warehouse never published."""
        if self._published is None and not self._logs_read:
            log = self._read_log("published", PUBLISH_LOG_SCHEMA)
            row = None if log is None else log.orderBy(F.desc("id")).first()
            if row is not None:
                self._published = (row["id"], dict(row["counts"] or {}))
                self._parts = {name: list(parts) for name, parts in row["parts"].items()}
                self.checked = row["checked"]
        return self._published

    def generation(self) -> str | None:
        if self._generation is None and not self._logs_read:
            log = self._read_log("staging", STAGING_LOG_SCHEMA)
            row = None if log is None else log.agg(F.max("id").alias("id")).first()
            self._generation = None if row is None else row["id"]
        return self._generation

    # ----------------------------------------------------------- tables
    def read_parts(self, name: str, parts: list[str]) -> DataFrame:
        """Rows of some parts of a table; a missing folder is an error (the warehouse is damaged)."""
        schema = TABLES[name].schema
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/runs/{part}" for part in parts])

    def _read_staged(self, path: str, schema: StructType) -> DataFrame:
        """A staging table; one never appended to in this generation reads as empty."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if is_missing(err):
                return self.spark.createDataFrame([], schema)
            raise

    def stage_path(self, generation: str, stage: str) -> str:
        return f"{self.root}/staging/{generation}/{stage}"

    def parts(self, name: str) -> list[str]:
        """The parts a published table consists of, as ``<run>/<folder>``."""
        return self._parts.get(name, []) if self.published() else []

    def table(self, name: str) -> DataFrame:
        """A published warehouse table (empty, with its schema, before the first run)."""
        return self.read_parts(name, self.parts(name))

    def tables(self) -> dict[str, DataFrame]:
        return {t.name: self.table(t.name) for t in WAREHOUSE}

    def register_views(self) -> None:
        """Give the session's SQL the published tables under their names, until the next call."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def staged(self, stage: str) -> DataFrame:
        spec = BY_STAGE[stage]
        gen = self.generation()
        if gen is None or (self._gen_tables is not None and stage not in self._gen_tables):
            return self.spark.createDataFrame([], spec.stage_schema)
        return self._read_staged(self.stage_path(gen, stage), spec.stage_schema)

    def row_counts(self) -> dict[str, int]:
        current = self.published()
        counts = {} if current is None else current[1]
        return {t.name: int(counts.get(t.name, 0)) for t in WAREHOUSE}

    def staged_counts(self) -> dict[str, int]:
        """Rows in each staging table of the current generation (known without a scan
        when this object wrote them)."""
        if self._staged_rows is not None:
            return {t.stage: self._staged_rows.get(t.stage, 0) for t in WAREHOUSE}
        return {t.stage: self.staged(t.stage).count() for t in WAREHOUSE}

    # ------------------------------------------------------------ DDL-ish
    def create_tables(self, with_staging: bool = True) -> None:
        """Create the warehouse and staging tables if absent.

        A warehouse with nothing published reads as ten empty tables with their declared
        schemas, so creating it writes nothing; staging gets its first generation unless
        the caller is about to start one anyway.
        """
        if with_staging and self.generation() is None:
            self.clear_staging()
        if self.sql_database:
            self.create_sql_tables()

    def clear_staging(self) -> None:
        """Start a new, empty staging generation; schemas are the declared ones."""
        gen = new_id()
        self._append_log("staging", [(gen, time.time())], STAGING_LOG_SCHEMA)
        self._generation = gen
        self._gen_tables = set()
        self._staged_rows = {}

    def ensure_empty_staging(self) -> None:
        """Clear staging unless this object started the current generation and has not
        appended to it (then it is already empty and another log row would be noise)."""
        if self._staged_rows != {}:
            self.clear_staging()

    def stage(self, tables: Mapping[str, DataFrame]) -> dict[str, WriteResult]:
        """Append each table to its staging table by column name; failures are reported
        per table and do not stop the others."""
        gen = self.generation()
        if gen is None:
            self.clear_staging()
            gen = self.generation()
        tasks = {}
        for stage, df in tables.items():
            cols = [f.name for f in BY_STAGE[stage].stage_schema.fields]
            path = self.stage_path(gen, stage)
            tasks[stage] = (lambda d=df.select(cols), p=path, s=stage:
                            write_parquet(d, p, "append", s))
        results = run_parallel(tasks)
        if self._gen_tables is not None:
            self._gen_tables |= {name for name, r in results.items() if r.ok}
        if self._staged_rows is not None:
            for name, r in results.items():
                self._staged_rows[name] = self._staged_rows.get(name, 0) + r.rows
        return results

    # ----------------------------------------------------------- publish
    def write_run(
        self, tables: Mapping[str, DataFrame], run: str, order: list[list[str]] | None = None
    ) -> dict[str, WriteResult]:
        """Write folders of an unpublished run, in groups (e.g. dimensions, then fact)."""
        results: dict[str, WriteResult] = {}
        for group in order or [list(tables)]:
            tasks = {
                name: (lambda d=tables[name], p=f"{self.root}/runs/{run}/{name}", n=name:
                       write_parquet(d, p, "errorifexists", n))
                for name in group
            }
            results.update(run_parallel(tasks))
        return results

    def mark_published(self, run: str, counts: Mapping[str, int], parts: Mapping[str, list[str]],
                       checked: bool = True) -> None:
        self._append_log("published", [(run, time.time(), dict(counts), dict(parts), checked)], PUBLISH_LOG_SCHEMA)
        self._published = (run, dict(counts))
        self._parts = {name: list(p) for name, p in parts.items()}
        self.checked = checked
        if self.sql_database:
            self.create_sql_tables()

    def publish(self, tables: Mapping[str, DataFrame]) -> str:
        """Write and publish a complete warehouse without checks (used to create one)."""
        run = new_id()
        results = self.write_run({name: df.select(TABLES[name].columns) for name, df in tables.items()}, run)
        failed = [r.name for r in results.values() if not r.ok]
        if failed:
            raise RuntimeError(f"could not write {', '.join(failed)}")
        self.mark_published(run, {n: r.rows for n, r in results.items()}, {n: [f"{run}/{n}"] for n in results}, checked=False)
        return run

    # ---------------------------------------------------------- findings
    def keep_findings(self, run: str, findings: DataFrame) -> None:
        """Store the rows that made a run fail; clearing staging leaves them."""
        findings.write.parquet(f"{self.root}/findings/{run}")

    def findings(self, run: str) -> DataFrame:
        """The rows that made a run fail, one per failed check and row."""
        return self.spark.read.schema(FINDINGS_SCHEMA).parquet(f"{self.root}/findings/{run}")

    # -------------------------------------------------------- SQL tables
    def create_sql_tables(self) -> None:
        """Point the ten tables of ``sql_database`` at the published rows.

        They are views of the session's catalog, so with a shared metastore every session
        sees them. Each is replaced in one step and reads whole parts, which no load changes.
        """
        for name, spec in TABLES.items():
            columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in spec.schema)
            parts = self.parts(name)
            if parts:
                rows = f"SELECT {columns} FROM parquet.`{self.root}/runs/{{{','.join(parts)}}}`"
            else:
                nothing = ", ".join(f"NULL AS {c}" for c in spec.columns)
                rows = f"SELECT {columns} FROM (SELECT {nothing}) WHERE false"
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_database}.{name} AS {rows}")

    # ----------------------------------------------------------- changes
    def changes(self) -> dict[str, DataFrame]:
        """Rows that the latest published run added or changed, for each table with any.

        They hold the table's columns with the new values, then ``change`` (``insert`` or
        ``update``) and ``changed_columns`` (null for an insert).
        """
        current = self.published()
        if current is None or not self.checked:
            return {}
        found = {}
        for name, spec in TABLES.items():
            part = f"{current[0]}/{name}"
            if part in self.parts(name):
                schema = StructType([*spec.schema.fields, *CHANGE_FIELDS])
                found[name] = self.spark.read.schema(schema).parquet(f"{self.root}/runs/{part}")
        return found
