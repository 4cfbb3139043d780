"""The warehouse load: stage a modelled batch, merge it, check it, publish all or nothing.

``run_warehouse_load`` is the end-to-end job: read the nine sources, clean and
model them, clear staging, stage the ten tables, write the rows they add to the
current warehouse or change in it, check these rows (keys, required columns, foreign
keys) and publish them only if every check passes. Running it again on the same
input changes nothing. A rejected or interrupted run publishes nothing.

A load writes about as many rows as its batch changes. Stored rows have passed the
checks before and no merge deletes a row, so they are only looked up by the keys that
the changed rows hold or refer to.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import packed_sql
from starloom.operators import failing_rows
from starloom.plans.findings import failed_rows
from starloom.plans.loads import load_changes
from starloom.plans.model import build_star_schema
from starloom.plans.warehouse import CHANGE, UPDATE, Warehouse, WriteResult, new_id
from starloom.specs import TABLES, WAREHOUSE

LOADED = "loaded"
REJECTED = "rejected"

FACTS = [t.name for t in WAREHOUSE if t.name.startswith("fact_")]

# A table of so many parts is written as one again by the next load that adds to it.
MAX_PARTS = 100

# The checked keys by number, and each one's checks: that it isn't repeated, then that every foreign
# key pointing at it finds it.
KEYS = [(spec.name, columns) for spec in WAREHOUSE for columns in spec.key_sets]
KEY_CHECKS = [[("unique", table, ",".join(columns)), *(
    ("foreign_key", child.name, fk.column) for child in WAREHOUSE for fk in child.foreign_keys
    if (fk.parent, (fk.parent_column,)) == (table, columns))] for table, columns in KEYS]
ROLES = max(map(len, KEY_CHECKS))
# Required columns are numbered after the keys.
NULL_CHECKS = [[(check, spec.name, column)] for check in ("not_null", "batch_not_null")
               for spec in WAREHOUSE for column in spec.required_columns]


class StagingFailed(RuntimeError):
    def __init__(self, results: Mapping[str, WriteResult]):
        self.results = dict(results)
        bad = [f"{r.name}: {r.error}" for r in results.values() if not r.ok]
        super().__init__("staging failed, nothing merged: " + "; ".join(bad))


def _key_sql(cols) -> tuple[str, str]:
    """A key's first column and its others, packed; the others are joined by a separator that ids never hold."""
    first, *others = (f"CAST({c} AS STRING)" for c in cols)
    return packed_sql(first), packed_sql(f"concat_ws('\\u001f', {', '.join(others)})") if others else "X''"


def _fact_sql(number: int, role: int, key: tuple[str, str]) -> str:
    return f"named_struct('number', {number}, 'role', {role}, 'k', {key[0]}, 'others', {key[1]})"


def _check_facts(df: DataFrame, table: str, keys: bool, null_check: str) -> DataFrame:
    """One scan of a table, each row exploded into the keys and null cells it holds."""
    items = []
    for number, checks in enumerate(KEY_CHECKS if keys else []):
        for role, (_, holder, columns) in enumerate(checks):
            if holder == table:
                cols = columns.split(",")
                present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
                items.append(f"CASE WHEN {present} THEN {_fact_sql(number, role, _key_sql(cols))} END")
    for number, [(check, holder, column)] in enumerate(NULL_CHECKS, len(KEYS)):
        if (check, holder) == (null_check, table):
            nothing = _fact_sql(number, 0, ("X''", "X''"))
            items.append(f"CASE WHEN {column} IS NULL THEN {nothing} END")
    return df.selectExpr(f"explode(array({', '.join(items)})) AS f").where("f IS NOT NULL").selectExpr("f.*")


def _stored_counts(counts: DataFrame, unchanged: Mapping[str, DataFrame], changed: Iterable[str]) -> DataFrame | None:
    """Counted keys of unchanged rows, as far as the counted rows of ``changed`` tables hold or refer
    to them. Primary keys are left out unless they are referred to: a merge repeats none."""
    wanted = {(fk.parent, (fk.parent_column,)) for t in changed for fk in TABLES[t].foreign_keys}
    wanted |= {(t, ks) for t in changed for ks in TABLES[t].unique}
    held = []
    for number, (table, columns) in enumerate(KEYS):
        if (table, columns) in wanted and table in unchanged:
            k, others = _key_sql(columns)
            present = " AND ".join(f"{c} IS NOT NULL" for c in columns)
            held.append(unchanged[table].where(present).selectExpr(f"{number} AS number", f"{k} AS k", f"{others} AS others"))
    if not held:
        return None
    key = ["number", "k", "others"]
    # Counted keys are distinct, so this keeps each held row once. A semi join would be split into one per table.
    return (reduce(DataFrame.union, held).join(counts.select(key), key)
            .groupBy(key).agg(F.count(F.lit(1)).alias("stored")))


def integrity_checks(
    tables: Mapping[str, DataFrame], batch: Mapping[str, DataFrame] | None = None,
    unchanged: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Every check on the merged tables, and the required-column check on the batch.

    With ``unchanged``, ``tables`` hold only the changed rows and ``unchanged`` the others of
    the same tables, which have passed the checks before.

    One row per check that fails: ``table_name``, ``check_name`` (unique, not_null,
    foreign_key, batch_not_null), ``columns`` and ``failing_rows``.

    All checks run as one job, whatever the number of tables. Every table gives its keys,
    foreign keys and null required cells. They are counted per key value, a foreign key under
    the key it points at, so one shuffle finds both repeated keys and orphans. Counts are
    combined before it, so a hot key arrives as one partial count per task. One total per
    check follows.

    Expressions are SQL text, parsed once on the JVM side.
    """
    branches = []
    for spec in WAREHOUSE:
        if spec.name in tables:
            branches.append(_check_facts(tables[spec.name], spec.name, True, "not_null"))
        if batch is not None and spec.name in batch:
            branches.append(_check_facts(batch[spec.name], spec.name, False, "batch_not_null"))
    key, roles = ["number", "k", "others"], range(ROLES)
    counts = reduce(DataFrame.union, branches).groupBy(key).agg(*(F.count_if(F.col("role") == r).alias(f"n{r}") for r in roles))
    stored = _stored_counts(counts, unchanged, tables) if unchanged else None
    if stored is not None:
        counts = counts.join(stored, key, "left").withColumn("n0", F.col("n0") + F.coalesce("stored", F.lit(0)))
    repeated = F.when((F.col("n0") > 1) | (F.col("number") >= len(KEYS)), F.col("n0"))
    totals = counts.groupBy("number").agg(
        F.sum(repeated).alias("n0"), *(F.sum(F.when(F.col("n0") == 0, F.col(f"n{r}"))).alias(f"n{r}") for r in roles[1:]))
    checks = F.array(*(F.array(*(F.struct(*map(F.lit, check)) for check in some)) for some in KEY_CHECKS + NULL_CHECKS))
    return (
        totals.select(checks[F.col("number")].alias("checks"), F.posexplode(F.array(*(f"n{r}" for r in roles))).alias("role", "n"))
        .where("n > 0").select(F.col("checks")[F.col("role")].alias("c"), "n")
        .select(F.col("c.col2").alias("table_name"), F.col("c.col1").alias("check_name"), F.col("c.col3").alias("columns"),
                F.col("n").alias("failing_rows"))
    )


def violations_per_table(
    tables: Mapping[str, DataFrame], failing_tables: set[str]
) -> dict[str, int]:
    """Rows of each table failing any check (every row of a repeated key counts)."""
    out = {}
    for spec in WAREHOUSE:
        if spec.name not in failing_tables:
            out[spec.name] = 0
            continue
        fks = [(fk.column, tables[fk.parent], fk.parent_column) for fk in spec.foreign_keys]
        out[spec.name] = failing_rows(
            tables[spec.name], spec.key_sets, spec.required_columns, fks
        ).count()
    return out


@dataclass
class MergeResult:
    outcome: str
    run: str
    row_counts: dict[str, int]
    written: dict[str, WriteResult]
    checks: list[tuple[str, str, str, int]]
    violations: dict[str, int] = field(default_factory=dict)

    @property
    def failing_tables(self) -> set[str]:
        return {t for t, _, _, n in self.checks if n}


def _write(wh: Warehouse, run: str, tables: Mapping[str, DataFrame]) -> dict[str, WriteResult]:
    """Write folders of a run, dimensions before facts; raise if any write failed."""
    facts = [name for name in tables if name in FACTS]
    written = wh.write_run(tables, run, order=[[n for n in tables if n not in facts], facts])
    failed = [f"{r.name}: {r.error}" for r in written.values() if not r.ok]
    if failed:
        raise RuntimeError("merge failed, nothing published: " + "; ".join(failed))
    return written


def _replace_parts(wh: Warehouse, run: str, written: Mapping[str, WriteResult]) -> dict[str, list[str]]:
    """The parts of each table that hold its unchanged rows after a run.

    Parts that lost rows to the run's updates are written anew without them. So are all parts
    of a table that has gathered ``MAX_PARTS`` of them.
    """
    parts = {t.name: wh.parts(t.name) for t in WAREHOUSE}
    kept = {}
    for name, result in written.items():
        changed = wh.spark.read.parquet(f"{wh.root}/runs/{run}/{name}") if result.updates else None
        touched = set(parts[name])
        if len(touched) < MAX_PARTS:
            touched = set() if changed is None else {r[0] for r in changed.where("part IS NOT NULL").select("part").distinct().collect()}
        if touched:
            rows = wh.read_parts(name, sorted(touched))
            if changed is not None:
                keys = list(TABLES[name].key)
                rows = rows.join(changed.where(F.col(CHANGE) == UPDATE).select(keys), keys, "left_anti")
            kept[f"{name}-kept"] = rows
            parts[name] = [p for p in parts[name] if p not in touched]
    for folder, result in _write(wh, run, kept).items():
        if result.rows:
            parts[folder.removesuffix("-kept")].append(f"{run}/{folder}")
    return parts


def _count_violations(tables: Mapping[str, DataFrame], stored: Mapping[str, DataFrame], batch: Mapping[str, DataFrame],
                      checks: list[tuple[str, str, str, int]]) -> dict[str, int]:
    """Rows of each table failing any check. A batch row without a required value counts too if
    the merge left it out because its key is stored."""
    counts = violations_per_table(tables, {t for t, check, _, _ in checks if check != "batch_not_null"})
    for name in {t for t, check, _, _ in checks if check == "batch_not_null"}:
        spec = TABLES[name]
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required_columns])
        counts[name] += batch[name].where(missing).join(stored[name].select(*spec.key), list(spec.key), "left_semi").count()
    return counts


def merge_warehouse(wh: Warehouse, count_violations: bool = False) -> MergeResult:
    """Apply the staged batch to the stored warehouse, all ten tables or none.

    The rows that the batch adds or changes, dimensions before the fact, go to a new,
    unpublished run. They are checked and published only if clean; staging is cleared
    only after success, so a rejected batch stays staged for inspection.
    """
    stored = wh.tables()
    batch = {t.name: wh.staged(t.stage) for t in WAREHOUSE}
    staged_rows = wh.staged_counts()
    stored_counts = wh.row_counts()
    run = new_id()
    written = _write(wh, run, {
        name: load_changes(name, stored[name] if wh.parts(name) else None, batch[name])
        for name, spec in TABLES.items() if staged_rows[spec.stage]})
    changed = {name: [f"{run}/{name}"] for name, r in written.items() if r.rows}
    kept = _replace_parts(wh, run, written)
    parts = {name: kept[name] + changed.get(name, []) for name in TABLES}
    merged = {name: wh.read_parts(name, parts[name]) for name in TABLES}
    if not written:
        checks = wh.spark.createDataFrame([], "table_name string")
    elif wh.checked:
        checks = integrity_checks({name: wh.read_parts(name, p) for name, p in changed.items()},
                                  {name: batch[name] for name in written},
                                  {name: wh.read_parts(name, p) for name, p in kept.items() if p})
    else:
        checks = integrity_checks(merged, batch)
    failing = [tuple(r) for r in checks.collect()]
    counts = {name: stored_counts[name] + (written[name].rows - written[name].updates if name in written else 0)
              for name in TABLES}
    if failing:
        result = MergeResult(REJECTED, run, stored_counts, written, failing)
        findings = failed_rows(merged, batch, failing)
        if findings is not None:
            wh.keep_findings(run, findings)
        if count_violations:
            result.violations = _count_violations(merged, stored, batch, failing)
        return result
    wh.mark_published(run, counts, parts)
    wh.clear_staging()
    return MergeResult(LOADED, run, counts, written, failing,
                       {t.name: 0 for t in WAREHOUSE} if count_violations else {})


@dataclass
class LoadRun:
    outcome: str
    staged: dict[str, WriteResult]
    merge: MergeResult
    seconds: float

    def table_rows(self) -> list[tuple[str, int, str]]:
        return [(t.name, self.merge.row_counts.get(t.name, 0), self.outcome) for t in WAREHOUSE]


def stage_batch(
    wh: Warehouse, sources: Mapping[str, DataFrame], only: set[str] | None = None
) -> dict[str, WriteResult]:
    """Model the sources and append the staged tables to staging (all ten, or ``only``
    those whose sources hold rows); raise if any write failed."""
    model = build_star_schema(sources, persist_shared=True, only=only)
    try:
        results = wh.stage(model)
    finally:
        for df in model.values():
            df.unpersist()
    if not all(r.ok for r in results.values()):
        raise StagingFailed(results)
    return results


def run_warehouse_load(wh: Warehouse, sources: Mapping[str, DataFrame]) -> LoadRun:
    """Create tables if absent, clear staging, stage, merge, check, publish or reject."""
    start = time.perf_counter()
    wh.create_tables(with_staging=False)
    wh.ensure_empty_staging()
    staged = stage_batch(wh, sources)
    merge = merge_warehouse(wh)
    return LoadRun(merge.outcome, staged, merge, time.perf_counter() - start)


RUN_SCHEMA = "table_name string, row_count bigint, outcome string"
REPORT_SCHEMA = (
    "table_name string, rows_staged bigint, rows_stored bigint, outcome string, "
    "elapsed_seconds double"
)


def run_frame(spark: SparkSession, run: LoadRun) -> DataFrame:
    return spark.createDataFrame(run.table_rows(), RUN_SCHEMA)


def load_report(spark: SparkSession, run: LoadRun) -> DataFrame:
    """Rows staged, rows stored, outcome and time per table, plus a ``total`` row."""
    rows = []
    for t in WAREHOUSE:
        staged = run.staged[t.stage]
        merged = run.merge.written.get(t.name)
        seconds = staged.seconds + (merged.seconds if merged else 0.0)
        rows.append((t.name, staged.rows, run.merge.row_counts.get(t.name, 0), run.outcome,
                     round(seconds, 3)))
    rows.append(("total", sum(r[1] for r in rows), sum(r[2] for r in rows), run.outcome,
                 round(run.seconds, 3)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
