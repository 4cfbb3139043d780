"""Generic DataFrame operators: de-duplication, aggregates, merges and checks."""

from starloom.operators.aggregate import (
    approx_group_median,
    first_non_null,
    group_first,
    group_mean,
    group_median,
    impute_group_median,
)
from starloom.operators.checks import (
    check_foreign_key,
    check_not_null,
    check_unique,
    failing_rows,
    orphan_keys,
)
from starloom.operators.dedup import distinct_on, distinct_rows, keep_first
from starloom.operators.frame import (
    cast_columns,
    conform,
    drop_null_keys,
    fill_constant,
    project_rename,
)
from starloom.operators.joins import lookup_join, many_to_one_join
from starloom.operators.merge import insert_if_absent, upsert_all, upsert_columns

__all__ = [
    "approx_group_median",
    "cast_columns",
    "check_foreign_key",
    "check_not_null",
    "check_unique",
    "conform",
    "distinct_on",
    "distinct_rows",
    "drop_null_keys",
    "failing_rows",
    "fill_constant",
    "first_non_null",
    "group_first",
    "group_mean",
    "group_median",
    "impute_group_median",
    "insert_if_absent",
    "keep_first",
    "lookup_join",
    "many_to_one_join",
    "orphan_keys",
    "project_rename",
    "upsert_all",
    "upsert_columns",
]
