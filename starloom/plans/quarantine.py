"""Set aside rows whose timestamps don't parse, so that one of them doesn't stop a load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.specs import ORDER_COL, ORDER_TIMESTAMPS

# A day, alone or with a time of day and up to six digits of a second's fraction.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"

TIMESTAMP_COLUMNS = {
    "orders": ORDER_TIMESTAMPS,
    "order_items": ["shipping_limit_date"],
    "order_review": ["review_creation_date", "review_answer_timestamp"],
}


@dataclass
class Split:
    """The rows of a source: ``good`` ones parse, ``bad`` ones don't; both are as given."""

    good: DataFrame
    bad: DataFrame


def is_malformed(c: str) -> Column:
    """True for text that is no such timestamp or names a day or time that doesn't exist."""
    parsed = F.when(F.col(c).rlike(TIMESTAMP_PATTERN), F.col(c).try_cast("timestamp_ntz"))
    return F.col(c).isNotNull() & parsed.isNull()


def split_malformed(df: DataFrame, columns: list[str]) -> Split:
    """Every row goes to exactly one side: to ``bad`` if any of the columns is malformed."""
    bad = F.lit(False)
    for c in columns:
        bad = bad | is_malformed(c)
    return Split(df.where(~bad), df.where(bad))


def malformed_values(source: str, bad: DataFrame, columns: list[str]) -> DataFrame:
    """One row per malformed value: source, row_pos, column_name and bad_value, as given."""
    found = F.array_compact(F.array(*(
        F.when(is_malformed(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value"))) for c in columns)))
    return bad.select(F.lit(source).alias("source"), ORDER_COL, F.explode(found).alias("v")).select("source", ORDER_COL, "v.*")
