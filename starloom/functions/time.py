"""Timestamp rules: strict ISO 8601 parsing, floored day intervals, calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, then optionally time, fraction and zone, every part with its leading zeros.
ISO_8601_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
                    r"([ T]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z")
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """ISO 8601 text to ``timestamp_ntz``; null stays null, anything unparseable fails the job.

    Date-only text means midnight, fractions are kept, space and ``T`` separators are
    both accepted. The failure does not depend on the session's ANSI setting.
    """
    c = _col(c)
    parsed = F.when(c.rlike(ISO_8601_PATTERN), c.try_cast("timestamp_ntz"))
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("not an ISO 8601 timestamp: "), c)))
    )


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (minus one hour is -1)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def date_key(c: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a timestamp; null for null."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def calendar_parts(c: Column | str) -> dict[str, Column]:
    c = _col(c)
    return {
        "day": F.dayofmonth(c).cast("long"),
        "month": F.month(c).cast("long"),
        "year": F.year(c).cast("long"),
    }


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(c)) >= 5
