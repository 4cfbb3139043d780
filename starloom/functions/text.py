"""Text rules: ASCII folding, white-space stripping, the city key and the zip rule.

Everything except the Unicode decomposition runs as built-in JVM expressions.
Spark has no NFKD normalisation, so that single step is an Arrow-batched UDF
over ``pyarrow.compute.utf8_normalize``; the deletion of non-ASCII characters
that follows is a plain ``regexp_replace``.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Python's str.strip() removes Unicode white space plus the four information
# separators U+001C..U+001F; Java's (?U)\s covers the former.
_WS = r"[\s\x1c-\x1f]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"
SHORT_ZIP_PATTERN = r"^[0-9]{1,4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.arrow_udf(StringType())
def nfkd(values: pa.Array) -> pa.Array:
    """Unicode compatibility decomposition (NFKD) of a string column; nulls stay null."""
    return pc.utf8_normalize(values, "NFKD")


def ascii_fold(c: Column | str) -> Column:
    """NFKD, then delete every non-ASCII character: ``São`` -> ``Sao``, ``ﬁ`` -> ``fi``."""
    return F.regexp_replace(nfkd(_col(c)), NON_ASCII_PATTERN, "")


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode white space (no-break spaces included) from both ends."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def city_key(c: Column | str) -> Column:
    """The city rule: ASCII fold, strip both ends, lower case."""
    return F.lower(strip_whitespace(ascii_fold(c)))


def zip_to_text(c: Column | str) -> Column:
    """The zip rule: a 1-4 digit value gets its lost leading zeros back; others unchanged.

    ``lpad`` truncates longer values, so it is applied only to short all-digit ones.
    """
    c = _col(c)
    return F.when(c.rlike(SHORT_ZIP_PATTERN), F.lpad(c, 5, "0")).otherwise(c)


def normalise_state(c: Column | str) -> Column:
    """Customer states: stripped and upper-cased."""
    return F.upper(strip_whitespace(c))


def lower_stripped(c: Column | str) -> Column:
    """Lookup names: stripped and lower-cased, nothing else."""
    return F.lower(strip_whitespace(c))


def packed_sql(text: str) -> str:
    """Text as bytes, without loss: an even number of hex digits, as in most ids, takes half of them."""
    return (f"CASE WHEN length({text}) % 2 = 0 AND lower({text}) = {text} AND unhex({text}) IS NOT NULL "
            f"THEN concat(X'00', unhex({text})) ELSE concat(X'01', CAST({text} AS BINARY)) END")


def unpacked_sql(packed: str) -> str:
    """The text that ``packed_sql`` turned into bytes."""
    rest = f"substring({packed}, 2)"
    return f"CASE WHEN substring({packed}, 1, 1) = X'00' THEN lower(hex({rest})) ELSE CAST({rest} AS STRING) END"
