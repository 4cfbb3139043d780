"""Column expressions used by the cleaners and the model."""

from starloom.functions.text import (
    ascii_fold,
    city_key,
    lower_stripped,
    normalise_state,
    strip_whitespace,
    zip_to_text,
)
from starloom.functions.measures import total_item_cost
from starloom.functions.time import (
    calendar_parts,
    date_key,
    elapsed_days,
    is_weekend,
    parse_timestamp,
)

__all__ = [
    "ascii_fold",
    "calendar_parts",
    "city_key",
    "date_key",
    "elapsed_days",
    "is_weekend",
    "lower_stripped",
    "normalise_state",
    "parse_timestamp",
    "strip_whitespace",
    "total_item_cost",
    "zip_to_text",
]
