"""Money measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_item_cost(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Price plus freight, unrounded; null when either is null."""
    p = F.col(price) if isinstance(price, str) else price
    f = F.col(freight) if isinstance(freight, str) else freight
    return p + f
