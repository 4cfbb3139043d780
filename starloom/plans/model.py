"""Star-schema modelling: nine raw sources in, ten staging-shaped tables out.

The result is a dict of lazy plans; nothing runs until a table is written.
Cleaned orders feed three outputs (orders, dates and the fact), so callers that
write all of them should persist that one plan (see ``build_star_schema``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import calendar_parts, date_key, is_weekend
from starloom.operators import (
    conform,
    distinct_rows,
    lookup_join,
    many_to_one_join,
    project_rename,
)
from starloom.operators.frame import pack_ids, unpack_ids
from starloom.plans import cleaners as C
from starloom.specs import BY_STAGE, ORDER_COL, SOURCES



class MissingSources(KeyError):
    pass


def build_dim_date(orders_clean: DataFrame) -> DataFrame:
    """One row per distinct purchase timestamp with its day key and calendar parts."""
    ts = F.col("order_date")
    return (
        distinct_rows(project_rename(orders_clean, {"order_purchase_timestamp": "order_date"}))
        .select(
            "order_date",
            date_key(ts).alias("date_key"),
            *[c.alias(n) for n, c in calendar_parts(ts).items()],
            is_weekend(ts).alias("is_weekend"),
        )
    )


def build_dim_products(products_clean: DataFrame, categories_clean: DataFrame) -> DataFrame:
    """Cleaned products with the English name of their category (exact name match).

    A category listed twice gives two rows per product; ``lookup_row_pos`` keeps the
    lookup row's file position so a later merge can pick one.
    """
    lookup = project_rename(categories_clean, {
        "product_category_name": "product_category_name",
        "product_category_name_english": "product_category_name_english",
        ORDER_COL: "lookup_row_pos",
    })
    return lookup_join(products_clean, lookup, "product_category_name")


def build_fact_order_items(items_clean: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Cleaned items with their order's purchase time and day key; repeats kept.

    ``review_id`` stays null: an order may have several reviews.
    """
    return (
        many_to_one_join(items_clean, orders_clean, "order_id", ["order_purchase_timestamp"])
        .withColumn("review_id", F.lit(None).cast("string"))
        .withColumn("date_key", date_key("order_purchase_timestamp"))
    )


def require_sources(sources: Mapping[str, DataFrame]) -> None:
    missing = [name for name in SOURCES if name not in sources]
    if missing:
        raise MissingSources(f"missing sources: {', '.join(missing)}")


def build_star_schema(
    sources: Mapping[str, DataFrame],
    persist_shared: bool = False,
    only: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Model the nine sources into the ten staged tables, keyed by staging name.

    Fails, naming every missing source, when one is absent. With ``persist_shared`` the
    cleaned orders are persisted (memory, then disk) because three outputs read them.
    ``only`` limits the result to some staged tables; the others are not even planned.
    """
    require_sources(sources)
    wanted = set(only) if only is not None else set(BY_STAGE)
    shared: dict[str, DataFrame] = {}

    def orders() -> DataFrame:
        if "orders" not in shared:
            # Items are joined by order id, so that column stays as the rows were shuffled by it.
            cleaned = unpack_ids(C.clean_orders(pack_ids(sources["orders"], keep=["order_id"])))
            shared["orders"] = (cleaned.persist(StorageLevel.MEMORY_AND_DISK)
                                if persist_shared else cleaned)
        return shared["orders"]

    def categories() -> DataFrame:
        if "categories" not in shared:
            shared["categories"] = C.clean_categories(sources["category"])
        return shared["categories"]

    builders = {
        "stage_date": lambda: build_dim_date(orders()),
        "stage_geolocation": lambda: C.clean_geolocation(sources["geolocation"]),
        "stage_product_name": categories,
        "stage_products": lambda: build_dim_products(
            C.clean_products(sources["products"]), categories()),
        "stage_customers": lambda: unpack_ids(C.clean_customers(pack_ids(sources["customers"]))),
        "stage_sellers": lambda: C.clean_sellers(sources["sellers"]),
        "stage_orders": orders,
        "stage_orders_details": lambda: unpack_ids(C.clean_reviews(pack_ids(sources["order_review"]))),
        "stage_order_payments": lambda: C.clean_payments(sources["order_payment"]),
        "stage_order_items": lambda: unpack_ids(build_fact_order_items(
            C.clean_order_items(pack_ids(sources["order_items"], keep=["order_id"])), orders())),
    }
    return {name: conform(build(), BY_STAGE[name].stage_schema)
            for name, build in builders.items() if name in wanted}
