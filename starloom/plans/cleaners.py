"""The nine table cleaners.

Each is a pure ``DataFrame -> DataFrame`` function over a raw export read with its
declared schema, and keeps ``row_pos`` of the row it keeps (or the first row of a
group), so later merges can still tell file order. Row-local rules that cannot
change which row is kept (zip, state and the city rule) run after de-duplication
or aggregation, on far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    city_key,
    elapsed_days,
    lower_stripped,
    normalise_state,
    parse_timestamp,
    total_item_cost,
    zip_to_text,
)
from starloom.operators import (
    drop_null_keys,
    fill_constant,
    first_non_null,
    impute_group_median,
    keep_first,
)
from starloom.specs import ORDER_COL, ORDER_TIMESTAMPS, PRODUCT_MEASURES

NO_COMMENT = "no comment provided"
UNKNOWN_CATEGORY = "unknown"


def clean_geolocation(geo: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates, first non-null city (city rule) and state.

    Rows with a null zip are dropped; ``1037`` and ``01037`` are one zip. The city rule
    never turns a value into null, so it is applied to the one chosen city per zip.

    Points are added up per spelling of a place first. That needs only numbers per group, so a
    task keeps one row per spelling in memory; picking texts would make it sort all its points.
    """
    z, texts, measures = "geolocation_zip_code_prefix", ["geolocation_city", "geolocation_state"], ["geolocation_lat", "geolocation_lng"]
    per_spelling = (
        geo.withColumn(z, zip_to_text(z))
        .where(F.col(z).isNotNull())
        .groupBy(z, *texts)
        .agg(
            *[F.sum(c).alias(c) for c in measures],
            *[F.count(c).alias(f"{c}_count") for c in measures],
            F.min(ORDER_COL).alias(ORDER_COL),
        )
    )
    grouped = per_spelling.groupBy(z).agg(
        *[F.try_divide(F.sum(c), F.sum(f"{c}_count")).alias(c) for c in measures],
        *[first_non_null(c).alias(c) for c in texts],
        F.min(ORDER_COL).alias(ORDER_COL),
    )
    return grouped.withColumn("geolocation_city", city_key("geolocation_city"))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Text zips, normalised city and state; drop rows without a person id, then keep
    the first remaining row per customer."""
    kept = keep_first(drop_null_keys(customers, ["customer_unique_id"]), ["customer_id"])
    return kept.withColumns({
        "customer_zip_code_prefix": zip_to_text("customer_zip_code_prefix"),
        "customer_city": city_key("customer_city"),
        "customer_state": normalise_state("customer_state"),
    })


def clean_products(products: DataFrame) -> DataFrame:
    """Unknown category for nulls, measures as doubles, nulls imputed with the category's
    exact median over all rows (before de-duplication), then the first row per product."""
    typed = fill_constant(products, {"product_category_name": UNKNOWN_CATEGORY}).withColumns(
        {c: F.col(c).cast("double") for c in PRODUCT_MEASURES})
    imputed = impute_group_median(typed, ["product_category_name"], PRODUCT_MEASURES)
    return keep_first(imputed, ["product_id"])


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Text zips, city rule, state upper-cased but not stripped; first row per seller."""
    return keep_first(sellers, ["seller_id"]).withColumns({
        "seller_zip_code_prefix": zip_to_text("seller_zip_code_prefix"),
        "seller_city": city_key("seller_city"),
        "seller_state": F.upper("seller_state"),
    })


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """First row per review id (only its first order stays), parsed dates, and a fixed
    text for a missing title or message."""
    first = keep_first(reviews, ["review_id"]).withColumns({
        "review_creation_date": parse_timestamp("review_creation_date"),
        "review_answer_timestamp": parse_timestamp("review_answer_timestamp"),
    })
    return fill_constant(first, {"review_comment_title": NO_COMMENT,
                                 "review_comment_message": NO_COMMENT})


def clean_payments(payments: DataFrame) -> DataFrame:
    """Lower-case payment type, padding kept; every row stays."""
    return payments.withColumn("payment_type", F.lower("payment_type"))


def clean_order_items(items: DataFrame) -> DataFrame:
    """Parsed shipping limit, ``total_item_cost`` = price + freight, rows without an order
    or product dropped; no de-duplication."""
    cleaned = items.withColumns({
        "shipping_limit_date": parse_timestamp("shipping_limit_date"),
        "total_item_cost": total_item_cost(),
    })
    return drop_null_keys(cleaned, ["order_id", "product_id"])


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    return orders.withColumns({c: parse_timestamp(c) for c in ORDER_TIMESTAMPS})


def clean_orders(orders: DataFrame) -> DataFrame:
    """Five parsed lifecycle timestamps (every row is parsed, so bad text always fails),
    whole days to delivery, first row per order; status kept as given."""
    parsed = parse_order_timestamps(orders).withColumn(
        "delivery_time_days",
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date"),
    )
    kept = keep_first(parsed, ["order_id"])
    cols = [c for c in kept.columns if c != ORDER_COL] + [ORDER_COL]
    return kept.select(cols)


def clean_categories(categories: DataFrame) -> DataFrame:
    """Both names stripped and lower-cased; no folding or de-duplication."""
    return categories.withColumns({
        "product_category_name": lower_stripped("product_category_name"),
        "product_category_name_english": lower_stripped("product_category_name_english"),
    })


CLEANERS = {
    "clean_geolocation": ("geolocation", clean_geolocation),
    "clean_customers": ("customers", clean_customers),
    "clean_products": ("products", clean_products),
    "clean_sellers": ("sellers", clean_sellers),
    "clean_reviews": ("order_review", clean_reviews),
    "clean_payments": ("order_payment", clean_payments),
    "clean_order_items": ("order_items", clean_order_items),
    "clean_orders": ("orders", clean_orders),
    "clean_categories": ("category", clean_categories),
}
