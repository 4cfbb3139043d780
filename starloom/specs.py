"""Declared schemas and table behaviour for the marketplace warehouse.

Table behaviour is data: every warehouse table carries its schema, primary key,
extra unique keys, required columns and foreign keys here, and the jobs that
create, stage, merge and check tables read them from this one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
L = LongType()
D = DoubleType()
INT = IntegerType()
TS = TimestampNTZType()
B = BooleanType()

# Column holding a row's position in its export; ascending order is file order.
ORDER_COL = "row_pos"

PRODUCT_MEASURES = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# ---------------------------------------------------------------- sources

@dataclass(frozen=True)
class SourceSpec:
    name: str
    file_stem: str
    schema: StructType
    free_text: bool = False  # holds texts with line breaks


SOURCES: dict[str, SourceSpec] = {
    s.name: s
    for s in [
        SourceSpec("customers", "shop_customers", schema(
            ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
            ("customer_city", S), ("customer_state", S), (ORDER_COL, L))),
        SourceSpec("geolocation", "shop_geolocation", schema(
            ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
            ("geolocation_city", S), ("geolocation_state", S), (ORDER_COL, L))),
        SourceSpec("order_items", "shop_order_items", schema(
            ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
            ("shipping_limit_date", S), ("price", D), ("freight_value", D), (ORDER_COL, L))),
        SourceSpec("order_payment", "shop_payments", schema(
            ("order_id", S), ("payment_sequential", L), ("payment_type", S),
            ("payment_installments", L), ("payment_value", D), (ORDER_COL, L))),
        SourceSpec("order_review", "shop_reviews", schema(
            ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
            ("review_comment_message", S), ("review_creation_date", S),
            ("review_answer_timestamp", S), (ORDER_COL, L)), free_text=True),
        SourceSpec("orders", "shop_orders", schema(
            ("order_id", S), ("customer_id", S), ("order_status", S),
            *[(c, S) for c in ORDER_TIMESTAMPS], (ORDER_COL, L))),
        SourceSpec("products", "shop_products", schema(
            ("product_id", S), ("product_category_name", S),
            *[(c, D) for c in PRODUCT_MEASURES], (ORDER_COL, L))),
        SourceSpec("sellers", "shop_sellers", schema(
            ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
            ("seller_state", S), (ORDER_COL, L))),
        SourceSpec("category", "shop_categories", schema(
            ("product_category_name", S), ("product_category_name_english", S), (ORDER_COL, L))),
    ]
}


# -------------------------------------------------------------- warehouse

@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    stage: str
    schema: StructType
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Columns a staged row carries beyond the warehouse schema (file order).
    stage_extra: tuple[tuple[str, DataType], ...] = ((ORDER_COL, L),)
    # Staged type overrides (the staged review score is a long, stored as int).
    stage_types: dict[str, DataType] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def key_sets(self) -> list[tuple[str, ...]]:
        return [self.key, *self.unique]

    @property
    def required_columns(self) -> list[str]:
        out: list[str] = []
        for ks in self.key_sets:
            out += [c for c in ks if c not in out]
        out += [c for c in self.required if c not in out]
        return out

    @property
    def stage_schema(self) -> StructType:
        fields = [StructField(f.name, self.stage_types.get(f.name, f.dataType), True)
                  for f in self.schema.fields]
        fields += [StructField(n, t, True) for n, t in self.stage_extra]
        return StructType(fields)


ORDERS_SCHEMA = schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    *[(c, TS) for c in ORDER_TIMESTAMPS], ("delivery_time_days", INT))

FACT_SCHEMA = schema(
    ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S), ("review_id", S),
    ("shipping_limit_date", TS), ("price", D), ("freight_value", D), ("total_item_cost", D),
    ("order_purchase_timestamp", TS), ("date_key", L))

# Parents come before children; merges and publishing follow this order.
WAREHOUSE: list[TableSpec] = [
    TableSpec("dim_date", "stage_date", schema(
        ("order_date", TS), ("date_key", L), ("day", L), ("month", L), ("year", L),
        ("is_weekend", B)), key=("date_key",), stage_extra=()),
    TableSpec("dim_geolocation", "stage_geolocation", schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
        key=("geolocation_zip_code_prefix",)),
    TableSpec("dim_product_name", "stage_product_name", schema(
        ("product_category_name", S), ("product_category_name_english", S)),
        key=("product_category_name",)),
    TableSpec("dim_products", "stage_products", schema(
        ("product_id", S), ("product_category_name", S), *[(c, D) for c in PRODUCT_MEASURES],
        ("product_category_name_english", S)), key=("product_id",),
        stage_extra=((ORDER_COL, L), ("lookup_row_pos", L))),
    TableSpec("dim_customers", "stage_customers", schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)), key=("customer_id",)),
    TableSpec("dim_sellers", "stage_sellers", schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)), key=("seller_id",)),
    TableSpec("dim_orders", "stage_orders", ORDERS_SCHEMA, key=("order_id",),
              foreign_keys=(ForeignKey("customer_id", "dim_customers", "customer_id"),)),
    TableSpec("dim_orders_details", "stage_orders_details", schema(
        ("review_id", S), ("order_id", S), ("review_score", INT), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS)), key=("review_id", "order_id"),
        unique=(("review_id",),),
        foreign_keys=(ForeignKey("order_id", "dim_orders", "order_id"),),
        stage_types={"review_score": L}),
    TableSpec("dim_order_payments", "stage_order_payments", schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
        key=("order_id", "payment_sequential"),
        foreign_keys=(ForeignKey("order_id", "dim_orders", "order_id"),)),
    TableSpec("fact_order_items", "stage_order_items", FACT_SCHEMA,
              key=("order_id", "order_item_id"), required=("date_key",),
              foreign_keys=(
                  ForeignKey("order_id", "dim_orders", "order_id"),
                  ForeignKey("product_id", "dim_products", "product_id"),
                  ForeignKey("seller_id", "dim_sellers", "seller_id"),
                  ForeignKey("review_id", "dim_orders_details", "review_id"),
              )),
]

TABLES: dict[str, TableSpec] = {t.name: t for t in WAREHOUSE}
BY_STAGE: dict[str, TableSpec] = {t.stage: t for t in WAREHOUSE}
