"""Reference SQL (DuckDB dialect) stating what the cleaning, modelling, check and
report jobs return, over the raw exports registered as views under their file
names (``shop_orders``, ...). Tests run each statement and compare it with the job.

The city rule needs Unicode NFKD, which DuckDB lacks, so statements leave city
columns out; jobs whose main output is a folded city have no statement here.
"""

from __future__ import annotations

from starloom.specs import ORDER_TIMESTAMPS, PRODUCT_MEASURES

# Python's str.strip() white space: ASCII space and controls, the information
# separators, NEL, no-break space and the Unicode space characters.
WHITE_SPACE_CLASS = (
    r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]"
)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def zip_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,4}}') "
            f"THEN lpad({expr}, 5, '0') ELSE {expr} END")


def days_sql(start: str, end: str) -> str:
    return (f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS INTEGER)")


def date_key_sql(expr: str) -> str:
    return f"CAST(year({expr}) * 10000 + month({expr}) * 100 + day({expr}) AS BIGINT)"


_TS = ", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" for c in ORDER_TIMESTAMPS)
_MEASURES = ", ".join(PRODUCT_MEASURES)

# Cleaned orders, first row per order, with row_pos kept.
CLEAN_ORDERS_BODY = f"""
SELECT order_id, customer_id, order_status, {_TS},
       {days_sql('CAST(order_purchase_timestamp AS TIMESTAMP)',
                 'CAST(order_delivered_customer_date AS TIMESTAMP)')} AS delivery_time_days,
       row_pos
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_pos) = 1
"""

CLEAN_ITEMS_BODY = """
SELECT order_id, order_item_id, product_id, seller_id,
       CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
       price, freight_value, price + freight_value AS total_item_cost, row_pos
FROM shop_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
"""

CLEAN_REVIEWS_BODY = """
SELECT review_id, order_id, review_score,
       coalesce(review_comment_title, 'no comment provided') AS review_comment_title,
       coalesce(review_comment_message, 'no comment provided') AS review_comment_message,
       CAST(review_creation_date AS TIMESTAMP) AS review_creation_date,
       CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp, row_pos
FROM shop_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY row_pos) = 1
"""

CLEAN_PAYMENTS_BODY = """
SELECT order_id, payment_sequential, lower(payment_type) AS payment_type,
       payment_installments, payment_value, row_pos
FROM shop_payments
"""

CLEAN_CATEGORIES_BODY = f"""
SELECT lower({strip_sql('product_category_name')}) AS product_category_name,
       lower({strip_sql('product_category_name_english')}) AS product_category_name_english,
       row_pos
FROM shop_categories
"""

_MEDIANS = ", ".join(f"median({c}) AS m_{c}" for c in PRODUCT_MEASURES)
_FILLED = ", ".join(f"coalesce(p.{c}, m.m_{c}) AS {c}" for c in PRODUCT_MEASURES)

CATEGORISED_PRODUCTS_BODY = f"""
SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
       {_MEASURES}, row_pos
FROM shop_products
"""

CLEAN_PRODUCTS_BODY = f"""
WITH p AS ({CATEGORISED_PRODUCTS_BODY}),
m AS (SELECT product_category_name, {_MEDIANS} FROM p GROUP BY product_category_name)
SELECT p.product_id, p.product_category_name, {_FILLED}, p.row_pos
FROM p LEFT JOIN m USING (product_category_name)
QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY p.row_pos) = 1
"""

DIM_PRODUCTS_BODY = f"""
SELECT p.product_id, p.product_category_name, {_MEASURES.replace('product_', 'p.product_')},
       c.product_category_name_english, p.row_pos, c.row_pos AS lookup_row_pos
FROM ({CLEAN_PRODUCTS_BODY}) p LEFT JOIN ({CLEAN_CATEGORIES_BODY}) c
  ON p.product_category_name = c.product_category_name
"""

FACT_BODY = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, CAST(NULL AS VARCHAR) AS review_id,
       i.shipping_limit_date, i.price, i.freight_value, i.total_item_cost,
       o.order_purchase_timestamp, {date_key_sql('o.order_purchase_timestamp')} AS date_key,
       i.row_pos
FROM ({CLEAN_ITEMS_BODY}) i LEFT JOIN (SELECT order_id, order_purchase_timestamp
                                       FROM ({CLEAN_ORDERS_BODY})) o USING (order_id)
"""

DIM_DATE_BODY = f"""
SELECT DISTINCT order_purchase_timestamp AS order_date,
       {date_key_sql('order_purchase_timestamp')} AS date_key,
       CAST(day(order_purchase_timestamp) AS BIGINT) AS day,
       CAST(month(order_purchase_timestamp) AS BIGINT) AS month,
       CAST(year(order_purchase_timestamp) AS BIGINT) AS year,
       isodow(order_purchase_timestamp) >= 6 AS is_weekend
FROM ({CLEAN_ORDERS_BODY})
"""

CUSTOMER_KEYS_BODY = f"""
SELECT customer_id, customer_unique_id,
       {zip_sql('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       upper({strip_sql('customer_state')}) AS customer_state, row_pos
FROM shop_customers WHERE customer_unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_pos) = 1
"""

SELLER_KEYS_BODY = f"""
SELECT seller_id, {zip_sql('seller_zip_code_prefix')} AS seller_zip_code_prefix,
       upper(seller_state) AS seller_state, row_pos
FROM shop_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY row_pos) = 1
"""

GEO_KEYS_BODY = f"""
SELECT z AS geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng
FROM (SELECT {zip_sql('geolocation_zip_code_prefix')} AS z, geolocation_lat, geolocation_lng
      FROM shop_geolocation)
WHERE z IS NOT NULL GROUP BY z
"""

# The ten staged tables (key columns and everything reports need; no city columns).
STAGED_CTES = f"""
stage_orders AS ({CLEAN_ORDERS_BODY}),
stage_order_items AS ({FACT_BODY}),
stage_orders_details AS ({CLEAN_REVIEWS_BODY}),
stage_order_payments AS ({CLEAN_PAYMENTS_BODY}),
stage_product_name AS ({CLEAN_CATEGORIES_BODY}),
stage_products AS ({DIM_PRODUCTS_BODY}),
stage_date AS ({DIM_DATE_BODY}),
stage_customers AS ({CUSTOMER_KEYS_BODY}),
stage_sellers AS ({SELLER_KEYS_BODY}),
stage_geolocation AS ({GEO_KEYS_BODY})
"""

# The warehouse a load of every row into an empty warehouse stores, when it loads.
WAREHOUSE_CTES = STAGED_CTES + """,
dim_orders AS (SELECT * FROM stage_orders),
dim_customers AS (SELECT * FROM stage_customers),
dim_sellers AS (SELECT * FROM stage_sellers),
dim_orders_details AS (SELECT * FROM stage_orders_details),
dim_order_payments AS (SELECT * FROM stage_order_payments
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY row_pos) = 1),
dim_products AS (SELECT * FROM stage_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos, lookup_row_pos) = 1),
dim_date AS (SELECT date_key, min(order_date) AS order_date, any_value(day) AS day,
  any_value(month) AS month, any_value(year) AS year, any_value(is_weekend) AS is_weekend
  FROM stage_date GROUP BY date_key),
fact_order_items AS (SELECT * FROM stage_order_items
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_pos) = 1)
"""


REFERENCE_SQL: dict[str, str] = {
    # scalar rules and operators
    "parse_timestamps": f"SELECT row_pos, {_TS} FROM shop_orders",
    "elapsed_days": f"""
        WITH o AS (SELECT row_pos, {_TS} FROM shop_orders)
        SELECT row_pos,
          {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')}
            AS delivery_time_days,
          {days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')}
            AS days_past_estimate
        FROM o""",
    "zip_to_text": f"""
        SELECT raw_zip, {zip_sql('raw_zip')} AS zip FROM (
          SELECT customer_zip_code_prefix AS raw_zip FROM shop_customers
          UNION SELECT seller_zip_code_prefix FROM shop_sellers
          UNION SELECT geolocation_zip_code_prefix FROM shop_geolocation)
        WHERE raw_zip IS NOT NULL""",
    "group_median": f"""
        SELECT product_category_name, count(*) AS row_count,
          {", ".join(f"median({c}) AS {c}" for c in PRODUCT_MEASURES)}
        FROM ({CATEGORISED_PRODUCTS_BODY}) GROUP BY product_category_name""",
    "impute_group_median": f"""
        WITH p AS ({CATEGORISED_PRODUCTS_BODY}),
        m AS (SELECT product_category_name, {_MEDIANS} FROM p GROUP BY 1)
        SELECT p.row_pos, p.product_category_name, {_FILLED}
        FROM p LEFT JOIN m USING (product_category_name)""",
    "dedup_keep_first": """
        SELECT * FROM shop_order_items
        QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_pos) = 1""",
    # cleaners
    "clean_payments": f"SELECT * EXCLUDE (row_pos) FROM ({CLEAN_PAYMENTS_BODY})",
    "clean_order_items": f"SELECT * EXCLUDE (row_pos) FROM ({CLEAN_ITEMS_BODY})",
    "clean_orders": f"SELECT * EXCLUDE (row_pos) FROM ({CLEAN_ORDERS_BODY})",
    "clean_reviews": f"SELECT * EXCLUDE (row_pos) FROM ({CLEAN_REVIEWS_BODY})",
    "clean_categories": f"SELECT * EXCLUDE (row_pos) FROM ({CLEAN_CATEGORIES_BODY})",
    "clean_products": f"SELECT * EXCLUDE (row_pos) FROM ({CLEAN_PRODUCTS_BODY})",
    # model
    "build_dim_date": DIM_DATE_BODY,
    "build_dim_products": f"SELECT * EXCLUDE (row_pos, lookup_row_pos) FROM ({DIM_PRODUCTS_BODY})",
    "build_fact_order_items": f"SELECT * EXCLUDE (row_pos) FROM ({FACT_BODY})",
    "build_star_schema": f"""
        WITH {STAGED_CTES}
        SELECT 'stage_date' AS table_name, count(*) AS row_count FROM stage_date
        UNION ALL SELECT 'stage_geolocation', count(*) FROM stage_geolocation
        UNION ALL SELECT 'stage_product_name', count(*) FROM stage_product_name
        UNION ALL SELECT 'stage_products', count(*) FROM stage_products
        UNION ALL SELECT 'stage_customers', count(*) FROM stage_customers
        UNION ALL SELECT 'stage_sellers', count(*) FROM stage_sellers
        UNION ALL SELECT 'stage_orders', count(*) FROM stage_orders
        UNION ALL SELECT 'stage_orders_details', count(*) FROM stage_orders_details
        UNION ALL SELECT 'stage_order_payments', count(*) FROM stage_order_payments
        UNION ALL SELECT 'stage_order_items', count(*) FROM stage_order_items""",
}


def _unique_sql(table: str, cols: list[str]) -> str:
    nonnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, "
            f"{value} AS key_value, count(*) AS row_count FROM {table} WHERE {nonnull} "
            f"GROUP BY {', '.join(cols)} HAVING count(*) > 1")


_KEYS = [
    ("stage_date", ["date_key"]),
    ("stage_geolocation", ["geolocation_zip_code_prefix"]),
    ("stage_product_name", ["product_category_name"]),
    ("stage_products", ["product_id"]),
    ("stage_customers", ["customer_id"]),
    ("stage_sellers", ["seller_id"]),
    ("stage_orders", ["order_id"]),
    ("stage_orders_details", ["review_id", "order_id"]),
    ("stage_orders_details", ["review_id"]),
    ("stage_order_payments", ["order_id", "payment_sequential"]),
    ("stage_order_items", ["order_id", "order_item_id"]),
]

REFERENCE_SQL["check_unique_keys"] = (
    f"WITH {STAGED_CTES} " + " UNION ALL ".join(_unique_sql(t, c) for t, c in _KEYS))

_REQUIRED = list(dict.fromkeys((t, c) for t, cols in _KEYS for c in cols)) + [
    ("stage_order_items", "date_key")]

REFERENCE_SQL["check_required_columns"] = f"WITH {STAGED_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS null_rows FROM {t}" for t, c in _REQUIRED)

_FKS = [
    ("stage_orders", "customer_id", "stage_customers", "customer_id"),
    ("stage_orders_details", "order_id", "stage_orders", "order_id"),
    ("stage_order_payments", "order_id", "stage_orders", "order_id"),
    ("stage_order_items", "order_id", "stage_orders", "order_id"),
    ("stage_order_items", "product_id", "stage_products", "product_id"),
    ("stage_order_items", "seller_id", "stage_sellers", "seller_id"),
    ("stage_order_items", "review_id", "stage_orders_details", "review_id"),
]

REFERENCE_SQL["check_foreign_keys"] = f"WITH {STAGED_CTES} " + " UNION ALL ".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table, "
    f"count(*) AS orphan_rows, count(DISTINCT c.{cc}) AS orphan_keys "
    f"FROM {ct} c WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN "
    f"(SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)" for ct, cc, pt, pc in _FKS)

REFERENCE_SQL["step_row_counts"] = f"""
    WITH {STAGED_CTES},
    geo AS (SELECT {zip_sql('geolocation_zip_code_prefix')} AS z FROM shop_geolocation)
    SELECT 'clean_geolocation' AS step, (SELECT count(*) FROM geo) AS rows_in,
      (SELECT count(*) FROM stage_geolocation) AS rows_out,
      (SELECT count(DISTINCT z) FROM geo) AS keys_in
    UNION ALL SELECT 'clean_customers', (SELECT count(*) FROM shop_customers),
      (SELECT count(*) FROM stage_customers),
      (SELECT count(DISTINCT customer_id) FROM shop_customers)
    UNION ALL SELECT 'clean_products', (SELECT count(*) FROM shop_products),
      (SELECT count(*) FROM ({CLEAN_PRODUCTS_BODY})),
      (SELECT count(DISTINCT product_id) FROM shop_products)
    UNION ALL SELECT 'clean_sellers', (SELECT count(*) FROM shop_sellers),
      (SELECT count(*) FROM stage_sellers), (SELECT count(DISTINCT seller_id) FROM shop_sellers)
    UNION ALL SELECT 'clean_reviews', (SELECT count(*) FROM shop_reviews),
      (SELECT count(*) FROM stage_orders_details),
      (SELECT count(DISTINCT review_id) FROM shop_reviews)
    UNION ALL SELECT 'clean_payments', (SELECT count(*) FROM shop_payments),
      (SELECT count(*) FROM stage_order_payments),
      (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM shop_payments
                             WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL))
    UNION ALL SELECT 'clean_order_items', (SELECT count(*) FROM shop_order_items),
      (SELECT count(*) FROM ({CLEAN_ITEMS_BODY})),
      (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM shop_order_items
                             WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL))
    UNION ALL SELECT 'clean_orders', (SELECT count(*) FROM shop_orders),
      (SELECT count(*) FROM stage_orders), (SELECT count(DISTINCT order_id) FROM shop_orders)
    UNION ALL SELECT 'clean_categories', (SELECT count(*) FROM shop_categories),
      (SELECT count(*) FROM stage_product_name),
      (SELECT count(DISTINCT product_category_name) FROM stage_product_name)
"""

# Reports over the loaded warehouse.
REFERENCE_SQL.update({
    "monthly_weekend_revenue": f"""
        WITH {WAREHOUSE_CTES}
        SELECT d.year, d.month, d.is_weekend, count(*) AS items, sum(f.total_item_cost) AS revenue
        FROM fact_order_items f JOIN dim_date d USING (date_key)
        GROUP BY d.year, d.month, d.is_weekend""",
    "revenue_by_category_month": f"""
        WITH {WAREHOUSE_CTES}
        SELECT CAST(year(f.order_purchase_timestamp) AS BIGINT) AS year,
               CAST(month(f.order_purchase_timestamp) AS BIGINT) AS month,
               p.product_category_name_english AS category_english,
               count(*) AS items, sum(f.price) AS revenue
        FROM fact_order_items f LEFT JOIN dim_products p USING (product_id)
        GROUP BY 1, 2, 3""",
    "top_sellers_by_revenue": f"""
        WITH {WAREHOUSE_CTES},
        s AS (SELECT seller_id, sum(price) AS revenue, count(*) AS items,
                     count(DISTINCT order_id) AS orders
              FROM fact_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id)
        SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER)
                 AS revenue_rank, seller_id, revenue, items, orders
        FROM s ORDER BY revenue DESC, seller_id LIMIT 10""",
    "delivery_days_by_state": f"""
        WITH {WAREHOUSE_CTES}
        SELECT c.customer_state, count(*) AS orders, avg(o.delivery_time_days) AS avg_delivery_days,
               max(o.delivery_time_days) AS max_delivery_days
        FROM dim_orders o JOIN dim_customers c USING (customer_id)
        WHERE o.delivery_time_days IS NOT NULL GROUP BY c.customer_state""",
    "late_delivery_share_by_month": f"""
        WITH {WAREHOUSE_CTES}
        SELECT CAST(year(order_purchase_timestamp) AS BIGINT) AS year,
               CAST(month(order_purchase_timestamp) AS BIGINT) AS month,
               count(*) AS delivered,
               count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
                 AS late,
               count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
                 / count(*) AS late_share
        FROM dim_orders WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1, 2""",
    "payment_type_mix": f"""
        WITH {WAREHOUSE_CTES}
        SELECT payment_type, count(*) AS payments, sum(payment_value) AS total_value,
               sum(payment_value) / (SELECT sum(payment_value) FROM dim_order_payments)
                 AS value_share
        FROM dim_order_payments GROUP BY payment_type""",
    "review_score_by_category": f"""
        WITH {WAREHOUSE_CTES},
        pairs AS (SELECT DISTINCT order_id, product_id FROM fact_order_items)
        SELECT p.product_category_name_english AS category_english, count(*) AS pairs,
               avg(r.review_score) AS avg_score
        FROM dim_orders_details r JOIN pairs USING (order_id)
        LEFT JOIN dim_products p USING (product_id)
        GROUP BY 1""",
    "repeat_customer_share": f"""
        WITH {WAREHOUSE_CTES},
        n AS (SELECT c.customer_unique_id, count(*) AS n
              FROM dim_orders o JOIN dim_customers c USING (customer_id) GROUP BY 1)
        SELECT count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
               count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_share FROM n""",
    "average_order_value_by_month": f"""
        WITH {WAREHOUSE_CTES}
        SELECT CAST(year(order_purchase_timestamp) AS BIGINT) AS year,
               CAST(month(order_purchase_timestamp) AS BIGINT) AS month,
               count(DISTINCT order_id) AS orders, sum(total_item_cost) AS revenue,
               sum(total_item_cost) / count(DISTINCT order_id) AS avg_order_value
        FROM fact_order_items GROUP BY 1, 2""",
    "freight_share_by_seller_state": f"""
        WITH {WAREHOUSE_CTES}
        SELECT s.seller_state, count(*) AS items, sum(f.freight_value) AS freight,
               sum(f.total_item_cost) AS cost,
               CASE WHEN sum(f.total_item_cost) <> 0
                    THEN sum(f.freight_value) / sum(f.total_item_cost) END AS freight_share
        FROM fact_order_items f JOIN dim_sellers s USING (seller_id)
        WHERE f.seller_id IS NOT NULL AND f.freight_value IS NOT NULL
        GROUP BY s.seller_state""",
    "seller_delivery_performance": f"""
        WITH {WAREHOUSE_CTES},
        po AS (SELECT seller_id, order_id, count(*) AS items FROM fact_order_items
               WHERE seller_id IS NOT NULL GROUP BY 1, 2),
        j AS (SELECT po.*, o.delivery_time_days,
                     o.order_delivered_customer_date IS NOT NULL AS delivered,
                     o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
              FROM po LEFT JOIN dim_orders o USING (order_id))
        SELECT seller_id, sum(items) AS items,
               sum(CASE WHEN delivered THEN items ELSE 0 END) AS delivered_items,
               sum(CASE WHEN delivered THEN items * delivery_time_days END)
                 / nullif(sum(CASE WHEN delivered THEN items ELSE 0 END), 0) AS avg_delivery_days,
               sum(CASE WHEN delivered AND late THEN items ELSE 0 END)
                 / nullif(sum(CASE WHEN delivered THEN items ELSE 0 END), 0) AS late_share
        FROM j GROUP BY seller_id""",
    "customer_state_revenue": f"""
        WITH {WAREHOUSE_CTES},
        po AS (SELECT order_id, sum(total_item_cost) AS revenue, count(*) AS items
               FROM fact_order_items GROUP BY order_id)
        SELECT CAST(year(o.order_purchase_timestamp) AS BIGINT) AS year,
               CAST(month(o.order_purchase_timestamp) AS BIGINT) AS month,
               c.customer_state, count(*) AS orders, sum(po.items) AS items,
               sum(po.revenue) AS revenue
        FROM po JOIN dim_orders o USING (order_id)
        LEFT JOIN dim_customers c USING (customer_id)
        GROUP BY 1, 2, 3""",
    "build_order_mart": f"""
        WITH {WAREHOUSE_CTES},
        i AS (SELECT order_id, count(*) AS item_count, sum(total_item_cost) AS item_cost FROM fact_order_items GROUP BY 1),
        p AS (SELECT order_id, count(*) AS payment_count, sum(payment_value) AS paid FROM dim_order_payments GROUP BY 1),
        r AS (SELECT order_id, count(*) AS review_count, avg(review_score) AS avg_review_score
              FROM dim_orders_details GROUP BY 1)
        SELECT o.order_id, o.order_purchase_timestamp, o.order_status, c.customer_unique_id, c.customer_state,
               coalesce(item_count, 0) AS item_count, item_cost, coalesce(payment_count, 0) AS payment_count, paid,
               round(paid - item_cost, 2) AS payment_gap, coalesce(review_count, 0) AS review_count, avg_review_score
        FROM dim_orders o LEFT JOIN dim_customers c USING (customer_id)
        LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)""",
    "freight_by_distance": f"""
        WITH {WAREHOUSE_CTES},
        placed AS (
          SELECT f.freight_value, o.delivery_time_days, radians(a.geolocation_lat) AS y1, radians(b.geolocation_lat) AS y2,
                 radians(b.geolocation_lng - a.geolocation_lng) AS dx
          FROM fact_order_items f LEFT JOIN dim_orders o USING (order_id)
          LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_sellers s USING (seller_id)
          LEFT JOIN stage_geolocation a ON a.geolocation_zip_code_prefix = s.seller_zip_code_prefix
          LEFT JOIN stage_geolocation b ON b.geolocation_zip_code_prefix = c.customer_zip_code_prefix)
        SELECT CAST(floor(6371 * 2 * asin(sqrt(least(1, pow(sin((y2 - y1) / 2), 2)
                 + cos(y1) * cos(y2) * pow(sin(dx / 2), 2)))) / 100) * 100 AS INTEGER) AS distance_from_km,
               count(*) AS items, avg(freight_value) AS avg_freight, avg(delivery_time_days) AS avg_delivery_days
        FROM placed GROUP BY 1""",
    "customer_cohort_retention": f"""
        WITH {WAREHOUSE_CTES},
        active AS (SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS m
                   FROM dim_orders o JOIN dim_customers c USING (customer_id)),
        dated AS (SELECT m, min(m) OVER (PARTITION BY person) AS first FROM active),
        counts AS (SELECT first, datediff('month', first, m) AS since, count(*) AS people FROM dated GROUP BY 1, 2)
        SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(since AS INTEGER) AS months_since, people,
               people / max(people) FILTER (WHERE since = 0) OVER (PARTITION BY first) AS retention
        FROM counts""",
})
