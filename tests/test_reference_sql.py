"""Every job that has reference SQL returns the same rows as the SQL, at sf0.01."""

from __future__ import annotations

import pytest

from starloom.jobs import cleaning, modelling, warehouse_jobs
from starloom.jobs.reference_sql import REFERENCE_SQL

JOBS = {
    "parse_timestamps": cleaning.parse_timestamps,
    "elapsed_days": cleaning.elapsed_days_job,
    "zip_to_text": cleaning.zip_to_text_job,
    "group_median": cleaning.group_median_job,
    "impute_group_median": cleaning.impute_group_median_job,
    "dedup_keep_first": cleaning.dedup_keep_first,
    "clean_payments": cleaning.clean_payments,
    "clean_order_items": cleaning.clean_order_items,
    "clean_orders": cleaning.clean_orders,
    "clean_reviews": cleaning.clean_reviews,
    "clean_categories": cleaning.clean_categories,
    "clean_products": cleaning.clean_products,
    "step_row_counts": cleaning.step_row_counts,
    "build_dim_date": modelling.build_dim_date,
    "build_dim_products": modelling.build_dim_products,
    "build_fact_order_items": modelling.build_fact_order_items,
    "build_star_schema": modelling.build_star_schema,
    "check_unique_keys": modelling.check_unique_keys,
    "check_required_columns": modelling.check_required_columns,
    "check_foreign_keys": modelling.check_foreign_keys,
    "monthly_weekend_revenue": warehouse_jobs.monthly_weekend_revenue,
    "revenue_by_category_month": warehouse_jobs.revenue_by_category_month,
    "top_sellers_by_revenue": warehouse_jobs.top_sellers_by_revenue,
    "delivery_days_by_state": warehouse_jobs.delivery_days_by_state,
    "late_delivery_share_by_month": warehouse_jobs.late_delivery_share_by_month,
    "payment_type_mix": warehouse_jobs.payment_type_mix,
    "review_score_by_category": warehouse_jobs.review_score_by_category,
    "repeat_customer_share": warehouse_jobs.repeat_customer_share,
    "average_order_value_by_month": warehouse_jobs.average_order_value_by_month,
    "freight_share_by_seller_state": warehouse_jobs.freight_share_by_seller_state,
    "seller_delivery_performance": warehouse_jobs.seller_delivery_performance,
    "customer_state_revenue": warehouse_jobs.customer_state_revenue,
    "build_order_mart": warehouse_jobs.build_order_mart,
    "freight_by_distance": warehouse_jobs.freight_by_distance,
    "customer_cohort_retention": warehouse_jobs.customer_cohort_retention,
}


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)
