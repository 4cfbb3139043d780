"""Structured Streaming versions of the loads: stateful aggregates written to
append-only changelogs, read back as current tables."""

from starloom.streaming.changelog import current_view, run_to_changelog
from starloom.streaming.loads import (
    current_fact_items,
    current_orders,
    current_zip_centroids,
    purchase_times,
    stream_fact_items,
    stream_orders,
    stream_zip_centroids,
)

__all__ = [
    "current_fact_items",
    "current_orders",
    "current_view",
    "current_zip_centroids",
    "purchase_times",
    "run_to_changelog",
    "stream_fact_items",
    "stream_orders",
    "stream_zip_centroids",
]
