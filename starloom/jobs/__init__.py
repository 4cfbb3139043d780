"""Runnable jobs: each takes a session and the folder holding the nine exports
(``shop_*.parquet``) and returns its result as a DataFrame."""
