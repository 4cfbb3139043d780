"""starloom: turns raw marketplace exports into an analytics-ready star schema on Spark.

Subpackages:

- ``functions``: column expressions (text folding, zips, timestamps, day keys);
- ``operators``: generic DataFrame operators (keep-first, medians, merges, checks);
- ``sources``: declared-schema reads, CSV scans, manifest extraction, JDBC export;
- ``plans``: the cleaners, the star model, table loads, the all-or-nothing warehouse
  run and reports over the warehouse;
- ``streaming``: the same loads kept current from streams;
- ``jobs``: runnable jobs taking a session and an export folder.
"""

__version__ = "0.1.0"
