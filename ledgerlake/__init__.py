"""ledgerlake: retail, document and hotel analytics as Spark DataFrame jobs.

Every query is a function from DataFrames to a DataFrame, built from
DataFrame and Spark SQL operations so that Catalyst can push filters into
the Parquet scans, prune columns and pick join strategies, and so that the
work spreads over a cluster.  Each module under ``plans`` also offers a
``*_job(spark, base)`` entry point that reads the raw tables from a folder
and runs the query with its default parameters.

Sub-packages:

* ``sources``   - readers, writers and catalog helpers (Parquet, CSV, JSON,
  JDBC, report export).
* ``functions`` - small Column helpers: money, truncation, ages, labels.
* ``operators`` - reusable relational building blocks: deduplication, top-k,
  global ranks without a single-partition window, dense surrogate ids.
* ``plans``     - the complete queries and jobs.
* ``streaming`` - Structured Streaming versions of the running totals.
* ``jobs``      - every query's entry point by name; ``python -m ledgerlake``
  runs one from the command line.
"""

from ledgerlake.session import build_session, scratch_dir, work_root

__all__ = ["build_session", "scratch_dir", "work_root"]
