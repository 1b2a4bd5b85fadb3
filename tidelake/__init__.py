"""tidelake: a Spark data lake for daily CSV exports.

An operational system exports clients (``clientes``), suppliers
(``proveedores``) and transactions (``transacciones``) as CSV files into
per-branch inbox folders.  tidelake lands those files in a raw zone
partitioned by load day, stages them as typed Parquet with a fixed set of
column rules, registers the staged folders as catalog tables and answers
batch and streaming questions about them with the DataFrame API.

Subpackages:

* :mod:`tidelake.functions` - column rules (upper/lower case, hyphen removal,
  strict number parsing) and text rendering.
* :mod:`tidelake.sources` - inbox routing, landing, raw CSV scans, staged
  Parquet writes, compaction, catalog registration and result export.
* :mod:`tidelake.operators` - the queries: the three lake queries and the
  reports, data-quality checks, client master data, sketches and models.
* :mod:`tidelake.plans` - whole jobs: staging runs, backfills, the daily
  run, and table-level jobs that take ``(spark, root)``.
* :mod:`tidelake.streaming` - Structured Streaming versions of staging and
  of the running reports.
"""

__version__ = "0.1.0"
