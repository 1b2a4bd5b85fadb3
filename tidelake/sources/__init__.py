"""Where data enters and leaves the lake: inboxes, raw CSV, staged Parquet,
the catalog and saved results."""
