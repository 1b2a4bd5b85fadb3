"""Export tables kept as Parquet snapshots: ``<root>/<name>.parquet``.

Each snapshot holds an entity's raw export text with the ``load_date`` of the
load it came from, and ``export_files`` holds the listing of the branch
inboxes.  :func:`staged_table` applies the staging rules on read, so a query
sees exactly what the staged zone would hold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidelake.functions.rules import DEFAULT_RULES, Rule, standardize
from tidelake.session import JOB_CONF, TASK_BOUNDS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A snapshot table as it is; the session's tasks scan, group and join bounded parts of it and don't sort them by day to write them."""
    for key in TASK_BOUNDS:
        spark.conf.set(key, JOB_CONF[key])
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged_table(spark: SparkSession, root: str, name: str, rules: Mapping[str, Rule] = DEFAULT_RULES) -> DataFrame:
    return standardize(read_table(spark, root, name), rules)
