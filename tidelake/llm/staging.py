"""Settings and intermediate tables that the text operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidelake.session import checkpoint_root

#: Bytes of text handed to a Python worker at once.  Documents differ in length
#: by a factor of thousands, so batches are bounded by size and not only by rows.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of this session by bytes, for texts of any length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    This cuts the lineage: what follows reads the files, also after an
    executor was lost, and never computes ``df`` again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
