"""Approximate answers from mergeable sketches.

Both sketches are partial aggregates: each task builds its own sketch and the
shuffle moves sketches, not rows, so a hot group stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01


def approx_price_quantiles(transacciones: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of unit price per transaction and energy type.

    Each answer is a price from the group whose rank is within ``n / accuracy``
    of the exact one.
    """
    rows = transacciones.where(F.col("tipo_transaccion").isin("venta", "compra") & F.col("precio").isNotNull())
    q = F.percentile_approx("precio", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("tipo_transaccion", "tipo_energia")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("tipo_transaccion", "tipo_energia", "rows",
                    F.col("_q")[0].cast("float").alias("p50"), F.col("_q")[1].cast("float").alias("p90"),
                    F.col("_q")[2].cast("float").alias("p99")))


def approx_distinct_buyers(transacciones: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per load day and energy type: sale rows and an estimate of distinct buyer names."""
    sales = transacciones.where(F.col("tipo_transaccion") == "venta")
    return sales.groupBy("load_date", "tipo_energia").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("nombre_entidad", rsd).alias("buyers"))
