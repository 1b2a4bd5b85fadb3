"""Models fitted on transactions: price-volume lines and client segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.lake_queries import amount
from tidelake.functions.rules import STAGED_TRANSACCIONES_SQL as _T
from tidelake.session import checkpoint_root


def volume_price_regression(transacciones: DataFrame) -> DataFrame:
    """Per transaction and energy type, the least-squares line of price on quantity.

    Uses Spark's numerically stable regression aggregates, which merge
    per-task moments instead of collecting points.  With fewer than two
    points or a constant quantity the slope is null and the intercept is the
    mean price; r2 is null when the slope is null or the price is constant.
    """
    x = F.col("cantidad_comprada").cast("double")
    y = F.col("precio").cast("double")
    rows = transacciones.where(F.col("tipo_transaccion").isin("venta", "compra") & (x > 0) & y.isNotNull())
    fitted = rows.groupBy("tipo_transaccion", "tipo_energia").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.avg(y).alias("_ybar"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"))
    slope = F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("_slope"))
    return fitted.select(
        "tipo_transaccion", "tipo_energia", "n",
        F.when(slope.isNull(), F.col("_ybar")).otherwise(F.col("_intercept")).alias("intercept"),
        slope.alias("slope"),
        F.when(slope.isNotNull() & (F.col("_vy") > 0), F.col("_r2")).alias("r2"))


# Energy families for the mix features, each with the stem its spellings start
# with once accents, marks, spaces and punctuation are removed.
ENERGY_STEMS = (("hidroelectrica", "hidroelec"), ("hidrica", "hidric"), ("termica", "termic"),
                ("eolica", "eolic"), ("solar", "solar"), ("nuclear", "nuclear"), ("biomasa", "biomas"))


def energy_family(c: F.Column) -> F.Column:
    """The energy family of a raw or staged spelling ('Eólica', 'EOLICA ', 'bio-masa'), else 'otra'."""
    folded = F.translate(F.lower(c), "áéíóúüàèìòù", "aeiouuaeiou")
    letters = F.regexp_replace(F.regexp_replace(folded, r"\p{M}", ""), r"[^a-z]", "")
    family = F.lit("otra")
    for name, stem in reversed(ENERGY_STEMS):
        family = F.when(letters.startswith(stem), F.lit(name)).otherwise(family)
    return F.when(c.isNull(), F.lit("otra")).otherwise(family)


FEATURES = ("volume", "frequency", "price", "main_share")


def client_energy(transacciones: DataFrame) -> DataFrame:
    """Sales, kWh and money per client name and energy type, from sales with positive quantity and price."""
    sales = transacciones.where((F.col("tipo_transaccion") == "venta") & F.col("nombre_entidad").isNotNull()
                                & (F.col("cantidad_comprada") > 0) & (F.col("precio") > 0))
    return sales.groupBy("nombre_entidad", "tipo_energia").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("cantidad_comprada").cast("double")).alias("kwh"),
        F.sum(amount().cast("double")).alias("billed"))


def client_features(per_energy: DataFrame) -> DataFrame:
    """Buying behaviour per client name, each feature standardized over all clients.

    ``volume`` and ``frequency`` are the logarithms of kWh and sales, ``price``
    is money per kWh and ``main_share`` the largest energy type's share.  A
    feature that all clients share is 0.
    """
    clients = per_energy.groupBy("nombre_entidad").agg(
        F.sum("sales").alias("sales"), F.sum("kwh").alias("kwh"), F.sum("billed").alias("billed"),
        F.max("kwh").alias("_main")).withColumns({
            "avg_price": F.col("billed") / F.col("kwh"), "volume": F.log("kwh"), "frequency": F.log("sales"),
            "price": F.col("billed") / F.col("kwh"), "main_share": F.col("_main") / F.col("kwh")}).drop("_main")
    stats = clients.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in FEATURES for f in (F.avg, F.stddev_pop))).first()
    return clients.withColumns({
        c: (F.col(c) - F.lit(stats[f"avg_{c}"])) / F.lit(stats[f"stddev_pop_{c}"])
        if (stats[f"stddev_pop_{c}"] or 0) > 1e-12 else F.lit(0.0) for c in FEATURES})


def _segmented(transacciones: DataFrame, k: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Sums per client and energy type, and clients with features and segment; both checkpointed."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    checkpoint_root(transacciones.sparkSession)
    per_energy = client_energy(transacciones).checkpoint()
    clients = client_features(per_energy)
    if clients.isEmpty():
        return per_energy, clients.withColumn("segment", F.lit(1))
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(clients).checkpoint()
    model = KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=200, tol=1e-6).fit(table)
    found = model.transform(table).drop("_features").checkpoint()
    # There are at most k clusters; they are numbered by falling volume.
    order = found.groupBy("_cluster").agg(F.sum("kwh").alias("kwh")).orderBy(F.desc("kwh"), "_cluster").collect()
    number = F.create_map(*(F.lit(x) for i, r in enumerate(order) for x in (r["_cluster"], i + 1)))
    return per_energy, found.withColumn("segment", number[F.col("_cluster")]).drop("_cluster")


def client_segments(transacciones: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster clients into at most ``k`` segments by volume, frequency, price and energy mix.

    Spark ML's distributed k-means on :func:`client_features`.  Segment 1 sells the most kWh.
    """
    return _segmented(transacciones, k, seed)[1].select(
        "nombre_entidad", "segment", "sales", "kwh", "avg_price", "billed", *FEATURES)


def client_segments_profile(transacciones: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Each segment's clients, kWh, average price, main energy type and centre."""
    per_energy, clients = _segmented(transacciones, k, seed)
    totals = clients.groupBy("segment").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("kwh").alias("kwh"), (F.sum("billed") / F.sum("kwh")).alias("avg_price"),
        F.array(*(F.avg(c) for c in FEATURES)).alias("centre"))
    main = (per_energy.join(clients.select("nombre_entidad", "segment"), "nombre_entidad")
            .groupBy("segment", "tipo_energia").agg(F.sum("kwh").alias("kwh"))
            .groupBy("segment").agg(F.max_by("tipo_energia", "kwh").alias("main_energy")))
    return totals.join(main, "segment").select("segment", "clients", "kwh", "avg_price", "main_energy", "centre")


# Reference SQL for the regression, over the raw tables.
VOLUME_PRICE_REGRESSION_SQL = f"""WITH t AS ({_T}), r AS (
SELECT tipo_transaccion, tipo_energia, CAST(cantidad_comprada AS DOUBLE) AS x, CAST(precio AS DOUBLE) AS y FROM t
WHERE tipo_transaccion IN ('venta', 'compra') AND cantidad_comprada > 0 AND precio IS NOT NULL),
g AS (SELECT tipo_transaccion, tipo_energia, count(*) AS n, regr_slope(y, x) AS s, regr_intercept(y, x) AS i,
             regr_r2(y, x) AS r2, avg(y) AS ybar, var_pop(x) AS vx, var_pop(y) AS vy
      FROM r GROUP BY tipo_transaccion, tipo_energia)
SELECT tipo_transaccion, tipo_energia, n,
       CASE WHEN n >= 2 AND vx > 0 THEN i ELSE ybar END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN s END AS slope,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r2 END AS r2
FROM g"""
