"""Demand forecasts: how much energy of each type clients will buy on coming days.

A type's forecast is the median of its daily sales over the last weeks,
carried forward by the growth of all sales together.  The median ignores
single days with huge orders, and the growth is fitted to all types at once
because a single type's days vary too much to show it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.rules import STAGED_TRANSACCIONES_SQL as _T
from tidelake.operators.trade import is_sale

#: Load days that a type's usual level is taken from.
LEVEL_DAYS = 28
#: The growth over the forecast days stays between half and double.
MOST_GROWTH = 2.0


def daily_demand(transacciones: DataFrame) -> DataFrame:
    """``tipo_energia, load_date, sold_kwh``: the energy sold, null and unknown quantities left out."""
    return transacciones.where(is_sale()).groupBy("tipo_energia", "load_date").agg(
        F.coalesce(F.sum(F.col("cantidad_comprada").cast("double")), F.lit(0.0)).alias("sold_kwh"))


def load_days(transacciones: DataFrame) -> list[str]:
    return sorted(r["load_date"] for r in transacciones.select("load_date").distinct().collect())


def forecast_demand(daily: DataFrame, known_days: Sequence[str], coming_days: Sequence[str]) -> DataFrame:
    """``tipo_energia, load_date, forecast_kwh`` for each type in ``daily`` and each of the coming days.

    Only sales of ``known_days`` are used.  A type without any gets 0, and a
    known day without sales of a type counts as 0.
    """
    number = F.unix_date(F.col("load_date").cast("date"))
    totals = daily.where(F.col("load_date").isin(list(known_days))).groupBy("load_date").agg(F.sum("sold_kwh").alias("kwh"))
    line = totals.agg(F.regr_slope("kwh", number).alias("slope"), F.regr_intercept("kwh", number).alias("start")).first()

    def fitted(day: float) -> float:
        return line["start"] + line["slope"] * day

    recent = list(known_days[-LEVEL_DAYS:])
    numbers = {d: dt.date.fromisoformat(d).toordinal() - dt.date(1970, 1, 1).toordinal() for d in [*recent, *coming_days]}
    usual = fitted(sum(numbers[d] for d in recent) / len(recent)) if recent and line["slope"] is not None else 0.0
    growth = {d: min(max(fitted(numbers[d]) / usual, 1 / MOST_GROWTH), MOST_GROWTH) if usual > 0 else 1.0 for d in coming_days}

    sold = F.collect_list(F.when(F.col("load_date").isin(recent), F.col("sold_kwh")))  # at most LEVEL_DAYS numbers
    levels = daily.groupBy("tipo_energia").agg(sold.alias("sold"))
    every_day = F.array_sort(F.concat("sold", F.array_repeat(F.lit(0.0), F.lit(len(recent)) - F.size("sold"))))
    half = len(recent) // 2
    median = (F.get("every_day", F.lit(half)) + F.get("every_day", F.lit(half if len(recent) % 2 else max(half - 1, 0)))) / 2
    coming = F.explode(F.array(*[F.struct(F.lit(d).alias("load_date"), F.lit(g).alias("growth")) for d, g in growth.items()]))
    return (levels.withColumn("every_day", every_day).select("tipo_energia", median.alias("level"), coming.alias("day"))
            .select("tipo_energia", "day.load_date",
                    F.greatest(F.coalesce(F.col("level") * F.col("day.growth"), F.lit(0.0)), F.lit(0.0)).alias("forecast_kwh")))


def forecast_held_out_days(transacciones: DataFrame, held_out: int = 14) -> DataFrame:
    """Forecasts for the last load days from the days before them, beside what was sold.

    Returns a row for every type ever sold and every held-out day.
    """
    daily, days = daily_demand(transacciones), load_days(transacciones)
    known, coming = days[:-held_out], days[-held_out:]
    if not days:
        return daily.select("tipo_energia", "load_date", F.lit(0.0).alias("forecast_kwh"), "sold_kwh")
    forecast = forecast_demand(daily, known, coming).alias("f")
    same = F.col("f.tipo_energia").eqNullSafe(F.col("d.tipo_energia")) & (F.col("f.load_date") == F.col("d.load_date"))
    return forecast.join(daily.alias("d"), same, "left").select(
        "f.tipo_energia", "f.load_date", "forecast_kwh", F.coalesce("sold_kwh", F.lit(0.0)).alias("sold_kwh"))


def forecast_next_days(transacciones: DataFrame, days: int = 14) -> DataFrame:
    """Forecasts for the calendar days after the last load, from all loads."""
    daily, known = daily_demand(transacciones), load_days(transacciones)
    if not known:
        return daily.select("tipo_energia", "load_date", F.lit(0.0).alias("forecast_kwh"))
    last = dt.date.fromisoformat(known[-1])
    return forecast_demand(daily, known, [(last + dt.timedelta(n)).isoformat() for n in range(1, days + 1)])


#: What was sold on the last 14 load days, for every type ever sold.
HELD_OUT_DEMAND_SQL = f"""WITH t AS ({_T}), days AS (SELECT DISTINCT load_date FROM t ORDER BY load_date DESC LIMIT 14),
types AS (SELECT DISTINCT tipo_energia FROM t WHERE tipo_transaccion = 'venta')
SELECT types.tipo_energia, days.load_date, coalesce(sum(CAST(t.cantidad_comprada AS DOUBLE)), 0) AS sold_kwh
FROM types CROSS JOIN days LEFT JOIN t ON t.tipo_transaccion = 'venta' AND t.load_date = days.load_date
 AND t.tipo_energia IS NOT DISTINCT FROM types.tipo_energia GROUP BY ALL"""
