"""Exchange rates: FX indicator records re-keyed from areas to currencies.

Several areas share a currency, so a currency's rate for a year is the value of the last
FX record among all its areas, ordered by load time, load id and position. The result has
one row per (currency, year): a few hundred currencies times the years covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.operators.dims import bounded, currency_areas
from aurum.operators.records import FX_INDICATOR, ORDER, keyed_records, latest_by


def area_currency_rates(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Every FX record of a known area with that area's currency (a bag; NULL values kept).

    Columns: currency, area, year, value, from_page, loaded_at, load_id, pos.
    """
    fx = keyed_records(records, [FX_INDICATOR])
    cur = bounded(currency_areas(areas)).withColumnRenamed("area_code", "area")
    return fx.join(cur, "area", "inner").select(
        "currency", "area", "year", "value", *ORDER
    )


def exchange_rates(records: DataFrame, areas: DataFrame, last_non_null: bool = True) -> DataFrame:
    """One rate per (currency, year), local currency per US dollar.

    With ``last_non_null`` (the default) NULL records never win, so a trailing NULL does not
    erase a rate; otherwise the last record wins even when NULL, as the original feed loop
    did. Columns: currency, year, rate.
    """
    fx = area_currency_rates(records, areas)
    if last_non_null:
        fx = fx.where(F.col("value").isNotNull())
    return latest_by(
        fx, ["currency", "year"], ORDER, ["value"]
    ).select("currency", "year", F.col("value").alias("rate"))


def rate_conflicts(records: DataFrame, areas: DataFrame, threshold_pct: float = 0.5) -> DataFrame:
    """Currencies whose member areas report different current rates for the same year.

    Current FX value per (area, year); per (currency, year) with two or more areas the
    spread (max - min) / min * 100. Columns: currency, year, areas, min_rate, max_rate, spread_pct.
    """
    fx = area_currency_rates(records, areas)
    cur = latest_by(fx, ["currency", "area", "year"], ORDER, ["value"])
    g = (
        cur.where(F.col("value").isNotNull())
        .groupBy("currency", "year")
        .agg(
            F.count(F.lit(1)).alias("areas"),
            F.min("value").alias("min_rate"),
            F.max("value").alias("max_rate"),
        )
        .where(F.col("areas") >= 2)
    )
    spread = F.try_divide(F.col("max_rate") - F.col("min_rate"), F.col("min_rate")) * 100
    return g.withColumn("spread_pct", spread).where(F.col("spread_pct") > threshold_pct)
