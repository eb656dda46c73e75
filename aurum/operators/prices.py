"""Gold price series: one price per year, audits, appends from spot quotes and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions import kg_price_from_ounce, legacy_kg_price_from_ounce, safe_div

# Troy ounces in a kilogram, the expected ratio of a kilogram price to an ounce price.
TROY_OUNCES_PER_KG = 32.1507466


def yearly_prices(gold_prices: DataFrame, legacy_kg: bool = False) -> DataFrame:
    """One price per year: the first inserted row (smallest row_id) wins.

    A stored kilogram price is kept; a missing one is derived from the ounce price
    (``legacy_kg`` uses the original job's factor). Columns: year, usd_per_troy_ounce,
    usd_per_kg, duplicates (rows the year has).
    """
    first = F.min(F.struct("row_id", "usd_per_troy_ounce", "usd_per_kg")).alias("_f")
    derive = legacy_kg_price_from_ounce if legacy_kg else kg_price_from_ounce
    return gold_prices.groupBy("year").agg(first, F.count(F.lit(1)).alias("duplicates")).select(
        "year",
        F.col("_f.usd_per_troy_ounce").alias("usd_per_troy_ounce"),
        F.coalesce(F.col("_f.usd_per_kg"), derive(F.col("_f.usd_per_troy_ounce"))).alias("usd_per_kg"),
        "duplicates",
    )


def with_previous_price(prices: DataFrame) -> DataFrame:
    """Each year's price beside the price of year - 1 (NULL when that year has none)."""
    prev = prices.select(
        (F.col("year") + 1).alias("year"),
        F.col("usd_per_troy_ounce").alias("prev_usd_per_troy_ounce"),
        F.col("usd_per_kg").alias("prev_usd_per_kg"),
    )
    return prices.join(prev, "year", "left")


def price_audit(gold_prices: DataFrame) -> DataFrame:
    """One row per year of the table's span with its row count and first issue found.

    issue: missing, repeated, no_kg, kg_factor (kg / oz off 32.1507466 by more than 0.1%) or ok.
    The span is generated from the smallest and largest year; years are few, so the one-row
    span and the per-year counts are tiny.
    """
    per_year = gold_prices.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("usd_per_kg", ignorenulls=False).alias("kg"),
        F.first("usd_per_troy_ounce", ignorenulls=False).alias("oz"),
    )
    span = gold_prices.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("year")
    )
    ratio = safe_div("kg", "oz")
    off = F.abs(ratio - F.lit(TROY_OUNCES_PER_KG)) / F.lit(TROY_OUNCES_PER_KG) > F.lit(0.001)
    issue = (
        F.when(F.col("rows") == 0, "missing")
        .when(F.col("rows") > 1, "repeated")
        .when(F.col("kg").isNull(), "no_kg")
        .when(F.coalesce(off, F.lit(True)), "kg_factor")
        .otherwise("ok")
    )
    return (
        span.join(per_year, "year", "left")
        .select("year", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "kg", "oz")
        .select("year", "rows", issue.alias("issue"))
    )


def price_trend(prices: DataFrame) -> DataFrame:
    """Least-squares fit of log(ounce price) on year, as one row.

    Columns: slope, intercept, annual_growth_pct, points, r2. Uses Spark's regression
    aggregates, so the fit is one partial aggregation over the points.
    """
    pts = prices.where(F.col("usd_per_troy_ounce") > 0).select(
        F.col("year").cast("double").alias("x"), F.ln("usd_per_troy_ounce").alias("y")
    )
    return pts.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("points"),
        F.regr_r2("y", "x").alias("r2"),
    ).select(
        "slope",
        "intercept",
        ((F.exp("slope") - 1) * 100).alias("annual_growth_pct"),
        "points",
        "r2",
    )
