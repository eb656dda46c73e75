"""Restating dollar amounts as weights of gold.

Prices come from the yearly price table, which has one row per calendar year. A snapshot
needs the prices of two fixed years; they enter the plan as scalar subqueries (evaluated
once, then inlined as constants), so the snapshot rows are never joined or shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.functions import pct_change, ratio_change, safe_div
from aurum.operators.dims import bounded


class MissingPriceError(RuntimeError):
    """A snapshot needs the gold price of a year the price table lacks."""


def require_prices(prices: DataFrame, years: list[int]) -> None:
    """Fail before anything is written when a needed year has no price.

    Reads at most ``len(years)`` rows of the yearly price table.
    """
    have = {r["year"] for r in prices.where(F.col("year").isin(years)).select("year").collect()}
    missing = sorted(set(years) - have)
    if missing:
        raise MissingPriceError(f"no gold price for year(s) {missing}")


def price_of(prices: DataFrame, year: int, column: str) -> Column:
    """The price of one year as a scalar subquery (NULL when absent).

    The subquery selects both prices of the year, so asking for the ounce and the kilogram
    price of one year plans one identical subquery that Spark evaluates once.
    """
    both = prices.where(F.col("year") == year).select(F.struct("usd_per_troy_ounce", "usd_per_kg").alias("p"))
    return both.scalar().getField(column)


# Published column names of the indicator tables; two per-capita names keep the
# original table's spelling.
def indicator_names(metric: str) -> dict:
    names = {
        "latest": f"latest_{metric}_dollars",
        "previous": f"previous_{metric}_dollars",
        "gold": f"{metric}_gold",
        "gold_oz": f"{metric}_gold_t_oz",
        "prev_gold": f"previous_{metric}_gold",
        "prev_gold_oz": f"previous_{metric}_gold_t_oz",
    }
    if metric == "gdp_ppp_per_capita":
        names["previous"] = "previous_gdp_ppp_capita_dollars"
        names["gold_oz"] = "gdp_ppp_capita_gold_t_oz"
    return names


def indicator_in_gold(silver: DataFrame, prices: DataFrame, year: int, metric: str) -> DataFrame:
    """Published indicator table: both years in dollars, kilograms and troy ounces of gold.

    ``silver`` has country_iso3_code, country_region, latest_value, previous_value.
    """
    n = indicator_names(metric)
    kg, kg_prev = price_of(prices, year, "usd_per_kg"), price_of(prices, year - 1, "usd_per_kg")
    oz, oz_prev = (
        price_of(prices, year, "usd_per_troy_ounce"),
        price_of(prices, year - 1, "usd_per_troy_ounce"),
    )
    gold = safe_div("latest_value", kg)
    prev_gold = safe_div("previous_value", kg_prev)
    return silver.select(
        "country_iso3_code",
        "country_region",
        F.col("latest_value").alias(n["latest"]),
        F.col("previous_value").alias(n["previous"]),
        pct_change("latest_value", "previous_value").alias("percentage_change_in_dollars"),
        gold.alias(n["gold"]),
        safe_div("latest_value", oz).alias(n["gold_oz"]),
        prev_gold.alias(n["prev_gold"]),
        safe_div("previous_value", oz_prev).alias(n["prev_gold_oz"]),
        ratio_change(gold, prev_gold).alias("percentage_change_in_gold"),
    )


def wage_in_gold(
    silver: DataFrame, in_scope: DataFrame, prices: DataFrame, year: int, metric: str, local_amount: bool = False
) -> DataFrame:
    """Published wage table for in-scope areas: dollars, kilograms of gold and change in gold.

    ``silver`` is the wage silver rows of one dataset; ``in_scope`` has area_code, area_name.
    ``local_amount`` reproduces the original table, whose dollar column held the local amount.
    """
    areas = bounded(in_scope.select(F.col("area_code").alias("_code"), F.col("area_name").alias("country_region")))
    rows = silver.withColumn("_code", F.substring_index("REF_AREA", "_", 1)).join(areas, "_code", "inner")
    dollars = safe_div("OBS_VALUE", "EXCHANGE_RATE")
    gold = safe_div(dollars, price_of(prices, year, "usd_per_kg"))
    prev_gold = safe_div(
        safe_div("PREVIOUS_YEAR_OBS_VALUE", "PREVIOUS_YEAR_EXCHANGE_RATE"),
        price_of(prices, year - 1, "usd_per_kg"),
    )
    return rows.select(
        F.col("REF_AREA").alias("country_iso3_code"),
        (F.col("OBS_VALUE") if local_amount else dollars).alias(f"{metric}_dollars"),
        "country_region",
        gold.alias(f"{metric}_gold"),
        ratio_change(gold, prev_gold).alias("percentage_change_from_past_year"),
    )


# History metrics and their published names.
HISTORY_METRICS = (
    "minimum_wage",
    "average_wage",
    "gdp_ppp_dollars",
    "gdp_ppp_per_capita_dollars",
    "current_account_balance_dollars",
)


def history_in_gold(history: DataFrame, prices: DataFrame) -> DataFrame:
    """Every history row with its five metrics in kilograms of gold at that year's price.

    Years without a price drop out (inner join with the per-year price table).
    """
    p = bounded(prices.select("year", "usd_per_troy_ounce", "usd_per_kg"))
    h = history.join(p, "year", "inner")
    kg = F.col("usd_per_kg")
    return h.select(
        "country_iso3_code",
        "country_name",
        "year",
        F.col("minimum_wage").alias("minimum_wage_dollars"),
        F.col("average_wage").alias("average_wage_dollars"),
        "gdp_ppp_dollars",
        "gdp_ppp_per_capita_dollars",
        "current_account_balance_dollars",
        "usd_per_troy_ounce",
        "usd_per_kg",
        safe_div("gdp_ppp_dollars", kg).alias("gdp_ppp_gold"),
        safe_div("gdp_ppp_per_capita_dollars", kg).alias("gdp_ppp_per_capita_gold"),
        safe_div("current_account_balance_dollars", kg).alias("current_account_balance_gold"),
        safe_div("minimum_wage", kg).alias("minimum_wage_gold"),
        safe_div("average_wage", kg).alias("average_wage_gold"),
    )
