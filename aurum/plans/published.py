"""Published tables: the yearly snapshots and the history restated in gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.functions import ratio_change
from aurum.operators import gold, history, prices, records
from aurum.operators.dims import area_dim, bounded, in_scope_areas
from aurum.operators.records import CURRENT_ACCOUNT, GDP_PPP, GDP_PPP_PER_CAPITA
from aurum.operators.wages import AVERAGE_WAGE, MINIMUM_WAGE
from aurum.plans import snapshots
from aurum.plans.snapshots import DEFAULT_YEAR
from aurum.plans.sql_common import CURRENT_VALUES, RATES, WAGE_LINES, YEARLY_PRICES, wages_with_fx_sql
from aurum.sources.tables import Inputs

# Published table name and metric stem of each core indicator.
INDICATOR_TABLES = {
    GDP_PPP: "gdp_ppp",
    GDP_PPP_PER_CAPITA: "gdp_ppp_per_capita",
    CURRENT_ACCOUNT: "current_account_balance",
}
# Published table name of each core wage dataset.
WAGE_TABLES = {MINIMUM_WAGE: "minimum_wage", AVERAGE_WAGE: "average_wage"}


def yearly_prices(spark: SparkSession, base_dir: str, legacy_kg: bool = False) -> DataFrame:
    return prices.yearly_prices(Inputs(spark, base_dir).gold_prices(), legacy_kg)


def _indicator_table(spark: SparkSession, base_dir: str, indicator: str, year: int) -> DataFrame:
    p = yearly_prices(spark, base_dir)
    gold.require_prices(p, [year, year - 1])
    silver = snapshots.core_yoy(spark, base_dir, year, [indicator])
    silver = silver.where(F.col("latest_value").isNotNull() & F.col("previous_value").isNotNull())
    return gold.indicator_in_gold(silver, p, year, INDICATOR_TABLES[indicator])


def gdp_ppp_in_gold(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Published GDP (PPP) table in dollars, kilograms and troy ounces, with both changes."""
    return _indicator_table(spark, base_dir, GDP_PPP, year)


def gdp_per_capita_in_gold(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Published GDP-per-person (PPP) table; keeps the published column names."""
    return _indicator_table(spark, base_dir, GDP_PPP_PER_CAPITA, year)


def current_account_in_gold(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Published current-account table; the change keeps the sign of the previous value."""
    return _indicator_table(spark, base_dir, CURRENT_ACCOUNT, year)


def _wage_table(spark: SparkSession, base_dir: str, dataset: str, year: int, compat: bool = False) -> DataFrame:
    p = yearly_prices(spark, base_dir, legacy_kg=compat)
    gold.require_prices(p, [year, year - 1])
    silver = snapshots.wage_silver(spark, base_dir, year, last_non_null=not compat)
    silver = silver.where(F.col("dataset") == dataset)
    scope = in_scope_areas(Inputs(spark, base_dir).areas())
    return gold.wage_in_gold(silver, scope, p, year, WAGE_TABLES[dataset], local_amount=compat)


def minimum_wage_in_gold(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Published minimum-wage table for in-scope areas, in dollars and kilograms of gold."""
    return _wage_table(spark, base_dir, MINIMUM_WAGE, year)


def average_wage_in_gold(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Published average-wage table for in-scope areas, in dollars and kilograms of gold."""
    return _wage_table(spark, base_dir, AVERAGE_WAGE, year)


def minimum_wage_in_gold_compat(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The minimum-wage table as originally published: local amount in the dollar column,
    the 31.1035 factor for missing kilogram prices and the last FX record even when NULL."""
    return _wage_table(spark, base_dir, MINIMUM_WAGE, year, compat=True)


def merged_history(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """History rows merged with year Y's in-scope panel rows, one row per area and year."""
    inp = Inputs(spark, base_dir)
    new_rows = history.new_year_rows(snapshots.economic_panel(spark, base_dir, year, greatest_only=True), in_scope_areas(inp.areas()))
    return history.merge(inp.history_rows(), new_rows)


def country_history_in_gold(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every merged history row with its five metrics in kilograms of gold at that year's price."""
    return gold.history_in_gold(merged_history(spark, base_dir, year), yearly_prices(spark, base_dir))


def gold_restated_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current dollar-denominated indicator value in kilograms of gold, with change in gold.

    Indicators whose code ends in '.USD' or '.CD'. The previous year counts only when it has
    both a price and a non-NULL value.
    """
    iv = Inputs(spark, base_dir).indicator_values()
    vals = records.current_values(iv).where(
        (F.col("indicator").endswith(".USD") | F.col("indicator").endswith(".CD")) & F.col("value").isNotNull()
    )
    p = yearly_prices(spark, base_dir).select("year", "usd_per_kg")
    g = vals.join(bounded(p), "year", "inner").select(
        "indicator", "area", "year", "value", F.try_divide("value", "usd_per_kg").alias("gold_kg")
    )
    before = F.first("gold_kg").over(records.year_before(["indicator", "area"]))
    return g.withColumn("change_in_gold", ratio_change("gold_kg", before))


def top_areas_by_gdp_gold(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ten largest economies by GDP (PPP) in kilograms of gold for each year, ranked.

    The ranking window is partitioned by year; a year holds at most one row per economy.
    """
    inp = Inputs(spark, base_dir)
    vals = records.current_values(inp.indicator_values(), [GDP_PPP]).where(F.col("value").isNotNull())
    econ = bounded(area_dim(inp.areas()).where(F.col("area_kind") == "economy").select("area_code", "area_name"))
    p = bounded(yearly_prices(spark, base_dir).select("year", "usd_per_kg"))
    g = (
        vals.join(econ, vals["area"] == econ["area_code"], "inner")
        .join(p, "year", "inner")
        .select("year", "area_code", "area_name", F.try_divide("value", "usd_per_kg").alias("gold_kg"))
    )
    w = Window.partitionBy("year").orderBy(F.col("gold_kg").desc(), F.col("area_code").asc())
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("year", "rank", "area_code", "area_name", "gold_kg")
    )


# DuckDB statements of the same results, at the default year.
def _indicator_gold_sql(code: str, m: str, prev_dollars: str, gold_oz: str) -> str:
    return (
        "WITH " + CURRENT_VALUES + "," + YEARLY_PRICES + f""",
s AS (
  SELECT c.area AS country_iso3_code, c.country_name AS country_region, c.value AS latest, p.value AS prev
  FROM cur c JOIN cur p ON p.indicator = c.indicator AND p.area = c.area AND p.year = c.year - 1
  WHERE c.year = 2024 AND c.indicator = '{code}' AND c.value IS NOT NULL AND p.value IS NOT NULL
)
SELECT s.country_iso3_code, s.country_region, latest AS latest_{m}_dollars, prev AS {prev_dollars},
       (latest - prev) / nullif(prev, 0) * 100 AS percentage_change_in_dollars,
       latest / nullif(y.usd_per_kg, 0) AS {m}_gold,
       latest / nullif(y.usd_per_troy_ounce, 0) AS {gold_oz},
       prev / nullif(py.usd_per_kg, 0) AS previous_{m}_gold,
       prev / nullif(py.usd_per_troy_ounce, 0) AS previous_{m}_gold_t_oz,
       ((latest / nullif(y.usd_per_kg, 0)) / nullif(prev / nullif(py.usd_per_kg, 0), 0) - 1) * 100
         AS percentage_change_in_gold
FROM s, (SELECT * FROM price WHERE year = 2024) y, (SELECT * FROM price WHERE year = 2023) py"""
    )


GDP_PPP_IN_GOLD_SQL = _indicator_gold_sql("EC.GDP.PPP.USD", "gdp_ppp", "previous_gdp_ppp_dollars", "gdp_ppp_gold_t_oz")
GDP_PER_CAPITA_IN_GOLD_SQL = _indicator_gold_sql(
    "EC.GDP.PPPC.USD", "gdp_ppp_per_capita", "previous_gdp_ppp_capita_dollars", "gdp_ppp_capita_gold_t_oz"
)
CURRENT_ACCOUNT_IN_GOLD_SQL = _indicator_gold_sql(
    "EC.CAB.BAL.USD",
    "current_account_balance",
    "previous_current_account_balance_dollars",
    "current_account_balance_gold_t_oz",
)


def _wage_gold_sql(dataset: str, m: str, compat: bool = False) -> str:
    rates = RATES
    kg_fill = "usd_per_troy_ounce * 1000 / 31.1034768"
    if compat:
        rates = RATES.replace("FROM fxrec WHERE value IS NOT NULL) WHERE rn = 1", "FROM fxrec) WHERE rn = 1")
        kg_fill = "usd_per_troy_ounce * 31.1035"
    dollars = "w.OBS_VALUE" if compat else "w.OBS_VALUE / nullif(w.EXCHANGE_RATE, 0)"
    return (
        "WITH " + rates + "," + WAGE_LINES + "," + wages_with_fx_sql(dataset, 2024) + ","
        + YEARLY_PRICES.replace("usd_per_troy_ounce * 1000 / 31.1034768", kg_fill) + f""",
w AS (
  SELECT * FROM wfx_{dataset}
  WHERE EXCHANGE_RATE IS NOT NULL AND OBS_VALUE IS NOT NULL AND REF_AREA IS NOT NULL
    AND REF_AREA NOT IN (SELECT area_code FROM areas WHERE wage_excluded)
),
g AS (
  SELECT w.REF_AREA AS country_iso3_code, {dollars} AS {m}_dollars, a.area_name AS country_region,
         (w.OBS_VALUE / nullif(w.EXCHANGE_RATE, 0)) / nullif(y.usd_per_kg, 0) AS {m}_gold,
         (w.PREVIOUS_YEAR_OBS_VALUE / nullif(w.PREVIOUS_YEAR_EXCHANGE_RATE, 0)) / nullif(py.usd_per_kg, 0) AS prev_gold
  FROM w JOIN areas a ON a.area_code = split_part(w.REF_AREA, '_', 1) AND a.in_scope,
       (SELECT * FROM price WHERE year = 2024) y, (SELECT * FROM price WHERE year = 2023) py
)
SELECT country_iso3_code, {m}_dollars, country_region, {m}_gold,
       ({m}_gold / nullif(prev_gold, 0) - 1) * 100 AS percentage_change_from_past_year
FROM g"""
    )


MINIMUM_WAGE_IN_GOLD_SQL = _wage_gold_sql("EARN_MIN_CUR", "minimum_wage")
AVERAGE_WAGE_IN_GOLD_SQL = _wage_gold_sql("EARN_AVG_AN", "average_wage")
MINIMUM_WAGE_IN_GOLD_COMPAT_SQL = _wage_gold_sql("EARN_MIN_CUR", "minimum_wage", compat=True)

_MERGED = (
    snapshots.ECONOMIC_PANEL_SQL.replace("\nSELECT * FROM panel", "")
    + ""","""
    + YEARLY_PRICES
    + """,
new_rows AS (
  SELECT p.country_iso3_code, replace(lower(a.area_name), ' ', '_') AS country_name, p.year,
         p.minimum_wage, p.average_wage, p.gdp_ppp_dollars, p.gdp_ppp_per_capita_dollars,
         p.current_account_balance_dollars, 1 AS origin
  FROM panel p JOIN areas a ON a.area_code = p.country_iso3_code AND a.in_scope
),
both_rows AS (
  SELECT country_iso3_code, country_name, year, minimum_wage, average_wage, gdp_ppp_dollars,
         gdp_ppp_per_capita_dollars, current_account_balance_dollars, 0 AS origin FROM history_rows
  UNION ALL SELECT * FROM new_rows
),
merged AS (
  SELECT * EXCLUDE (rn, origin) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_iso3_code, year ORDER BY origin DESC,
      minimum_wage DESC NULLS LAST, average_wage DESC NULLS LAST, gdp_ppp_dollars DESC NULLS LAST,
      gdp_ppp_per_capita_dollars DESC NULLS LAST, current_account_balance_dollars DESC NULLS LAST,
      country_name DESC) AS rn
    FROM both_rows) WHERE rn = 1
)"""
)

COUNTRY_HISTORY_MERGE_SQL = _MERGED + "\nSELECT * FROM merged"

HISTORY_QUALITY_REPORT_SQL = _MERGED + """
SELECT country_iso3_code, 'all_data_exist' AS rule,
       count(*) FILTER (WHERE minimum_wage IS NOT NULL AND average_wage IS NOT NULL
         AND gdp_ppp_dollars IS NOT NULL AND gdp_ppp_per_capita_dollars IS NOT NULL
         AND current_account_balance_dollars IS NOT NULL) AS passed,
       count(*) FILTER (WHERE NOT (minimum_wage IS NOT NULL AND average_wage IS NOT NULL
         AND gdp_ppp_dollars IS NOT NULL AND gdp_ppp_per_capita_dollars IS NOT NULL
         AND current_account_balance_dollars IS NOT NULL)) AS failed
FROM merged GROUP BY country_iso3_code"""

COUNTRY_HISTORY_IN_GOLD_SQL = _MERGED + """
SELECT m.country_iso3_code, m.country_name, m.year, m.minimum_wage AS minimum_wage_dollars,
       m.average_wage AS average_wage_dollars, m.gdp_ppp_dollars, m.gdp_ppp_per_capita_dollars,
       m.current_account_balance_dollars, p.usd_per_troy_ounce, p.usd_per_kg,
       m.gdp_ppp_dollars / nullif(p.usd_per_kg, 0) AS gdp_ppp_gold,
       m.gdp_ppp_per_capita_dollars / nullif(p.usd_per_kg, 0) AS gdp_ppp_per_capita_gold,
       m.current_account_balance_dollars / nullif(p.usd_per_kg, 0) AS current_account_balance_gold,
       m.minimum_wage / nullif(p.usd_per_kg, 0) AS minimum_wage_gold,
       m.average_wage / nullif(p.usd_per_kg, 0) AS average_wage_gold
FROM merged m JOIN price p ON p.year = m.year"""

GOLD_RESTATED_PANEL_SQL = "WITH " + CURRENT_VALUES + "," + YEARLY_PRICES + """,
g AS (
  SELECT c.indicator, c.area, c.year, c.value, c.value / nullif(p.usd_per_kg, 0) AS gold_kg
  FROM cur c JOIN price p ON p.year = c.year
  WHERE (c.indicator LIKE '%.USD' OR c.indicator LIKE '%.CD') AND c.value IS NOT NULL
)
SELECT g.indicator, g.area, g.year, g.value, g.gold_kg,
       (g.gold_kg / nullif(q.gold_kg, 0) - 1) * 100 AS change_in_gold
FROM g LEFT JOIN g q ON q.indicator = g.indicator AND q.area = g.area AND q.year = g.year - 1"""

TOP_AREAS_BY_GDP_GOLD_SQL = "WITH " + CURRENT_VALUES + "," + YEARLY_PRICES + """,
g AS (
  SELECT c.year, a.area_code, a.area_name, c.value / nullif(p.usd_per_kg, 0) AS gold_kg
  FROM cur c JOIN areas a ON a.area_code = c.area AND a.area_kind = 'economy'
  JOIN price p ON p.year = c.year
  WHERE c.indicator = 'EC.GDP.PPP.USD' AND c.value IS NOT NULL
)
SELECT * FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY gold_kg DESC NULLS LAST, area_code) AS INTEGER) AS rank,
         area_code, area_name, gold_kg FROM g) WHERE rank <= 10"""

