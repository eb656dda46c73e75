"""Yearly snapshots of the feeds: indicator changes, exchange rates, wages and the panel.

These are the silver datasets of the yearly run. Each function takes the session and the
folder holding the landed tables, plus the reporting year, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions import pct_change, safe_div
from aurum.operators import fx, quality, records, wages
from aurum.operators.dims import bounded
from aurum.operators.records import CORE_INDICATORS, GDP_PPP, PANEL_COLUMNS
from aurum.plans.sql_common import CURRENT_VALUES, RATES, WAGE_LINES, wages_with_fx_sql
from aurum.sources.tables import Inputs

DEFAULT_YEAR = 2024


def yoy_rows(snap: DataFrame) -> DataFrame:
    """Year snapshot with change: indicator, country_iso3_code, country_region,
    latest_value, previous_value, percentage_change."""
    return snap.select(
        "indicator",
        F.col("area").alias("country_iso3_code"),
        F.col("country_name").alias("country_region"),
        F.col("value").alias("latest_value"),
        "previous_value",
        pct_change("value", "previous_value").alias("percentage_change"),
    )


def core_yoy(spark: SparkSession, base_dir: str, year: int, indicators=CORE_INDICATORS) -> DataFrame:
    iv = Inputs(spark, base_dir).indicator_values()
    return yoy_rows(records.year_pair(iv, year, indicators, carry=("value", "country_name")))


def indicator_yoy(spark: SparkSession, base_dir: str, indicator: str = GDP_PPP, year: int = DEFAULT_YEAR) -> DataFrame:
    """Latest and previous-year value and percent change per area for one indicator."""
    return core_yoy(spark, base_dir, year, [indicator]).drop("indicator")


def silver_rules() -> dict:
    """Rules of the indicator silver tables: both years must have a value."""
    return {
        "previous_not_null": F.col("previous_value").isNotNull(),
        "latest_not_null": F.col("latest_value").isNotNull(),
    }


def indicator_silver(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Complete year pairs of the three core indicators, one row per (indicator, area)."""
    return quality.keep_passing(core_yoy(spark, base_dir, year), silver_rules())


def indicator_rule_counts(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows passing and failing each not-null rule of the indicator silver tables."""
    return quality.rule_counts(core_yoy(spark, base_dir, year), silver_rules(), ["indicator"])


def indicator_yoy_all(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Year-Y snapshot with prior-year change for every indicator in the landed records."""
    iv = Inputs(spark, base_dir).indicator_values()
    snap = records.year_pair(iv, year, None, carry=("value", "indicator_name"))
    return snap.select(
        "indicator",
        "indicator_name",
        "area",
        F.col("value").alias("latest_value"),
        "previous_value",
        pct_change("value", "previous_value").alias("percentage_change"),
    )


def rates(spark: SparkSession, base_dir: str, last_non_null: bool = True) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return fx.exchange_rates(inp.indicator_values(), inp.areas(), last_non_null)


def exchange_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rate per currency and year; the last non-NULL FX record wins."""
    return rates(spark, base_dir)


def last_rate_per_currency_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate per currency and year where the last FX record wins even when NULL."""
    return rates(spark, base_dir, last_non_null=False)


def area_currency_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known area's FX record with its currency; unknown areas dropped."""
    inp = Inputs(spark, base_dir)
    return fx.area_currency_rates(inp.indicator_values(), inp.areas()).drop("from_page")


def shared_currency_rate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currencies whose member areas report rates more than 0.5% apart in a year."""
    inp = Inputs(spark, base_dir)
    return fx.rate_conflicts(inp.indicator_values(), inp.areas())


def wages_with_fx(
    spark: SparkSession,
    base_dir: str,
    dataset: str = wages.MINIMUM_WAGE,
    year: int = DEFAULT_YEAR,
    last_non_null: bool = True,
) -> DataFrame:
    """Annual current-price wages of one dataset for Y with prior-year value and both rates."""
    inp = Inputs(spark, base_dir)
    return wages.wages_with_fx(inp.wage_rows(), rates(spark, base_dir, last_non_null), dataset, year)


def wage_rule() -> dict:
    """The wage silver rule: a rate and a value, and an area that is not excluded.

    Expects ``_excluded``, TRUE for lines of excluded areas and NULL otherwise.
    """
    ok = (
        F.col("EXCHANGE_RATE").isNotNull()
        & F.col("OBS_VALUE").isNotNull()
        & F.col("REF_AREA").isNotNull()
        & F.col("_excluded").isNull()
    )
    return {"exchange_rate_not_null_and_exclude_areas": ok}


def _wage_snapshot(spark: SparkSession, base_dir: str, year: int, last_non_null: bool = True) -> DataFrame:
    inp = Inputs(spark, base_dir)
    r = rates(spark, base_dir, last_non_null)
    excluded = bounded(
        inp.areas().where(F.col("wage_excluded")).select(
            F.col("area_code").alias("_ex_code"), F.lit(True).alias("_excluded")
        )
    )
    both = wages.wages_with_fx_datasets(inp.wage_rows(), r, wages.CORE_DATASETS, year)
    return both.join(excluded, both["REF_AREA"] == excluded["_ex_code"], "left").drop("_ex_code")


WAGE_COLUMNS_OUT = [
    "dataset",
    "REF_AREA",
    "UNIT_MEASURE",
    "SEX",
    "OBS_VALUE",
    "OBS_STATUS",
    "PREVIOUS_YEAR_OBS_VALUE",
    "PREVIOUS_YEAR_EXCHANGE_RATE",
    "EXCHANGE_RATE",
]


def wage_silver(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, last_non_null: bool = True) -> DataFrame:
    """Usable wage rows of both core datasets: rate and value present, area not excluded."""
    snap = _wage_snapshot(spark, base_dir, year, last_non_null)
    return quality.keep_passing(snap, wage_rule()).select(*WAGE_COLUMNS_OUT)


def wage_rule_counts(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows kept and dropped by the wage silver rule, per dataset."""
    snap = _wage_snapshot(spark, base_dir, year)
    return quality.rule_counts(snap, wage_rule(), ["dataset"]).drop("dropped")


def core_wide(values: DataFrame, year: int | None = None) -> DataFrame:
    """Current values of the three core indicators side by side per (area, year)."""
    v = values.where(F.col("indicator").isin(list(CORE_INDICATORS)))
    if year is not None:
        v = v.where(F.col("year") == year)
    cols = [
        F.max(F.when(F.col("indicator") == code, F.col("value"))).alias(name)
        for code, name in PANEL_COLUMNS.items()
    ]
    return v.groupBy("area", "year").agg(*cols)


def indicator_panel_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core indicators per area and year, one column per indicator, for all years."""
    iv = Inputs(spark, base_dir).indicator_values()
    vals = records.current_values(iv, CORE_INDICATORS)
    return core_wide(vals).withColumnRenamed("area", "country_iso3_code")


def economic_panel(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, greatest_only: bool = False
) -> DataFrame:
    """Five US-dollar metrics per area for Y, driven by the minimum-wage rows.

    Minimum-wage rows are left-joined to every average-wage row of the same REF_AREA (bag
    semantics), then to the current Y values of the core indicators by exact area code. With
    `greatest_only` each area has one row, the greatest of its rows, found before the joins.
    """
    inp = Inputs(spark, base_dir)
    r = rates(spark, base_dir)
    both = wages.wages_with_fx_datasets(inp.wage_rows(), r, wages.CORE_DATASETS, year)
    mins = both.where(F.col("dataset") == wages.MINIMUM_WAGE).select(
        "REF_AREA", safe_div("OBS_VALUE", "EXCHANGE_RATE").alias("minimum_wage")
    )
    avgs = both.where(F.col("dataset") == wages.AVERAGE_WAGE).select(
        F.col("REF_AREA").alias("_avg_area"), safe_div("OBS_VALUE", "EXCHANGE_RATE").alias("average_wage")
    )
    if greatest_only:
        mins = mins.groupBy("REF_AREA").agg(F.max("minimum_wage").alias("minimum_wage"))
        avgs = avgs.groupBy("_avg_area").agg(F.max("average_wage").alias("average_wage"))
    vals = records.current_values(inp.indicator_values(), CORE_INDICATORS, years=[year])
    wide = core_wide(vals).drop("year")
    panel = mins.join(avgs, mins["REF_AREA"] == avgs["_avg_area"], "left")
    panel = panel.join(wide, panel["REF_AREA"] == wide["area"], "left")
    return panel.select(
        F.col("REF_AREA").alias("country_iso3_code"),
        "minimum_wage",
        "average_wage",
        *PANEL_COLUMNS.values(),
        F.lit(year).alias("year"),
    )


# DuckDB statements of the same results, for the snapshots above, at their default parameters.

_YOY = CURRENT_VALUES + """,
yoy AS (
  SELECT c.indicator, c.area AS country_iso3_code, c.country_name AS country_region,
         c.value AS latest_value, p.value AS previous_value,
         (c.value - p.value) / nullif(p.value, 0) * 100 AS percentage_change
  FROM cur c LEFT JOIN cur p ON p.indicator = c.indicator AND p.area = c.area AND p.year = c.year - 1
  WHERE c.year = 2024 AND c.indicator IN ('EC.GDP.PPP.USD', 'EC.GDP.PPPC.USD', 'EC.CAB.BAL.USD')
)"""

INDICATOR_YOY_SQL = "WITH " + _YOY + """
SELECT country_iso3_code, country_region, latest_value, previous_value, percentage_change
FROM yoy WHERE indicator = 'EC.GDP.PPP.USD'"""

INDICATOR_SILVER_SQL = "WITH " + _YOY + """
SELECT * FROM yoy WHERE latest_value IS NOT NULL AND previous_value IS NOT NULL"""

INDICATOR_RULE_COUNTS_SQL = "WITH " + _YOY + """
SELECT indicator, rule, passed, failed, dropped FROM (
  SELECT indicator, 'previous_not_null' AS rule, count(previous_value) AS passed,
         count(*) - count(previous_value) AS failed,
         count(*) FILTER (WHERE previous_value IS NULL OR latest_value IS NULL) AS dropped
  FROM yoy GROUP BY indicator
  UNION ALL
  SELECT indicator, 'latest_not_null', count(latest_value), count(*) - count(latest_value),
         count(*) FILTER (WHERE previous_value IS NULL OR latest_value IS NULL)
  FROM yoy GROUP BY indicator)"""

INDICATOR_YOY_ALL_SQL = "WITH " + CURRENT_VALUES + """
SELECT c.indicator, c.indicator_name, c.area, c.value AS latest_value, p.value AS previous_value,
       (c.value - p.value) / nullif(p.value, 0) * 100 AS percentage_change
FROM cur c LEFT JOIN cur p ON p.indicator = c.indicator AND p.area = c.area AND p.year = c.year - 1
WHERE c.year = 2024"""

EXCHANGE_RATES_SQL = "WITH " + RATES + "\nSELECT currency, year, rate FROM rates"

LAST_RATE_PER_CURRENCY_COMPAT_SQL = "WITH " + RATES + """
SELECT currency, year, value AS rate FROM (
  SELECT *, row_number() OVER (PARTITION BY currency, year
                               ORDER BY loaded_at DESC, load_id DESC, pos DESC) AS rn
  FROM fxrec) WHERE rn = 1"""

AREA_CURRENCY_RATES_SQL = "WITH " + RATES + """
SELECT currency, area, year, value, timezone('UTC', loaded_at) AS loaded_at, load_id, pos FROM fxrec"""

SHARED_CURRENCY_RATE_CONFLICTS_SQL = "WITH " + RATES + """,
cur_fx AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area, year
                                 ORDER BY loaded_at DESC, load_id DESC, pos DESC) AS rn
    FROM fxrec) WHERE rn = 1 AND value IS NOT NULL
),
g AS (SELECT currency, year, count(*) AS areas, min(value) AS min_rate, max(value) AS max_rate
      FROM cur_fx GROUP BY currency, year HAVING count(*) >= 2)
SELECT currency, year, areas, min_rate, max_rate,
       (max_rate - min_rate) / nullif(min_rate, 0) * 100 AS spread_pct
FROM g WHERE (max_rate - min_rate) / nullif(min_rate, 0) * 100 > 0.5"""

WAGES_WITH_FX_SQL = "WITH " + RATES + "," + WAGE_LINES + "," + wages_with_fx_sql("EARN_MIN_CUR", 2024) + """
SELECT * FROM wfx_EARN_MIN_CUR"""

_WAGE_BOTH = (
    "WITH " + RATES + "," + WAGE_LINES + "," + wages_with_fx_sql("EARN_MIN_CUR", 2024) + ","
    + wages_with_fx_sql("EARN_AVG_AN", 2024) + """,
both_ds AS (
  SELECT 'EARN_AVG_AN' AS dataset, * FROM wfx_EARN_AVG_AN
  UNION ALL SELECT 'EARN_MIN_CUR', * FROM wfx_EARN_MIN_CUR
),
judged AS (
  SELECT b.*, (b.EXCHANGE_RATE IS NOT NULL AND b.OBS_VALUE IS NOT NULL AND b.REF_AREA IS NOT NULL
               AND b.REF_AREA NOT IN (SELECT area_code FROM areas WHERE wage_excluded)) AS ok
  FROM both_ds b
)"""
)

WAGE_SILVER_SQL = _WAGE_BOTH + """
SELECT * EXCLUDE (ok) FROM judged WHERE ok"""

WAGE_RULE_COUNTS_SQL = _WAGE_BOTH + """
SELECT dataset, 'exchange_rate_not_null_and_exclude_areas' AS rule,
       count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed
FROM judged GROUP BY dataset"""

_WIDE = CURRENT_VALUES + """,
wide AS (
  SELECT area, year,
         max(value) FILTER (WHERE indicator = 'EC.GDP.PPP.USD') AS gdp_ppp_dollars,
         max(value) FILTER (WHERE indicator = 'EC.GDP.PPPC.USD') AS gdp_ppp_per_capita_dollars,
         max(value) FILTER (WHERE indicator = 'EC.CAB.BAL.USD') AS current_account_balance_dollars
  FROM cur WHERE indicator IN ('EC.GDP.PPP.USD', 'EC.GDP.PPPC.USD', 'EC.CAB.BAL.USD')
  GROUP BY area, year
)"""

INDICATOR_PANEL_WIDE_SQL = "WITH " + _WIDE + """
SELECT area AS country_iso3_code, year, gdp_ppp_dollars, gdp_ppp_per_capita_dollars,
       current_account_balance_dollars FROM wide"""

_PANEL = (
    "WITH " + _WIDE + "," + RATES + "," + WAGE_LINES + "," + wages_with_fx_sql("EARN_MIN_CUR", 2024) + ","
    + wages_with_fx_sql("EARN_AVG_AN", 2024) + """,
panel AS (
  SELECT m.REF_AREA AS country_iso3_code, m.OBS_VALUE / nullif(m.EXCHANGE_RATE, 0) AS minimum_wage,
         a.OBS_VALUE / nullif(a.EXCHANGE_RATE, 0) AS average_wage,
         w.gdp_ppp_dollars, w.gdp_ppp_per_capita_dollars, w.current_account_balance_dollars,
         2024 AS year
  FROM wfx_EARN_MIN_CUR m
  LEFT JOIN wfx_EARN_AVG_AN a ON a.REF_AREA = m.REF_AREA
  LEFT JOIN (SELECT * FROM wide WHERE year = 2024) w ON w.area = m.REF_AREA
)"""
)

ECONOMIC_PANEL_SQL = _PANEL + "\nSELECT * FROM panel"
