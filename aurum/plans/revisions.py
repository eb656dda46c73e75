"""Revisions of stored values: versions, gaps filled from uncoded records, and history upkeep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.functions import area_key, is_year_text, safe_div
from aurum.operators import history, records, wages
from aurum.operators.dims import bounded, in_scope_areas
from aurum.operators.records import CORE_INDICATORS, PANEL_COLUMNS
from aurum.plans import snapshots
from aurum.plans.sql_common import CURRENT_VALUES, RATES, WAGE_LINES
from aurum.session import work_folder
from aurum.sources.tables import Inputs


def indicator_value_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value an (indicator, area, year) has had, with the span in which it was current.

    A load that repeats the value begins no version. The last version's valid_to is NULL. The
    windows span one key's loads only.
    """
    keys = ["indicator", "area", "year"]
    known = records.keyed_records(Inputs(spark, base_dir).indicator_values()).groupBy(*keys, "loaded_at").agg(
        F.max(F.struct("load_id", "pos", "value")).alias("_last")
    )
    by_time = Window.partitionBy(*keys).orderBy("loaded_at")
    value = F.col("_last.value")
    same = F.lag(F.lit(True)).over(by_time).isNotNull() & F.lag(value).over(by_time).eqNullSafe(value)
    return known.withColumn("_same", same).where(~F.col("_same")).select(
        *keys,
        F.row_number().over(by_time).alias("version"),
        value.alias("value"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_time).alias("valid_to"),
    )


def uncoded_record_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values for gaps in the series from records without an area code, placed by their display name.

    A gap is a key without a coded record or with a NULL current value. Names of no area or of
    several are left out. One aggregation takes both kinds of record.
    """
    inp = Inputs(spark, base_dir)
    names = (
        inp.areas().groupBy(F.trim("area_name").alias("_name"))
        .agg(F.min("area_code").alias("_code"), F.count_distinct("area_code").alias("_codes"))
        .where(F.col("_codes") == 1)
    )
    rows = inp.indicator_values().where(is_year_text("date")).select(
        F.col("indicator.id").alias("indicator"), F.trim("country.value").alias("_name"),
        area_key("countryiso3code").alias("_coded"), F.col("date").cast("int").alias("year"),
        "loaded_at", "load_id", "pos", "value",
    ).where(F.col("_coded").isNotNull() | F.col("value").isNotNull())
    placed = rows.join(bounded(names), "_name", "left").withColumn("area", F.coalesce("_coded", "_code"))
    record, coded = F.struct("loaded_at", "load_id", "pos", "value"), F.col("_coded").isNotNull()
    best = placed.where(F.col("area").isNotNull()).groupBy("indicator", "area", "year").agg(
        F.max(F.when(coded, record)).alias("_current"), F.max(F.when(~coded, record)).alias("_uncoded")
    )
    gaps = best.where(F.col("_uncoded").isNotNull() & F.col("_current.value").isNull())
    return gaps.select("indicator", "area", "year", F.col("_uncoded.value").alias("value"))


def refresh_history(stored: DataFrame, indicator_values: DataFrame) -> DataFrame:
    """Stored history with the feed's current values of the core indicators, and how many changed.

    A NULL in the feed never erases a stored amount. Keys that only the feed has are not added.
    """
    feed = snapshots.core_wide(records.current_values(indicator_values, CORE_INDICATORS)).select(
        F.col("area").alias("country_iso3_code"), "year", *[F.col(m).alias(f"_{m}") for m in PANEL_COLUMNS.values()]
    )
    joined = history.dedup(stored).join(feed, ["country_iso3_code", "year"], "left")
    changed = [F.coalesce(~F.col(m).eqNullSafe(F.col(f"_{m}")) & F.col(f"_{m}").isNotNull(), F.lit(False)) for m in PANEL_COLUMNS.values()]
    return joined.select(
        "country_iso3_code", "country_name", "year", "minimum_wage", "average_wage",
        *[F.coalesce(f"_{m}", m).alias(m) for m in PANEL_COLUMNS.values()],
        reduce(lambda a, b: a + b, [c.cast("int") for c in changed]).alias("revised"),
    )


def history_revision_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history with revised feed values to a fresh folder and return it with its change counts."""
    inp, folder = Inputs(spark, base_dir), work_folder(spark, "refreshed-history")
    refresh_history(inp.history_rows(), inp.indicator_values()).write.parquet(folder)
    return spark.read.parquet(folder)


def yearly_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows of every published area and year with minimum-wage lines, in US dollars."""
    inp = Inputs(spark, base_dir)
    lines = wages.wage_lines(inp.wage_rows(), wages.CORE_DATASETS, None).where(F.col("year").between(0, 9999))
    paid = wages.with_rate(lines, snapshots.rates(spark, base_dir)).withColumn("usd", safe_div("value", "rate"))
    scope = bounded(in_scope_areas(inp.areas()).select(F.col("area_code").alias("country_iso3_code"), F.col("slug").alias("country_name")))
    greatest = (
        paid.withColumnRenamed("ref_area", "country_iso3_code")
        .join(scope, "country_iso3_code")
        .groupBy("country_iso3_code", "country_name", "year")
        .agg(
            F.count_if(F.col("dataset") == wages.MINIMUM_WAGE).alias("_lines"),
            *[F.max(F.when(F.col("dataset") == code, F.col("usd"))).alias(name) for code, name in wages.WAGE_COLUMNS.items()],
        )
        .where(F.col("_lines") > 0)
    )
    core = snapshots.indicator_panel_wide(spark, base_dir)
    return greatest.join(core, ["country_iso3_code", "year"], "left").select(*history.HISTORY_COLUMNS)


def history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history after one yearly merge for every year with minimum wages, oldest first.

    The panels of all years are computed once. Each run reads the history that the run before
    stored and writes its own to a new folder; from_run marks the rows that a run made.
    """
    folder = work_folder(spark, "history-backfill")
    yearly_panels(spark, base_dir).write.parquet(f"{folder}/panels")
    panels = spark.read.parquet(f"{folder}/panels")
    stored = history.dedup(Inputs(spark, base_dir).history_rows()).withColumn("from_run", F.lit(False))
    years = sorted(row["year"] for row in panels.select("year").distinct().collect())
    for year in years:
        new = panels.where(F.col("year") == year)
        kept = stored.join(new.select("country_iso3_code", "year"), ["country_iso3_code", "year"], "left_anti")
        kept.unionByName(new.withColumn("from_run", F.lit(True))).write.parquet(f"{folder}/{year}")
        stored = spark.read.parquet(f"{folder}/{year}")
    return stored.select(*history.HISTORY_COLUMNS, "from_run")


# DuckDB statements of the same results.
INDICATOR_VALUE_VERSIONS_SQL = "WITH " + CURRENT_VALUES + """,
known AS (
  SELECT indicator, area, year, loaded_at, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, area, year, loaded_at ORDER BY load_id DESC, pos DESC) AS rn
    FROM rec) WHERE rn = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(value) OVER w IS DISTINCT FROM value AS starts FROM known
  WINDOW w AS (PARTITION BY indicator, area, year ORDER BY loaded_at)
)
SELECT indicator, area, year, row_number() OVER w AS version, value, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM marked WHERE starts WINDOW w AS (PARTITION BY indicator, area, year ORDER BY loaded_at)"""

UNCODED_RECORD_GAP_FILL_SQL = "WITH " + CURRENT_VALUES + """,
names AS (SELECT trim(area_name) AS name, min(area_code) AS area FROM areas GROUP BY 1 HAVING count(DISTINCT area_code) = 1),
uncoded AS (
  SELECT indicator.id AS indicator, n.area, CAST(date AS INTEGER) AS year, arg_max(value, (loaded_at, load_id, pos)) AS value
  FROM indicator_values r JOIN names n ON n.name = trim(r.country.value)
  WHERE coalesce(trim(countryiso3code), '') = '' AND regexp_full_match(date, '[0-9]{4}') AND value IS NOT NULL
  GROUP BY ALL
)
SELECT u.* FROM uncoded u LEFT JOIN cur c USING (indicator, area, year) WHERE c.value IS NULL"""

_BEST_ROW = """
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_iso3_code, year ORDER BY """ + ", ".join(
    f"{metric} DESC NULLS LAST" for metric in history.HISTORY_METRICS
) + """, country_name DESC) AS rn FROM history_rows) WHERE rn = 1
)"""

_FEED = """
feed AS (
  SELECT area, year, max(value) FILTER (WHERE indicator = 'EC.GDP.PPP.USD') AS gdp,
         max(value) FILTER (WHERE indicator = 'EC.GDP.PPPC.USD') AS person,
         max(value) FILTER (WHERE indicator = 'EC.CAB.BAL.USD') AS account
  FROM cur GROUP BY ALL
)"""

HISTORY_REVISION_REFRESH_SQL = "WITH " + ",".join([CURRENT_VALUES, _BEST_ROW, _FEED]) + """
SELECT country_iso3_code, country_name, o.year, minimum_wage, average_wage, coalesce(gdp, gdp_ppp_dollars),
       coalesce(person, gdp_ppp_per_capita_dollars), coalesce(account, current_account_balance_dollars),
       CAST(coalesce(gdp, gdp_ppp_dollars) IS DISTINCT FROM gdp_ppp_dollars AS INTEGER)
       + CAST(coalesce(person, gdp_ppp_per_capita_dollars) IS DISTINCT FROM gdp_ppp_per_capita_dollars AS INTEGER)
       + CAST(coalesce(account, current_account_balance_dollars) IS DISTINCT FROM current_account_balance_dollars AS INTEGER)
FROM one o LEFT JOIN feed f ON f.area = o.country_iso3_code AND f.year = o.year"""

HISTORY_BACKFILL_SQL = "WITH " + ",".join([CURRENT_VALUES, RATES, WAGE_LINES, _BEST_ROW, _FEED]) + """,
paid AS (SELECT w.*, value / nullif(rate, 0) AS usd FROM wl w LEFT JOIN rates r USING (currency, year)),
made AS (
  SELECT a.area_code, replace(lower(replace(a.area_name, 'İ', 'i̇')), ' ', '_') AS name, p.year,
         max(usd) FILTER (WHERE dataset = 'EARN_MIN_CUR') AS least, max(usd) FILTER (WHERE dataset = 'EARN_AVG_AN') AS mean
  FROM paid p JOIN areas a ON a.area_code = p.ref_area WHERE a.in_scope
  GROUP BY ALL HAVING count(*) FILTER (WHERE dataset = 'EARN_MIN_CUR') > 0
)
SELECT m.area_code, m.name, m.year, m.least, m.mean, gdp, person, account, true
FROM made m LEFT JOIN feed f ON f.area = m.area_code AND f.year = m.year
UNION ALL
SELECT country_iso3_code, country_name, o.year, minimum_wage, average_wage, gdp_ppp_dollars, gdp_ppp_per_capita_dollars,
       current_account_balance_dollars, false
FROM one o WHERE NOT EXISTS (FROM made m WHERE m.area_code = o.country_iso3_code AND m.year = o.year)"""
