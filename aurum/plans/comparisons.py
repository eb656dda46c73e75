"""Comparisons across people, currencies and economies: wage gaps, local gold prices, peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aurum.functions import area_prefix, pct_change, ratio_change, safe_div
from aurum.operators import history, prices, wages
from aurum.operators.dims import bounded
from aurum.operators.gold import HISTORY_METRICS
from aurum.operators.records import year_before
from aurum.plans import snapshots
from aurum.plans.analytics import HISTORY_DEDUP_SQL
from aurum.plans.sql_common import RATES, WAGE_LINES, YEARLY_PRICES
from aurum.sources.tables import Inputs


def gender_wage_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean annual wage of men and women per dataset, period, area and unit, with the gap in percent.

    Only groups with a readable amount for both sexes; the gap is negative where women earn more.
    """
    lines = wages.annual_current(wages.counted_lines(Inputs(spark, base_dir).wage_rows()))
    lines = lines.where(F.col("SEX").isin("M", "F") & (F.length(F.trim("REF_AREA")) > 0))
    amounts = wages.typed_lines(lines, keep=("TIME_PERIOD",))
    means = amounts.groupBy("dataset", F.col("TIME_PERIOD").alias("time_period"), "ref_area", "unit_measure").agg(
        F.avg(F.when(F.col("sex") == "M", F.col("value"))).alias("men"),
        F.avg(F.when(F.col("sex") == "F", F.col("value"))).alias("women"),
    )
    both = means.where(F.col("men").isNotNull() & F.col("women").isNotNull())
    return both.withColumn("gap_pct", -pct_change("women", "men"))


def gold_price_in_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold price per ounce and kilogram in every currency and year, with the change on the year before."""
    price = bounded(prices.yearly_prices(Inputs(spark, base_dir).gold_prices()))
    local = snapshots.rates(spark, base_dir).join(price, "year").select(
        "currency",
        "year",
        (F.col("usd_per_troy_ounce") * F.col("rate")).alias("local_per_troy_ounce"),
        (F.col("usd_per_kg") * F.col("rate")).alias("local_per_kg"),
    )
    return local.withColumn("change_pct", ratio_change("local_per_kg", F.first("local_per_kg").over(year_before(["currency"]))))


def dollar_gains_gold_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of years in which an area's wages or output grew in dollars but shrank in gold, with both changes over the run.

    A year counts if it and the one before have positive amounts and prices. Runs are as long as possible.
    """
    inp = Inputs(spark, base_dir)
    price = bounded(prices.yearly_prices(inp.gold_prices()).where("usd_per_kg > 0").select("year", "usd_per_kg"))
    metrics = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("amount")) for m in HISTORY_METRICS))).alias("m")
    rows = history.dedup(inp.history_rows()).select("country_iso3_code", "year", metrics).select("country_iso3_code", "year", "m.*")
    rows = rows.where("amount > 0").join(price, "year").withColumn("gold", F.col("amount") / F.col("usd_per_kg"))

    # At most one row per calendar year in each window.
    series = Window.partitionBy("country_iso3_code", "metric").orderBy("year")
    before = F.lag(F.struct("year", "amount", "gold")).over(series)
    rows = rows.withColumn("before", before).where(
        "before.year = year - 1 and amount > before.amount and gold < before.gold"
    )
    runs = rows.withColumn("run", F.col("year") - F.row_number().over(series)).groupBy("country_iso3_code", "metric", "run")
    first, last = F.min_by("before", "year"), F.max_by(F.struct("amount", "gold"), "year")
    return runs.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").cast("int").alias("years"),
        ((last["amount"] / first["amount"] - 1) * 100).alias("dollars_pct"),
        ((last["gold"] / first["gold"] - 1) * 100).alias("gold_pct"),
    ).drop("run")


def growth_peer_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartile of each economy's mean yearly growth in gold, for every history metric.

    Growth needs positive amounts and prices in two calendar years running. Equal means share a
    group. The quartile bounds are exact order statistics, one row per metric.
    """
    inp = Inputs(spark, base_dir)
    economies = bounded(inp.areas().where(F.col("area_kind") == "economy").select(F.col("area_code").alias("_economy")))
    rows = history.dedup(inp.history_rows())
    rows = rows.join(economies, area_prefix("country_iso3_code") == F.col("_economy"), "left_semi")
    price = bounded(prices.yearly_prices(inp.gold_prices()).select("year", "usd_per_kg"))
    amounts = (
        rows.join(price, "year", "left")
        .unpivot(["country_iso3_code", "year", "usd_per_kg"], list(HISTORY_METRICS), "metric", "amount")
        .withColumn("gold", F.when(F.col("amount") > 0, safe_div("amount", "usd_per_kg")))
    )
    growth = amounts.withColumn("growth", ratio_change("gold", F.first("gold").over(year_before(["country_iso3_code", "metric"]))))
    means = growth.groupBy("country_iso3_code", "metric").agg(
        F.count("growth").cast("int").alias("years"), F.round(F.avg("growth"), 6).alias("mean_growth_pct")
    )
    bounds = means.groupBy("metric").agg(
        *[F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY mean_growth_pct)").alias(f"_q{share}") for share in (0.25, 0.5, 0.75)]
    )
    above = [(F.col("mean_growth_pct") > F.col(f"`{name}`")).cast("int") for name in bounds.columns[1:]]
    return means.join(F.broadcast(bounds), "metric").select(
        "country_iso3_code", "metric", "years", "mean_growth_pct", (F.lit(1) + above[0] + above[1] + above[2]).alias("peer_group")
    )


# DuckDB statements of the same results.
GENDER_WAGE_GAP_SQL = "WITH " + WAGE_LINES + """,
means AS (
  SELECT c.MEASURE AS dataset, c.TIME_PERIOD AS time_period, c.REF_AREA AS ref_area, c.UNIT_MEASURE AS unit_measure,
         avg(w.value) FILTER (WHERE c.SEX = 'M') AS men, avg(w.value) FILTER (WHERE c.SEX = 'F') AS women
  FROM wl w JOIN (SELECT DISTINCT file_id, line_no, MEASURE, TIME_PERIOD, REF_AREA, UNIT_MEASURE, SEX FROM counted) c
    USING (file_id, line_no)
  WHERE trim(c.REF_AREA) <> '' GROUP BY ALL
)
SELECT *, (men - women) / nullif(men, 0) * 100 AS gap_pct FROM means WHERE men IS NOT NULL AND women IS NOT NULL"""

GOLD_PRICE_IN_CURRENCIES_SQL = "WITH " + RATES + "," + YEARLY_PRICES + """,
own AS (
  SELECT currency, year, usd_per_troy_ounce * rate AS oz, usd_per_kg * rate AS kg FROM rates JOIN price USING (year)
)
SELECT o.currency, o.year, o.oz, o.kg, (o.kg / nullif(p.kg, 0) - 1) * 100
FROM own o LEFT JOIN own p ON p.currency = o.currency AND p.year = o.year - 1"""

_METRICS = ", ".join(HISTORY_METRICS)
GROWTH_PEER_GROUPS_SQL = "WITH " + YEARLY_PRICES + f""",
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country_iso3_code, year ORDER BY {', '.join(f'{m} DESC NULLS LAST' for m in HISTORY_METRICS)}) AS rn
    FROM history_rows) WHERE rn = 1
),
long AS (
  SELECT * FROM (
    SELECT country_iso3_code, year, {_METRICS} FROM one
    WHERE split_part(country_iso3_code, '_', 1) IN (SELECT area_code FROM areas WHERE area_kind = 'economy')
  ) UNPIVOT INCLUDE NULLS (amount FOR metric IN ({_METRICS}))
),
gold AS (SELECT l.*, amount / usd_per_kg AS gold FROM long l LEFT JOIN price USING (year)),
means AS (
  SELECT g.country_iso3_code, g.metric, count((g.gold / p.gold - 1) * 100) AS years,
         round(avg((g.gold / p.gold - 1) * 100), 6) AS mean
  FROM gold g LEFT JOIN gold p
    ON p.country_iso3_code = g.country_iso3_code AND p.metric = g.metric AND p.year = g.year - 1 AND p.amount > 0 AND g.amount > 0
  GROUP BY 1, 2
)
SELECT country_iso3_code, metric, years, mean,
       CASE WHEN mean IS NOT NULL THEN 1 + (4 * (rank() OVER (PARTITION BY metric ORDER BY mean NULLS LAST) - 1))
            // count(mean) OVER (PARTITION BY metric) END
FROM means"""

DOLLAR_GAINS_GOLD_LOSSES_SQL = "WITH " + YEARLY_PRICES + ", best AS (" + HISTORY_DEDUP_SQL + """), long AS (
  UNPIVOT (SELECT * EXCLUDE (copies, country_name) FROM best)
  ON minimum_wage, average_wage, gdp_ppp_dollars, gdp_ppp_per_capita_dollars, current_account_balance_dollars
  INTO NAME metric VALUE amount
), priced AS (
  SELECT l.*, amount / usd_per_kg AS gold FROM long l JOIN price USING (year) WHERE amount > 0 AND usd_per_kg > 0
), counted AS (
  SELECT n.*, p.amount AS old_amount, p.gold AS old_gold,
         n.year - row_number() OVER (PARTITION BY n.country_iso3_code, n.metric ORDER BY n.year) AS run
  FROM priced n JOIN priced p ON p.country_iso3_code = n.country_iso3_code AND p.metric = n.metric AND p.year = n.year - 1
  WHERE n.amount > p.amount AND n.gold < p.gold
)
SELECT country_iso3_code, metric, min(year) AS first_year, max(year) AS last_year, CAST(count(*) AS INTEGER) AS years,
       (arg_max(amount, year) / arg_min(old_amount, year) - 1) * 100 AS dollars_pct,
       (arg_max(gold, year) / arg_min(old_gold, year) - 1) * 100 AS gold_pct
FROM counted GROUP BY country_iso3_code, metric, run"""
