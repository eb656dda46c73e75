"""Reports over the panel: wage lookups, history checks, coverage, growth and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.functions import area_key, pct_change, ratio_change, safe_div
from aurum.operators import history, prices, records, wages
from aurum.operators.dims import area_dim, bounded, in_scope_areas
from aurum.operators.gold import price_of
from aurum.operators.records import GDP_PPP, GDP_PPP_PER_CAPITA
from aurum.plans import published, snapshots
from aurum.plans.snapshots import DEFAULT_YEAR
from aurum.plans.sql_common import CURRENT_VALUES, RATES, WAGE_LINES, YEARLY_PRICES
from aurum.sources.tables import Inputs


def _inputs(spark, base_dir):
    return Inputs(spark, base_dir)


def wage_series_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual current-price lines of the counted wage files, fields as text."""
    lines = wages.annual_current(wages.counted_lines(_inputs(spark, base_dir).wage_rows()))
    return lines.select("file_id", "line_no", "MEASURE", "TIME_PERIOD", "REF_AREA", "UNIT_MEASURE", "SEX", "OBS_VALUE")


def area_allow_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted wage lines whose area prefix is a published area, with its display name."""
    inp = _inputs(spark, base_dir)
    lines = wages.counted_lines(inp.wage_rows()).where(F.length(F.trim("REF_AREA")) > 0)
    scope = bounded(in_scope_areas(inp.areas()).select("area_code", F.col("area_name").alias("country_region")))
    return lines.join(scope, F.substring_index("REF_AREA", "_", 1) == scope["area_code"], "inner").select(
        "file_id", "line_no", "REF_AREA", "area_code", "country_region"
    )


def wage_fx_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each counted wage line with its unit currency's rate for its year and the wage in USD."""
    inp = _inputs(spark, base_dir)
    lines = wages.typed_lines(wages.counted_lines(inp.wage_rows()))
    r = snapshots.rates(spark, base_dir)
    return wages.with_rate(lines, r).select(
        "file_id", "line_no", "currency", "year", "value", "rate", safe_div("value", "rate").alias("usd")
    )


def wages_in_gold_all_datasets(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every earnings dataset's annual current-price wages for Y in USD and kilograms of gold."""
    inp = _inputs(spark, base_dir)
    lines = wages.wage_lines(inp.wage_rows(), None, [year]).where(F.length(F.trim("ref_area")) > 0)
    lines = wages.with_rate(lines, snapshots.rates(spark, base_dir))
    kg = price_of(published.yearly_prices(spark, base_dir), year, "usd_per_kg")
    usd = safe_div("value", "rate")
    return lines.select(
        "file_id",
        "line_no",
        "dataset",
        F.col("ref_area").alias("REF_AREA"),
        F.col("sex").alias("SEX"),
        usd.alias("usd"),
        safe_div(usd, kg).alias("gold_kg"),
    )


def wage_pair_join(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Minimum-wage lines of Y left-joined to every average-wage line of the same area, in USD."""
    inp = _inputs(spark, base_dir)
    r = snapshots.rates(spark, base_dir)
    lines = wages.with_rate(wages.wage_lines(inp.wage_rows(), wages.CORE_DATASETS, [year]), r)
    lines = lines.withColumn("usd", safe_div("value", "rate"))
    mins = lines.where(F.col("dataset") == wages.MINIMUM_WAGE).select("ref_area", F.col("usd").alias("minimum_wage"))
    avgs = lines.where(F.col("dataset") == wages.AVERAGE_WAGE).select(
        F.col("ref_area").alias("_a"), F.col("usd").alias("average_wage")
    )
    cond = (mins["ref_area"] == avgs["_a"]) & (F.length(F.trim(mins["ref_area"])) > 0)
    return mins.join(avgs, cond, "left").select(F.col("ref_area").alias("REF_AREA"), "minimum_wage", "average_wage")


def prior_year_wage_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual current-price wage lines paired with all lines of the same area and dataset a year earlier."""
    lines = wages.wage_lines(_inputs(spark, base_dir).wage_rows(), None, None)
    prev = lines.select(
        F.col("dataset").alias("_p_dataset"),
        (F.col("year") + 1).alias("_p_year"),
        F.col("ref_area").alias("_p_ref_area"),
        F.col("unit_measure").alias("previous_unit_measure"),
        F.col("value").alias("previous_value"),
    )
    paired = wages.pair_with_previous_year(lines, prev, ["dataset", "year"])
    return paired.select(
        "dataset",
        "year",
        F.col("ref_area").alias("REF_AREA"),
        F.col("unit_measure").alias("UNIT_MEASURE"),
        F.col("sex").alias("SEX"),
        "value",
        "previous_unit_measure",
        "previous_value",
    )


def unit_currency_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct wage units with their currency prefix and whether that currency is known."""
    inp = _inputs(spark, base_dir)
    known = bounded(
        inp.areas().where(F.col("currency_code").isNotNull()).select(F.col("currency_code").alias("currency"))
        .union(inp.spark.range(1).select(F.lit("USD").alias("currency")))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    units = inp.wage_rows().where(F.col("UNIT_MEASURE").isNotNull()).groupBy("UNIT_MEASURE").agg(
        F.count(F.lit(1)).alias("lines")
    )
    units = units.select(F.col("UNIT_MEASURE").alias("unit_measure"), F.substring_index("UNIT_MEASURE", "_", 1).alias("currency"), "lines")
    return units.join(known, "currency", "left").select(
        "unit_measure", "currency", F.coalesce("known", F.lit(False)).alias("known"), "lines"
    )


def area_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-name slug of every area, flagging colliding or non-identifier slugs."""
    dim = area_dim(_inputs(spark, base_dir).areas())
    counts = dim.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
    return dim.join(counts, "slug").select(
        "area_code",
        "slug",
        (F.col("_n") > 1).alias("collides"),
        F.coalesce(F.col("slug").rlike(r"^[a-z0-9_]+\z"), F.lit(False)).alias("plain"),
    )


def history_area_slice(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    """History rows of one area and its regional entities; by default the first published area."""
    inp = _inputs(spark, base_dir)
    if code is None:
        code = inp.areas().where(F.col("in_scope")).select(F.min("area_code")).scalar()
    return history.area_slice(inp.history_rows(), code).select(*history.HISTORY_COLUMNS)


def history_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One history row per area and year with the number of copies the key had."""
    d = history.dedup(_inputs(spark, base_dir).history_rows(), with_copies=True)
    return d.select("country_iso3_code", "year", "country_name", *history.HISTORY_METRICS, "copies")


def history_gap_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years missing inside each history entity's span."""
    return history.gap_years(_inputs(spark, base_dir).history_rows())


def history_price_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw history rows with the gold price of their year; unpriced years drop out."""
    inp = _inputs(spark, base_dir)
    p = bounded(prices.yearly_prices(inp.gold_prices()).select("year", "usd_per_troy_ounce", "usd_per_kg"))
    return inp.history_rows().join(p, "year", "inner").select(
        "country_iso3_code", "year", "gdp_ppp_dollars", "usd_per_troy_ounce", "usd_per_kg"
    )


def history_union_new_year(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """History rows plus year Y's in-scope panel rows, before de-duplication."""
    inp = _inputs(spark, base_dir)
    new_rows = history.new_year_rows(snapshots.economic_panel(spark, base_dir, year), in_scope_areas(inp.areas()))
    return history.union_new_year(inp.history_rows(), new_rows)


def country_history_merge(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """History merged with year Y's panel: one row per area and year, new rows winning."""
    return published.merged_history(spark, base_dir, year)


def history_quality_report(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per area, merged-history rows passing and failing the rule that all five metrics exist."""
    return history.quality_report(published.merged_history(spark, base_dir, year))


def prior_year_value_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current indicator value beside the same area's value one calendar year earlier."""
    vals = records.current_values(_inputs(spark, base_dir).indicator_values())
    return records.with_previous_year(vals).select("indicator", "area", "year", "value", "previous_value", "has_previous")


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    vals = records.current_values(_inputs(spark, base_dir).indicator_values())
    return records.with_previous_year(vals).where(F.col("value").isNotNull() & F.col("previous_value").isNotNull())


def yoy_change_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change of every current value in both published forms."""
    return _changes(spark, base_dir).select(
        "indicator",
        "area",
        "year",
        "value",
        "previous_value",
        pct_change("value", "previous_value").alias("change_dollars"),
        ratio_change("value", "previous_value").alias("change_ratio"),
    )


def _defined_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _changes(spark, base_dir).where(F.col("previous_value") != 0)
    return c.select("indicator", "area", "year", pct_change("value", "previous_value").alias("change"))


def growth_outliers(spark: SparkSession, base_dir: str, threshold: float = 5.0) -> DataFrame:
    """Changes far from the indicator's median change that year, in median absolute deviations."""
    c = _defined_changes(spark, base_dir)
    med = c.groupBy("indicator", "year").agg(F.median("change").alias("m"))
    dev = c.join(med, ["indicator", "year"]).withColumn("dev", F.abs(F.col("change") - F.col("m")))
    mad = dev.groupBy("indicator", "year").agg(F.median("dev").alias("d"))
    scored = dev.join(mad, ["indicator", "year"]).where(F.col("d") > 0)
    scored = scored.withColumn("score", F.col("dev") / F.col("d"))
    return scored.where(F.col("score") > threshold).select("indicator", "area", "year", "change", "score")


def approx_change_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of year-over-year change per indicator and year (rank error below 0.01%)."""
    c = _defined_changes(spark, base_dir)
    q = F.percentile_approx("change", [0.25, 0.5, 0.75], 10000)
    return c.groupBy("indicator", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "indicator", "year", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def approx_distinct_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reporting areas per indicator (HyperLogLog++, 1% relative error)."""
    iv = _inputs(spark, base_dir).indicator_values()
    return iv.groupBy(F.col("indicator.id").alias("indicator")).agg(
        F.approx_count_distinct(area_key("countryiso3code"), 0.01).alias("areas")
    )


def heavy_hitter_areas(spark: SparkSession, base_dir: str, min_share: float = 0.015) -> DataFrame:
    """Areas holding a large share of landed records (at least 2% always reported, under 1% never).

    Counts are aggregated map-side, so a hot area is reduced before the shuffle. The total
    is a scalar subquery over the per-area counts, which reuses their shuffle instead of
    scanning the records a second time.
    """
    iv = _inputs(spark, base_dir).indicator_values()
    area = F.coalesce(area_key("countryiso3code"), F.lit(""))
    counts = iv.groupBy(area.alias("area")).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.select("area", (F.col("_n") / total).alias("share")).where(F.col("share") >= min_share)


def gap_fill_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing years inside each indicator series filled by straight-line interpolation.

    The window runs per series (indicator, area) over its known years, which are at most
    one per calendar year, so no window partition grows with the landed data.
    """
    vals = records.current_values(_inputs(spark, base_dir).indicator_values()).where(F.col("value").isNotNull())
    w = Window.partitionBy("indicator", "area").orderBy("year")
    pts = vals.select(
        "indicator",
        "area",
        F.col("year").alias("y0"),
        F.col("value").alias("v0"),
        F.lead("year").over(w).alias("y1"),
        F.lead("value").over(w).alias("v1"),
    ).where(F.col("y1") - F.col("y0") > 1)
    filled = pts.select("*", F.explode(F.sequence(F.col("y0") + 1, F.col("y1") - 1)).alias("year"))
    value = F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("year") - F.col("y0")) / (F.col("y1") - F.col("y0"))
    return filled.select("indicator", "area", "year", value.alias("value"))


def indicator_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per indicator and year: areas with a usable value, areas with NULL, economies missing."""
    inp = _inputs(spark, base_dir)
    vals = records.current_values(inp.indicator_values())
    econ = area_dim(inp.areas()).where(F.col("area_kind") == "economy")
    flag = bounded(econ.select(F.col("area_code").alias("area"), F.lit(True).alias("_econ")))
    n_econ = econ.select(F.count(F.lit(1))).scalar()
    g = vals.join(flag, "area", "left").groupBy("indicator", "year").agg(
        F.count("value").alias("areas_with_value"),
        F.count_if(F.col("value").isNull()).alias("areas_null"),
        F.count_if(F.col("value").isNotNull() & F.col("_econ").isNotNull()).alias("_econ_with"),
    )
    return g.select("indicator", "year", "areas_with_value", "areas_null", (n_econ - F.col("_econ_with")).alias("economies_missing"))


def wage_to_output_ratio(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Average wage as a share of GDP per person, per published area, for Y."""
    inp = _inputs(spark, base_dir)
    lines = wages.wage_lines(inp.wage_rows(), [wages.AVERAGE_WAGE], [year]).where(F.col("sex") == "_T")
    scope = bounded(in_scope_areas(inp.areas()).select(F.col("area_code")))
    lines = lines.join(scope, lines["ref_area"] == scope["area_code"], "inner")
    lines = wages.with_rate(lines, snapshots.rates(spark, base_dir))
    w = lines.groupBy("area_code").agg(F.avg(safe_div("value", "rate")).alias("wage_usd"))
    gdp = records.current_values(inp.indicator_values(), [GDP_PPP_PER_CAPITA], years=[year]).select(
        F.col("area").alias("area_code"), F.col("value").alias("gdp_per_capita")
    )
    return w.join(gdp, "area_code", "left").select(
        "area_code", "wage_usd", "gdp_per_capita", safe_div("wage_usd", "gdp_per_capita").alias("ratio")
    )


def long_run_growth_in_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound annual growth of each area's GDP (PPP) in gold between its first and last priced year."""
    inp = _inputs(spark, base_dir)
    h = history.dedup(inp.history_rows()).where(F.col("gdp_ppp_dollars") > 0)
    p = bounded(prices.yearly_prices(inp.gold_prices()).select("year", "usd_per_kg"))
    g = h.join(p, "year", "inner").select("country_iso3_code", "year", safe_div("gdp_ppp_dollars", "usd_per_kg").alias("gold"))
    span = g.groupBy("country_iso3_code").agg(
        F.min(F.struct("year", "gold")).alias("_f"), F.max(F.struct("year", "gold")).alias("_l")
    ).where(F.col("_l.year") > F.col("_f.year"))
    years = F.col("_l.year") - F.col("_f.year")
    cagr = (F.pow(F.col("_l.gold") / F.col("_f.gold"), F.lit(1.0) / years) - 1) * 100
    return span.select(
        "country_iso3_code",
        F.col("_f.year").alias("first_year"),
        F.col("_l.year").alias("last_year"),
        F.col("_f.gold").alias("gold_first"),
        F.col("_l.gold").alias("gold_last"),
        cagr.alias("cagr_pct"),
    )


def metric_growth_in_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound annual growth in gold of every history metric of every area, in long form.

    History is de-duplicated per (area, year); each metric is turned into rows with
    ``unpivot`` and restated at its year's price. Per (area, metric), among priced years with a
    positive value, the first and last year give the growth rate. One aggregation keyed by
    (area, metric), so no group grows beyond one area's years.
    Columns: country_iso3_code, metric, first_year, last_year, gold_first, gold_last, cagr_pct.
    """
    inp = _inputs(spark, base_dir)
    h = history.dedup(inp.history_rows())
    long = h.unpivot(["country_iso3_code", "year"], list(history.HISTORY_METRICS), "metric", "value")
    p = bounded(prices.yearly_prices(inp.gold_prices()).select("year", "usd_per_kg"))
    g = long.where(F.col("value") > 0).join(p, "year", "inner").select(
        "country_iso3_code", "metric", "year", safe_div("value", "usd_per_kg").alias("gold")
    )
    span = g.groupBy("country_iso3_code", "metric").agg(
        F.min(F.struct("year", "gold")).alias("_f"), F.max(F.struct("year", "gold")).alias("_l")
    ).where(F.col("_l.year") > F.col("_f.year"))
    years = F.col("_l.year") - F.col("_f.year")
    return span.select(
        "country_iso3_code",
        "metric",
        F.col("_f.year").alias("first_year"),
        F.col("_l.year").alias("last_year"),
        F.col("_f.gold").alias("gold_first"),
        F.col("_l.gold").alias("gold_last"),
        ((F.pow(F.col("_l.gold") / F.col("_f.gold"), F.lit(1.0) / years) - 1) * 100).alias("cagr_pct"),
    )


def currency_union_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total GDP (PPP) in dollars and gold per shared currency and year, over member economies."""
    inp = _inputs(spark, base_dir)
    members = area_dim(inp.areas()).where((F.col("area_kind") == "economy") & F.col("currency_code").isNotNull())
    shared = members.groupBy("currency_code").agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") >= 2)
    members = bounded(members.join(shared, "currency_code").select(F.col("area_code").alias("area"), F.col("currency_code").alias("currency")))
    vals = records.current_values(inp.indicator_values(), [GDP_PPP]).where(F.col("value").isNotNull())
    g = vals.join(members, "area", "inner").groupBy("currency", "year").agg(
        F.count(F.lit(1)).alias("members"), F.sum("value").alias("total_usd")
    )
    p = bounded(published.yearly_prices(spark, base_dir).select("year", "usd_per_kg"))
    return g.join(p, "year", "left").select(
        "currency", "year", "members", "total_usd", safe_div("total_usd", "usd_per_kg").alias("total_gold_kg")
    )


# DuckDB statements of the same results, at the default parameters.
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

WAGE_SERIES_FILTER_SQL = "WITH " + WAGE_LINES + """
SELECT file_id, line_no, MEASURE, TIME_PERIOD, REF_AREA, UNIT_MEASURE, SEX, OBS_VALUE
FROM counted WHERE PAY_PERIOD = 'A' AND PRICE_BASE = 'V'"""

AREA_ALLOW_LIST_SQL = "WITH " + WAGE_LINES + """
SELECT c.file_id, c.line_no, c.REF_AREA, a.area_code, a.area_name AS country_region
FROM counted c JOIN areas a ON a.area_code = split_part(c.REF_AREA, '_', 1) AND a.in_scope
WHERE trim(c.REF_AREA) <> ''"""

WAGE_FX_LOOKUP_SQL = "WITH " + RATES + "," + WAGE_LINES + """,
t AS (
  SELECT file_id, line_no, split_part(UNIT_MEASURE, '_', 1) AS currency, TRY_CAST(TIME_PERIOD AS INTEGER) AS year,
         CASE WHEN regexp_full_match(trim(OBS_VALUE), """ + _DEC + """) THEN CAST(trim(OBS_VALUE) AS DOUBLE) END AS value
  FROM counted
)
SELECT t.*, r.rate, t.value / nullif(r.rate, 0) AS usd
FROM t LEFT JOIN rates r ON r.currency = t.currency AND r.year = t.year"""

WAGES_IN_GOLD_ALL_DATASETS_SQL = "WITH " + RATES + "," + WAGE_LINES + "," + YEARLY_PRICES + """
SELECT w.file_id, w.line_no, w.dataset, w.ref_area AS REF_AREA, w.sex AS SEX,
       w.value / nullif(r.rate, 0) AS usd,
       (w.value / nullif(r.rate, 0)) / nullif((SELECT usd_per_kg FROM price WHERE year = 2024), 0) AS gold_kg
FROM wl w LEFT JOIN rates r ON r.currency = w.currency AND r.year = 2024
WHERE w.year = 2024 AND trim(w.ref_area) <> ''"""

WAGE_PAIR_JOIN_SQL = "WITH " + RATES + "," + WAGE_LINES + """,
u AS (SELECT w.dataset, w.ref_area, w.value / nullif(r.rate, 0) AS usd
      FROM wl w LEFT JOIN rates r ON r.currency = w.currency AND r.year = 2024 WHERE w.year = 2024)
SELECT m.ref_area AS REF_AREA, m.usd AS minimum_wage, a.usd AS average_wage
FROM (SELECT * FROM u WHERE dataset = 'EARN_MIN_CUR') m
LEFT JOIN (SELECT * FROM u WHERE dataset = 'EARN_AVG_AN') a ON a.ref_area = m.ref_area AND trim(m.ref_area) <> ''"""

PRIOR_YEAR_WAGE_JOIN_SQL = "WITH " + WAGE_LINES + """
SELECT c.dataset, c.year, c.ref_area AS REF_AREA, c.unit_measure AS UNIT_MEASURE, c.sex AS SEX, c.value,
       p.unit_measure AS previous_unit_measure, p.value AS previous_value
FROM wl c LEFT JOIN wl p ON p.dataset = c.dataset AND p.year = c.year - 1 AND p.ref_area = c.ref_area
  AND trim(c.ref_area) <> ''"""

UNIT_CURRENCY_PREFIX_SQL = """
SELECT UNIT_MEASURE AS unit_measure, split_part(UNIT_MEASURE, '_', 1) AS currency,
       split_part(UNIT_MEASURE, '_', 1) = 'USD'
         OR split_part(UNIT_MEASURE, '_', 1) IN (SELECT currency_code FROM areas WHERE currency_code IS NOT NULL) AS known,
       count(*) AS lines
FROM wage_rows WHERE UNIT_MEASURE IS NOT NULL GROUP BY UNIT_MEASURE"""

# DuckDB lower-cases with the simple Unicode mapping; Spark (like Python) uses the full
# mapping, where capital I with dot above becomes 'i' plus a combining dot above.
AREA_SLUGS_SQL = """
WITH s AS (SELECT area_code, replace(lower(replace(area_name, '\u0130', 'i\u0307')), ' ', '_') AS slug FROM areas)
SELECT area_code, slug, count(*) OVER (PARTITION BY slug) > 1 AS collides,
       regexp_full_match(slug, '[a-z0-9_]+') AS plain FROM s"""

HISTORY_AREA_SLICE_SQL = """
SELECT * FROM history_rows h
WHERE h.country_iso3_code = (SELECT min(area_code) FROM areas WHERE in_scope)
   OR starts_with(h.country_iso3_code, (SELECT min(area_code) FROM areas WHERE in_scope) || '_')"""

HISTORY_DEDUP_SQL = """
SELECT country_iso3_code, year, country_name, minimum_wage, average_wage, gdp_ppp_dollars,
       gdp_ppp_per_capita_dollars, current_account_balance_dollars, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY country_iso3_code, year) AS copies,
         row_number() OVER (PARTITION BY country_iso3_code, year ORDER BY
           minimum_wage DESC NULLS LAST, average_wage DESC NULLS LAST, gdp_ppp_dollars DESC NULLS LAST,
           gdp_ppp_per_capita_dollars DESC NULLS LAST, current_account_balance_dollars DESC NULLS LAST,
           country_name DESC) AS rn
  FROM history_rows) WHERE rn = 1"""

HISTORY_DEDUP_STATE_SQL = (
    "SELECT country_iso3_code, country_name, year, minimum_wage, average_wage, gdp_ppp_dollars, "
    "gdp_ppp_per_capita_dollars, current_account_balance_dollars FROM (" + HISTORY_DEDUP_SQL + ")"
)

HISTORY_GAP_YEARS_SQL = """
WITH span AS (SELECT country_iso3_code, min(year) AS lo, max(year) AS hi FROM history_rows GROUP BY 1),
yrs AS (SELECT country_iso3_code, CAST(unnest(range(lo + 1, hi)) AS INTEGER) AS year FROM span WHERE hi - lo > 1)
SELECT * FROM yrs y WHERE NOT EXISTS (
  SELECT 1 FROM history_rows h WHERE h.country_iso3_code = y.country_iso3_code AND h.year = y.year)"""

HISTORY_PRICE_JOIN_SQL = "WITH " + YEARLY_PRICES + """
SELECT h.country_iso3_code, h.year, h.gdp_ppp_dollars, p.usd_per_troy_ounce, p.usd_per_kg
FROM history_rows h JOIN price p ON p.year = h.year"""

HISTORY_QUALITY_REPORT_SQL = published.HISTORY_QUALITY_REPORT_SQL
COUNTRY_HISTORY_MERGE_SQL = published.COUNTRY_HISTORY_MERGE_SQL

PRIOR_YEAR_VALUE_JOIN_SQL = "WITH " + CURRENT_VALUES + """
SELECT c.indicator, c.area, c.year, c.value, p.value AS previous_value, p.area IS NOT NULL AS has_previous
FROM cur c LEFT JOIN cur p ON p.indicator = c.indicator AND p.area = c.area AND p.year = c.year - 1"""

_CHANGES = CURRENT_VALUES + """,
chg AS (
  SELECT c.indicator, c.area, c.year, c.value, p.value AS previous_value
  FROM cur c JOIN cur p ON p.indicator = c.indicator AND p.area = c.area AND p.year = c.year - 1
  WHERE c.value IS NOT NULL AND p.value IS NOT NULL
)"""

YOY_CHANGE_FORMS_SQL = "WITH " + _CHANGES + """
SELECT *, (value - previous_value) / nullif(previous_value, 0) * 100 AS change_dollars,
       (value / nullif(previous_value, 0) - 1) * 100 AS change_ratio FROM chg"""

GROWTH_OUTLIERS_SQL = "WITH " + _CHANGES + """,
c AS (SELECT indicator, area, year, (value - previous_value) / previous_value * 100 AS change
      FROM chg WHERE previous_value <> 0),
m AS (SELECT indicator, year, median(change) AS m FROM c GROUP BY ALL),
d AS (SELECT c.*, abs(c.change - m.m) AS dev FROM c JOIN m USING (indicator, year)),
mad AS (SELECT indicator, year, median(dev) AS d FROM d GROUP BY ALL)
SELECT d.indicator, d.area, d.year, d.change, d.dev / mad.d AS score
FROM d JOIN mad USING (indicator, year) WHERE mad.d > 0 AND d.dev / mad.d > 5"""

GAP_FILL_INTERPOLATION_SQL = "WITH " + CURRENT_VALUES + """,
k AS (SELECT indicator, area, year AS y0, value AS v0,
             lead(year) OVER (PARTITION BY indicator, area ORDER BY year) AS y1,
             lead(value) OVER (PARTITION BY indicator, area ORDER BY year) AS v1
      FROM cur WHERE value IS NOT NULL),
f AS (SELECT *, CAST(unnest(range(y0 + 1, y1)) AS INTEGER) AS year FROM k WHERE y1 - y0 > 1)
SELECT indicator, area, year, v0 + (v1 - v0) * (year - y0) / (y1 - y0) AS value FROM f"""

INDICATOR_COVERAGE_SQL = "WITH " + CURRENT_VALUES + """
SELECT indicator, year, count(value) AS areas_with_value, count(*) - count(value) AS areas_null,
       (SELECT count(*) FROM areas WHERE area_kind = 'economy')
         - count(value) FILTER (WHERE area IN (SELECT area_code FROM areas WHERE area_kind = 'economy'))
         AS economies_missing
FROM cur GROUP BY indicator, year"""

WAGE_TO_OUTPUT_RATIO_SQL = "WITH " + CURRENT_VALUES + "," + RATES + "," + WAGE_LINES + """,
w AS (
  SELECT w.ref_area AS area_code, avg(w.value / nullif(r.rate, 0)) AS wage_usd
  FROM wl w JOIN areas a ON a.area_code = w.ref_area AND a.in_scope
  LEFT JOIN rates r ON r.currency = w.currency AND r.year = 2024
  WHERE w.dataset = 'EARN_AVG_AN' AND w.year = 2024 AND w.sex = '_T'
  GROUP BY w.ref_area
)
SELECT w.area_code, w.wage_usd, g.value AS gdp_per_capita, w.wage_usd / nullif(g.value, 0) AS ratio
FROM w LEFT JOIN cur g ON g.area = w.area_code AND g.indicator = 'EC.GDP.PPPC.USD' AND g.year = 2024"""

LONG_RUN_GROWTH_IN_GOLD_SQL = "WITH " + YEARLY_PRICES + """,
h AS (""" + HISTORY_DEDUP_SQL + """),
g AS (SELECT h.country_iso3_code, h.year, h.gdp_ppp_dollars / nullif(p.usd_per_kg, 0) AS gold
      FROM h JOIN price p ON p.year = h.year WHERE h.gdp_ppp_dollars > 0),
s AS (SELECT country_iso3_code, min(year) AS first_year, max(year) AS last_year,
             arg_min(gold, year) AS gold_first, arg_max(gold, year) AS gold_last
      FROM g GROUP BY 1 HAVING max(year) > min(year))
SELECT *, (pow(gold_last / gold_first, 1.0 / (last_year - first_year)) - 1) * 100 AS cagr_pct FROM s"""

CURRENCY_UNION_TOTALS_SQL = "WITH " + CURRENT_VALUES + "," + YEARLY_PRICES + """,
mem AS (SELECT area_code, currency_code FROM areas WHERE area_kind = 'economy' AND currency_code IS NOT NULL
        AND currency_code IN (SELECT currency_code FROM areas WHERE area_kind = 'economy'
                              GROUP BY currency_code HAVING count(*) >= 2)),
g AS (SELECT m.currency_code AS currency, c.year, count(*) AS members, sum(c.value) AS total_usd
      FROM cur c JOIN mem m ON m.area_code = c.area
      WHERE c.indicator = 'EC.GDP.PPP.USD' AND c.value IS NOT NULL GROUP BY 1, 2)
SELECT g.*, g.total_usd / nullif(p.usd_per_kg, 0) AS total_gold_kg FROM g LEFT JOIN price p ON p.year = g.year"""

HISTORY_UNION_NEW_YEAR_SQL = published.COUNTRY_HISTORY_MERGE_SQL.split("\nboth_rows AS (")[0].rstrip().rstrip(",") + """
SELECT country_iso3_code, country_name, year, minimum_wage, average_wage, gdp_ppp_dollars,
       gdp_ppp_per_capita_dollars, current_account_balance_dollars, 'history' AS origin FROM history_rows
UNION ALL
SELECT country_iso3_code, country_name, year, minimum_wage, average_wage, gdp_ppp_dollars,
       gdp_ppp_per_capita_dollars, current_account_balance_dollars, 'panel' FROM new_rows"""

METRIC_GROWTH_IN_GOLD_SQL = "WITH " + YEARLY_PRICES + """,
h AS (""" + HISTORY_DEDUP_SQL + """),
long AS (
  UNPIVOT (SELECT country_iso3_code, year, minimum_wage, average_wage, gdp_ppp_dollars,
                  gdp_ppp_per_capita_dollars, current_account_balance_dollars FROM h)
  ON minimum_wage, average_wage, gdp_ppp_dollars, gdp_ppp_per_capita_dollars, current_account_balance_dollars
  INTO NAME metric VALUE value
),
g AS (SELECT l.country_iso3_code, l.metric, l.year, l.value / nullif(p.usd_per_kg, 0) AS gold
      FROM long l JOIN price p ON p.year = l.year WHERE l.value > 0),
s AS (SELECT country_iso3_code, metric, min(year) AS first_year, max(year) AS last_year,
             arg_min(gold, year) AS gold_first, arg_max(gold, year) AS gold_last
      FROM g GROUP BY 1, 2 HAVING max(year) > min(year))
SELECT *, (pow(gold_last / gold_first, 1.0 / (last_year - first_year)) - 1) * 100 AS cagr_pct FROM s"""
