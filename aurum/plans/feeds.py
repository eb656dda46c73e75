"""Feed parsing and landing audits: spot quotes, indicator pages, wage CSV lines, loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.functions import area_key, is_year_text, kg_price_from_ounce, pct_change, utc_year
from aurum.operators import prices, records, wages
from aurum.operators.dims import bounded, currency_areas
from aurum.operators.records import FX_INDICATOR
from aurum.sources import pages as page_src
from aurum.sources.spot import parse_quotes
from aurum.plans.sql_common import CURRENT_VALUES, WAGE_LINES, YEARLY_PRICES
from aurum.sources.tables import Inputs

DEFAULT_AS_OF = "2025-09-01 00:00:00+00:00"


def spot_quote_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spot quotes parsed into ounce and kilogram prices, each labelled ok, no_price or bad."""
    q = parse_quotes(Inputs(spark, base_dir).spot_quotes())
    return q.select("quote_id", "year", "status", "usd_per_troy_ounce", "usd_per_kg")


def quote_candidates(parsed: DataFrame) -> DataFrame:
    """Per year, the first valid quote (earliest requested_at, then smallest quote_id)."""
    return (
        parsed.where(F.col("status") == "ok")
        .groupBy("year")
        .agg(F.min(F.struct("requested_at", "quote_id", "usd_per_troy_ounce")).alias("_c"))
        .select("year", F.col("_c.quote_id").alias("quote_id"), F.col("_c.usd_per_troy_ounce").alias("usd_per_troy_ounce"))
    )


def append_quotes(table_prices: DataFrame, candidates: DataFrame) -> DataFrame:
    """Price history after appending each candidate whose year has no price yet.

    Columns: year, usd_per_troy_ounce, usd_per_kg, source ('table' or 'quote').
    """
    kept = table_prices.select("year", "usd_per_troy_ounce", "usd_per_kg", F.lit("table").alias("source"))
    new = candidates.join(table_prices.select("year"), "year", "left_anti").select(
        "year",
        "usd_per_troy_ounce",
        kg_price_from_ounce("usd_per_troy_ounce").alias("usd_per_kg"),
        F.lit("quote").alias("source"),
    )
    return kept.unionByName(new)


def price_history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price history with the year's first valid spot quote added where a year lacks a price."""
    inp = Inputs(spark, base_dir)
    table = prices.yearly_prices(inp.gold_prices())
    return append_quotes(table, quote_candidates(parse_quotes(inp.spot_quotes())))


def gold_price_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """One price per year (first inserted row) with the previous year's price beside it."""
    p = prices.with_previous_price(prices.yearly_prices(Inputs(spark, base_dir).gold_prices()))
    return p.select(
        "year", "usd_per_troy_ounce", "usd_per_kg", "prev_usd_per_troy_ounce", "prev_usd_per_kg", "duplicates"
    )


def price_table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, repeated and inconsistent years of the gold price table."""
    return prices.price_audit(Inputs(spark, base_dir).gold_prices())


def gold_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares trend of log gold price against year."""
    return prices.price_trend(prices.yearly_prices(Inputs(spark, base_dir).gold_prices()))


def counted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_src.latest_fetches(Inputs(spark, base_dir).indicator_pages())


def parse_indicator_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records of the counted fetch of each indicator page."""
    recs = page_src.page_records(counted_pages(spark, base_dir))
    return recs.select(
        "page_id", "indicator_code", "request_year", "page", "pos", "countryiso3code", "country_name", "date", "value"
    )


def page_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and record count of the counted fetch of each indicator page."""
    c = page_src.classify(counted_pages(spark, base_dir))
    return c.select("indicator_code", "request_year", "page", "page_id", "http_status", "status", "records")


def page_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator fetches whose announced pages did not all arrive as good pages."""
    c = page_src.classify(counted_pages(spark, base_dir))
    good = (F.col("status") == "ok") & F.col("meta.pages").isNotNull()
    arrived = c.groupBy("indicator_code", "request_year").agg(
        F.max(F.when(good, F.col("meta.pages"))).alias("announced"), F.collect_set(F.when(good, F.col("page"))).alias("_pages")
    )
    counted = arrived.withColumn("good_pages", F.size(F.filter("_pages", lambda page: page.between(1, F.col("announced")))))
    return counted.select(
        "indicator_code",
        "request_year",
        "announced",
        "good_pages",
        (F.col("announced").isNotNull() & (F.col("good_pages") == F.col("announced"))).alias("complete"),
    )


def failed_fetch_fallbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current values that rest on older landed records, since the last fetch of their indicator and year was incomplete.

    ``value`` and ``loaded_at`` are those of the landed record. `page_completeness` lists all incomplete fetches, also
    those without any older value.
    """
    # One row per incomplete request, so both tables are reduced to those before they meet.
    failed = page_completeness(spark, base_dir).where("not complete").select(
        F.col("indicator_code").alias("indicator"), F.col("request_year").alias("year")
    )
    received = page_src.page_records(counted_pages(spark, base_dir)).where(is_year_text("date")).select(
        F.col("indicator_code").alias("indicator"), area_key("countryiso3code").alias("area"), F.col("date").cast("int").alias("year")
    )
    landed = records.current_values(Inputs(spark, base_dir).indicator_values()).where("value is not null")
    kept = landed.join(failed, ["indicator", "year"], "left_semi").join(received, ["indicator", "area", "year"], "left_anti")
    return kept.select("indicator", "area", "year", "value", "loaded_at")


def fx_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchange rate per currency and requested year straight from the raw FX pages."""
    inp = Inputs(spark, base_dir)
    fx_pages = inp.indicator_pages().where(F.col("indicator_code") == FX_INDICATOR)
    recs = page_src.page_records(page_src.latest_fetches(fx_pages))
    cur = bounded(currency_areas(inp.areas()))
    contrib = recs.where(F.col("value").isNotNull()).withColumn("area_code", area_key("countryiso3code"))
    contrib = contrib.join(cur, "area_code", "inner")
    return (
        contrib.groupBy("currency", F.col("request_year").alias("year"))
        .agg(F.max(F.struct("page", "pos", "value")).alias("_l"))
        .select("currency", "year", F.col("_l.value").alias("rate"))
    )


def page_landings(pages: DataFrame) -> DataFrame:
    """Records of the counted pages in the layout of the landed records, to be read after those.

    A page's fetch is its load: loaded_at is its fetch time, load_id its page id.
    """
    return page_src.page_records(page_src.latest_fetches(pages)).select(
        F.col("page_id").alias("load_id"),
        "pos",
        F.struct(F.col("indicator_code").alias("id"), F.col("indicator_name").alias("value")).alias("indicator"),
        F.struct(F.col("country_id").alias("id"), F.col("country_name").alias("value")).alias("country"),
        "countryiso3code",
        "date",
        "value",
        F.col("fetched_at").alias("loaded_at"),
        F.lit(True).alias("from_page"),
    )


def with_page_landings(landed_records: DataFrame, page_records: DataFrame) -> DataFrame:
    """Landed records and, ranked after them all, those of pages."""
    return landed_records.withColumn("from_page", F.lit(False)).unionByName(page_records, allowMissingColumns=True)


def upsert_records(pages: DataFrame, landed_records: DataFrame) -> DataFrame:
    """Landed current values with parsed page records replacing them key by key.

    New records win over landed ones; among new records of a key the latest fetch, then the
    greatest page id, then the greatest position wins. One aggregation over the union, so
    the merge is a single shuffle. Columns: indicator, area, year, value, origin.
    """
    new = page_src.page_records(page_src.latest_fetches(pages)).select(
        F.col("indicator_code").alias("indicator"),
        area_key("countryiso3code").alias("area"),
        F.col("request_year").alias("year"),
        F.lit(1).alias("_origin"),
        "fetched_at",
        F.col("page_id").alias("_id"),
        "pos",
        "value",
    )
    landed = records.current_values(landed_records).select(
        "indicator", "area", "year", F.lit(0).alias("_origin"), F.col("loaded_at").alias("fetched_at"),
        F.col("load_id").alias("_id"), "pos", "value",
    )
    both = new.where(F.col("area").isNotNull()).unionByName(landed)
    return (
        both.groupBy("indicator", "area", "year")
        .agg(F.max(F.struct("_origin", "fetched_at", "_id", "pos", "value")).alias("_w"))
        .select(
            "indicator",
            "area",
            "year",
            F.col("_w.value").alias("value"),
            F.when(F.col("_w._origin") == 1, "page").otherwise("landed").alias("origin"),
        )
    )


def indicator_records_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed current values with newly parsed indicator pages replacing them key by key."""
    inp = Inputs(spark, base_dir)
    return upsert_records(inp.indicator_pages(), inp.indicator_values())


def wage_csv_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lines of the counted wage files."""
    lines = wages.typed_lines(wages.counted_lines(Inputs(spark, base_dir).wage_rows()))
    return lines.drop("value_unreadable")


def wage_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every counted wage line with the reason it is unusable (NULL reason: usable)."""
    inp = Inputs(spark, base_dir)
    return wages.quarantine_reason(inp.areas(), wages.counted_lines(inp.wage_rows()))


ROWS_PER_TASK = 1_000_000  # landed records counted by one task


def landed_record_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load: rows, distinct rows and exact repeats.

    A record's load and its position there name it, so only those two columns are read. Few records repeat, so
    they are dealt out before they are grouped, over as many tasks as keep the groups of each task small.
    """
    iv = Inputs(spark, base_dir).indicator_values()
    tasks = iv.count() // ROWS_PER_TASK + 1
    per_row = iv.select("load_id", "pos").repartition(tasks, "load_id", "pos").groupBy("load_id", "pos").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("load_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select("load_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeats"))


def last_value_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each load, the value of each area's last record in payload order."""
    iv = Inputs(spark, base_dir).indicator_values()
    df = iv.select(
        "load_id", area_key("countryiso3code").alias("area"), "pos", "value",
        F.col("indicator.id").alias("indicator"), "date",
    ).where(F.col("area").isNotNull())
    return (
        df.groupBy("load_id", "area")
        .agg(F.max(F.struct("pos", "value", "indicator", "date")).alias("_l"), F.count(F.lit(1)).alias("records"))
        .select(
            "load_id", "area", F.col("_l.indicator").alias("indicator"), F.col("_l.date").alias("date"),
            F.col("_l.value").alias("value"), "records",
        )
    )


def values_as_of(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Indicator values as they were known at an instant (UTC): the vintage view."""
    iv = Inputs(spark, base_dir).indicator_values()
    instant = F.to_timestamp(F.lit(as_of))
    return records.current_values(iv, as_of=instant).select("indicator", "area", "year", "value", "loaded_at")


def _load_values(iv: DataFrame) -> DataFrame:
    """Each key's value in each load (greatest position within the load)."""
    k = records.keyed_records(iv)
    return k.groupBy("indicator", "area", "year", "load_id").agg(
        F.max(F.struct("pos", "value", "loaded_at")).alias("_l")
    ).select("indicator", "area", "year", "load_id", F.col("_l.loaded_at").alias("loaded_at"), F.col("_l.value").alias("value"))


def revision_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how much each value was revised across loads: first versus current."""
    lv = _load_values(Inputs(spark, base_dir).indicator_values())
    g = lv.groupBy("indicator", "area", "year").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.struct("loaded_at", "load_id", "value")).alias("_f"),
        F.max(F.struct("loaded_at", "load_id", "value")).alias("_c"),
    ).where(F.col("loads") >= 2)
    return g.select(
        "indicator", "area", "year", "loads", "distinct_values",
        F.col("_f.value").alias("first_value"), F.col("_c.value").alias("current_value"),
        pct_change("_c.value", "_f.value").alias("revision_pct"),
    )


def late_loads(spark: SparkSession, base_dir: str, lag_years: int = 5) -> DataFrame:
    """Loads that landed data of years more than ``lag_years`` old, with the keys they changed.

    A key changed when its value in the load differs from its value just before the load
    (NULL versus a number counts), or when the key was never seen before. One aggregation
    per (load, key) feeds the per-load totals and the per-key history of values; the window
    over that history spans one key's loads only.
    """
    iv = Inputs(spark, base_dir).indicator_values()
    year = F.when(is_year_text("date"), F.col("date").cast("int"))
    per_key = iv.groupBy(
        "load_id", F.col("indicator.id").alias("indicator"), area_key("countryiso3code").alias("area"), year.alias("year")
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.struct("pos", "value")).alias("_l"),
        F.min("loaded_at").alias("loaded_at"),
    )
    loads = per_key.groupBy("load_id").agg(
        F.min("indicator").alias("indicator"),
        F.min("year").alias("year"),
        F.min("loaded_at").alias("loaded_at"),
        F.sum("_rows").alias("records"),
    )
    keyed = per_key.where(F.col("area").isNotNull() & F.col("year").isNotNull())
    w = Window.partitionBy("indicator", "area", "year").orderBy("loaded_at", "load_id")
    value = F.col("_l.value")
    changes = keyed.select(
        "load_id",
        (F.lag(F.lit(1)).over(w).isNull() | ~F.lag(value).over(w).eqNullSafe(value)).alias("changed"),
    ).groupBy("load_id").agg(F.count_if("changed").alias("changed"))
    late = loads.where(utc_year("loaded_at") - F.col("year") > lag_years)
    return late.join(changes, "load_id", "left").select(
        "load_id", "indicator", "year", "loaded_at", "records", F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed")
    )


# DuckDB statements of the same results, at the default parameters.
_SPOT = """
sq AS (
  SELECT quote_id, CAST(year(timezone('UTC', requested_at)) AS INTEGER) AS year, requested_at,
         try(json_type(body)) = 'OBJECT' AS is_obj,
         coalesce(list_contains(try(json_keys(body)), 'error')
                  OR list_contains(try(json_keys(body)), 'message'), false) AS is_error,
         CASE WHEN try(json_type(try(json_extract(body, '$.prev_close_price')))) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN try(CAST(try(json_extract(body, '$.prev_close_price')) AS DOUBLE)) END AS price,
         http_status
  FROM spot_quotes
),
sp AS (
  SELECT quote_id, year, requested_at,
         CASE WHEN http_status = 200 AND is_obj AND price > 0 THEN 'ok'
              WHEN http_status = 200 AND is_obj AND NOT is_error THEN 'no_price' ELSE 'bad' END AS status,
         CASE WHEN http_status = 200 AND is_obj AND price > 0 THEN price END AS usd_per_troy_ounce
  FROM sq
)"""

SPOT_QUOTE_PARSE_SQL = "WITH " + _SPOT + """
SELECT quote_id, year, status, usd_per_troy_ounce, usd_per_troy_ounce * 1000 / 31.1034768 AS usd_per_kg FROM sp"""

PRICE_HISTORY_APPEND_SQL = "WITH " + _SPOT + "," + YEARLY_PRICES + """,
cand AS (
  SELECT year, usd_per_troy_ounce FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY requested_at, quote_id) AS rn
    FROM sp WHERE status = 'ok') WHERE rn = 1
)
SELECT year, usd_per_troy_ounce, usd_per_kg, 'table' AS source FROM price
UNION ALL
SELECT year, usd_per_troy_ounce, usd_per_troy_ounce * 1000 / 31.1034768, 'quote' FROM cand
WHERE year NOT IN (SELECT year FROM price)"""

GOLD_PRICE_BY_YEAR_SQL = "WITH " + YEARLY_PRICES + """
SELECT p.year, p.usd_per_troy_ounce, p.usd_per_kg, q.usd_per_troy_ounce AS prev_usd_per_troy_ounce,
       q.usd_per_kg AS prev_usd_per_kg, (SELECT count(*) FROM gold_prices g WHERE g.year = p.year) AS duplicates
FROM price p LEFT JOIN price q ON q.year = p.year - 1"""

PRICE_TABLE_AUDIT_SQL = """
WITH span AS (
  SELECT CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM gold_prices
),
per AS (SELECT year, count(*) AS rows, any_value(usd_per_kg) AS kg, any_value(usd_per_troy_ounce) AS oz
        FROM gold_prices GROUP BY year)
SELECT s.year, coalesce(per.rows, 0) AS rows,
       CASE WHEN per.rows IS NULL THEN 'missing' WHEN per.rows > 1 THEN 'repeated'
            WHEN per.kg IS NULL THEN 'no_kg'
            WHEN coalesce(abs(per.kg / nullif(per.oz, 0) - 32.1507466) / 32.1507466 > 0.001, true) THEN 'kg_factor'
            ELSE 'ok' END AS issue
FROM span s LEFT JOIN per ON per.year = s.year"""

GOLD_PRICE_TREND_SQL = "WITH " + YEARLY_PRICES + """
SELECT regr_slope(ln(usd_per_troy_ounce), year) AS slope, regr_intercept(ln(usd_per_troy_ounce), year) AS intercept,
       (exp(regr_slope(ln(usd_per_troy_ounce), year)) - 1) * 100 AS annual_growth_pct,
       count(*) AS points, regr_r2(ln(usd_per_troy_ounce), year) AS r2
FROM price WHERE usd_per_troy_ounce > 0"""

_PAGES = """
counted_pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator_code, request_year, page
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn FROM indicator_pages) WHERE rn = 1
),
pj AS (
  SELECT *, try(json_type(body)) AS t,
         try(json_type(json_extract(body, '$[1]'))) AS t1,
         try(json_keys(json_extract(body, '$[0]'))) AS k0, try(json_keys(body)) AS kb,
         try(json_array_length(body)) AS n
  FROM counted_pages
),
classified AS (
  SELECT *, CASE
    WHEN t = 'ARRAY' AND t1 = 'ARRAY' THEN 'ok'
    WHEN (t = 'ARRAY' AND coalesce(list_contains(k0, 'message') OR list_contains(k0, 'error'), false))
      OR (t = 'OBJECT' AND coalesce(list_contains(kb, 'message') OR list_contains(kb, 'error'), false)) THEN 'error'
    WHEN t = 'ARRAY' AND n >= 2 AND t1 = 'NULL' THEN 'no_records'
    ELSE 'unreadable' END AS status
  FROM pj
),
page_recs AS (
  SELECT page_id, indicator_code, request_year, page, fetched_at,
         CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS pos, unnest(recs) AS r
  FROM (SELECT *, from_json(json_extract(body, '$[1]'),
          '[{"countryiso3code":"VARCHAR","country":{"value":"VARCHAR"},"date":"VARCHAR","value":"DOUBLE"}]') AS recs
        FROM classified WHERE status = 'ok')
)"""

PARSE_INDICATOR_PAGES_SQL = "WITH " + _PAGES + """
SELECT page_id, indicator_code, request_year, page, pos, r.countryiso3code, r.country.value AS country_name,
       r.date, r.value FROM page_recs"""

PAGE_STATUS_REPORT_SQL = "WITH " + _PAGES + """
SELECT indicator_code, request_year, page, page_id, http_status, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(body, '$[1]') ELSE 0 END AS INTEGER) AS records
FROM classified"""

PAGE_COMPLETENESS_SQL = "WITH " + _PAGES + """,
pg AS (
  SELECT indicator_code, request_year, page,
         status = 'ok' AND try(json_type(json_extract(body, '$[0].pages'))) IN ('UBIGINT', 'BIGINT') AS good,
         try(CAST(json_extract(body, '$[0].pages') AS INTEGER)) AS pages
  FROM classified
),
ann AS (SELECT indicator_code, request_year, CAST(max(pages) FILTER (WHERE good) AS INTEGER) AS announced
        FROM pg GROUP BY ALL)
SELECT a.indicator_code, a.request_year, a.announced,
       CAST(count(DISTINCT p.page) FILTER (WHERE p.good AND p.page BETWEEN 1 AND a.announced) AS INTEGER) AS good_pages,
       a.announced IS NOT NULL AND count(DISTINCT p.page) FILTER (WHERE p.good AND p.page BETWEEN 1 AND a.announced) = a.announced AS complete
FROM ann a JOIN pg p USING (indicator_code, request_year)
GROUP BY a.indicator_code, a.request_year, a.announced"""

FAILED_FETCH_FALLBACKS_SQL = "WITH complete AS (" + PAGE_COMPLETENESS_SQL + "), received AS (" + PARSE_INDICATOR_PAGES_SQL + ")," + CURRENT_VALUES + """
SELECT indicator, area, year, value, loaded_at FROM cur
WHERE value IS NOT NULL
  AND EXISTS (FROM complete c WHERE NOT c.complete AND c.indicator_code = cur.indicator AND c.request_year = cur.year)
  AND NOT EXISTS (FROM received r WHERE r.indicator_code = cur.indicator AND upper(trim(r.countryiso3code)) = cur.area
                  AND r.date = CAST(cur.year AS VARCHAR))"""

FX_FROM_PAGES_SQL = "WITH " + _PAGES + """
SELECT currency, year, rate FROM (
  SELECT a.currency_code AS currency, p.request_year AS year, p.r.value AS rate,
         row_number() OVER (PARTITION BY a.currency_code, p.request_year ORDER BY p.page DESC, p.pos DESC) AS rn
  FROM page_recs p JOIN areas a ON a.area_code = upper(trim(p.r.countryiso3code))
  WHERE p.indicator_code = 'FX.LCU.USD.AVG' AND a.currency_code IS NOT NULL AND p.r.value IS NOT NULL)
WHERE rn = 1"""

INDICATOR_RECORDS_UPSERT_SQL = "WITH " + _PAGES + "," + CURRENT_VALUES + """,
newest AS (
  SELECT * FROM (
    SELECT indicator_code AS indicator, upper(trim(r.countryiso3code)) AS area, request_year AS year, r.value AS value,
           row_number() OVER (PARTITION BY indicator_code, upper(trim(r.countryiso3code)), request_year
                              ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM page_recs WHERE upper(trim(r.countryiso3code)) <> '') WHERE rn = 1
)
SELECT indicator, area, year, value, 'page' AS origin FROM newest
UNION ALL
SELECT c.indicator, c.area, c.year, c.value, 'landed' FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.indicator = c.indicator AND n.area = c.area AND n.year = c.year)"""

WAGE_CSV_TYPED_SQL = "WITH " + WAGE_LINES + """
SELECT file_id, line_no, MEASURE AS dataset, TRY_CAST(TIME_PERIOD AS INTEGER) AS year, REF_AREA AS ref_area,
       CASE WHEN trim(REF_AREA) <> '' THEN split_part(REF_AREA, '_', 1) END AS area_prefix,
       UNIT_MEASURE AS unit_measure, split_part(UNIT_MEASURE, '_', 1) AS currency, SEX AS sex,
       PAY_PERIOD AS pay_period, PRICE_BASE AS price_base,
       CASE WHEN regexp_full_match(trim(OBS_VALUE), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(OBS_VALUE) AS DOUBLE) END AS value,
       OBS_STATUS AS obs_status
FROM counted"""

WAGE_LINES_QUARANTINE_SQL = "WITH " + WAGE_LINES + """
SELECT file_id, line_no, REF_AREA, OBS_VALUE, CASE
  WHEN REF_AREA IS NULL OR trim(REF_AREA) = '' THEN 'no_area'
  WHEN coalesce(trim(OBS_VALUE), '') <> ''
       AND NOT regexp_full_match(trim(OBS_VALUE), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_value'
  WHEN coalesce(trim(OBS_VALUE), '') = '' THEN 'no_value'
  WHEN split_part(REF_AREA, '_', 1) NOT IN (SELECT area_code FROM areas) THEN 'unknown_area'
  END AS reason
FROM counted"""

LANDED_RECORD_REPEATS_SQL = """
SELECT load_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeats
FROM (SELECT load_id, count(*) AS n FROM indicator_values
      GROUP BY load_id, pos, indicator, country, countryiso3code, date, value, unit, obs_status, decimal, loaded_at)
GROUP BY load_id"""

LAST_VALUE_PER_AREA_SQL = """
SELECT load_id, area, indicator, date, value, records FROM (
  SELECT load_id, upper(trim(countryiso3code)) AS area, indicator.id AS indicator, date, value,
         row_number() OVER (PARTITION BY load_id, upper(trim(countryiso3code)) ORDER BY pos DESC) AS rn,
         count(*) OVER (PARTITION BY load_id, upper(trim(countryiso3code))) AS records
  FROM indicator_values WHERE upper(trim(countryiso3code)) <> '') WHERE rn = 1"""

VALUES_AS_OF_SQL = "WITH " + CURRENT_VALUES.replace(
    "AND upper(trim(countryiso3code)) <> ''",
    "AND upper(trim(countryiso3code)) <> '' AND loaded_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00'",
) + "\nSELECT indicator, area, year, value, timezone('UTC', loaded_at) AS loaded_at FROM cur"

_LOAD_VALUES = CURRENT_VALUES + """,
lv AS (
  SELECT indicator, area, year, load_id, loaded_at, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, area, year, load_id ORDER BY pos DESC) AS rn2 FROM rec)
  WHERE rn2 = 1
)"""

REVISION_REPORT_SQL = "WITH " + _LOAD_VALUES + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY indicator, area, year ORDER BY loaded_at, load_id) AS first_rn,
         row_number() OVER (PARTITION BY indicator, area, year ORDER BY loaded_at DESC, load_id DESC) AS last_rn
  FROM lv
),
g AS (
  SELECT indicator, area, year, count(*) AS loads, count(DISTINCT value) AS distinct_values,
         max(value) FILTER (WHERE first_rn = 1) AS first_value,
         max(value) FILTER (WHERE last_rn = 1) AS current_value
  FROM ordered GROUP BY indicator, area, year HAVING count(*) >= 2
)
SELECT *, (current_value - first_value) / nullif(first_value, 0) * 100 AS revision_pct FROM g"""

LATE_LOADS_SQL = "WITH " + _LOAD_VALUES + """,
ch AS (
  SELECT load_id, count(*) FILTER (WHERE prev_rn IS NULL OR prev_value IS DISTINCT FROM value) AS changed FROM (
    SELECT *, lag(1) OVER w AS prev_rn, lag(value) OVER w AS prev_value FROM lv
    WINDOW w AS (PARTITION BY indicator, area, year ORDER BY loaded_at, load_id)) GROUP BY load_id
),
loads AS (
  SELECT load_id, min(indicator.id) AS indicator,
         min(CASE WHEN regexp_full_match(date, '[0-9]{4}') THEN CAST(date AS INTEGER) END) AS year,
         min(loaded_at) AS loaded_at, count(*) AS records
  FROM indicator_values GROUP BY load_id
)
SELECT l.load_id, l.indicator, l.year, timezone('UTC', l.loaded_at) AS loaded_at, l.records,
       coalesce(ch.changed, 0) AS changed
FROM loads l LEFT JOIN ch USING (load_id) WHERE year(timezone('UTC', l.loaded_at)) - l.year > 5"""

WAGE_ROWS_STREAM_SQL = (
    "SELECT file_id, line_no, dataset, year, ref_area, area_prefix, currency, value FROM ("
    + WAGE_CSV_TYPED_SQL + ")"
)

# Every fetch counts for the page stream (not only the latest fetch of each page).
INDICATOR_PAGES_STREAM_SQL = "WITH " + _PAGES.replace(
    "SELECT * FROM (\n    SELECT *, row_number() OVER (PARTITION BY indicator_code, request_year, page\n"
    "                                 ORDER BY fetched_at DESC, page_id DESC) AS rn FROM indicator_pages) WHERE rn = 1",
    "SELECT * FROM indicator_pages",
) + """
SELECT indicator_code, area, request_year, value, page_id FROM (
  SELECT indicator_code, upper(trim(r.countryiso3code)) AS area, request_year, r.value AS value, page_id,
         row_number() OVER (PARTITION BY indicator_code, upper(trim(r.countryiso3code)), request_year
                            ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
  FROM page_recs WHERE upper(trim(r.countryiso3code)) <> '') WHERE rn = 1"""
