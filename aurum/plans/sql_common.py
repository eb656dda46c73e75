"""DuckDB SQL pieces that state, independently of the Spark code, what the jobs return.

Each job module builds its DuckDB statements from these pieces as top-level constants;
the tests run them on DuckDB over the same Parquet tables and compare the results.
"""

# Keyed indicator records and the current value of each (indicator, area, year).
CURRENT_VALUES = """
rec AS (
  SELECT indicator.id AS indicator, indicator.value AS indicator_name,
         upper(trim(countryiso3code)) AS area, CAST(date AS INTEGER) AS year, value,
         country.value AS country_name, loaded_at, load_id, pos
  FROM indicator_values
  WHERE regexp_full_match(date, '[0-9]{4}') AND upper(trim(countryiso3code)) <> ''
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, area, year
                                 ORDER BY loaded_at DESC, load_id DESC, pos DESC) AS rn
    FROM rec) WHERE rn = 1
)"""

# One price per year (first inserted row) with the kilogram price filled in.
YEARLY_PRICES = """
price AS (
  SELECT year, usd_per_troy_ounce,
         coalesce(usd_per_kg, usd_per_troy_ounce * 1000 / 31.1034768) AS usd_per_kg
  FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY row_id) AS rn FROM gold_prices)
  WHERE rn = 1
)"""

# Exchange rate per (currency, year): the last non-NULL FX record among the currency's areas.
RATES = """
fxrec AS (
  SELECT a.currency_code AS currency, upper(trim(r.countryiso3code)) AS area,
         CAST(r.date AS INTEGER) AS year, r.value, r.loaded_at, r.load_id, r.pos
  FROM indicator_values r JOIN areas a ON upper(trim(r.countryiso3code)) = a.area_code
  WHERE r.indicator.id = 'FX.LCU.USD.AVG' AND regexp_full_match(r.date, '[0-9]{4}')
    AND a.currency_code IS NOT NULL
),
rates AS (
  SELECT currency, year, value AS rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, year
                                 ORDER BY loaded_at DESC, load_id DESC, pos DESC) AS rn
    FROM fxrec WHERE value IS NOT NULL) WHERE rn = 1
)"""

# Typed annual current-price lines of the counted wage files.
WAGE_LINES = """
latest_file AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY MEASURE, TIME_PERIOD
                                       ORDER BY fetched_at DESC, file_id DESC) AS rn
    FROM (SELECT DISTINCT MEASURE, TIME_PERIOD, fetched_at, file_id FROM wage_rows)) WHERE rn = 1
),
counted AS (SELECT * FROM wage_rows WHERE file_id IN (SELECT file_id FROM latest_file)),
wl AS (
  SELECT file_id, line_no, MEASURE AS dataset, TRY_CAST(TIME_PERIOD AS INTEGER) AS year,
         REF_AREA AS ref_area, UNIT_MEASURE AS unit_measure,
         split_part(UNIT_MEASURE, '_', 1) AS currency, SEX AS sex, OBS_STATUS AS obs_status,
         CASE WHEN regexp_full_match(trim(OBS_VALUE), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(OBS_VALUE) AS DOUBLE) END AS value
  FROM counted WHERE PAY_PERIOD = 'A' AND PRICE_BASE = 'V'
)"""


def wages_with_fx_sql(dataset: str, year: int) -> str:
    """Body (after WITH pieces) of the wage snapshot of one dataset, as a CTE named ``wfx_<dataset>``."""
    return f"""
wfx_{dataset} AS (
  SELECT c.ref_area AS REF_AREA, c.unit_measure AS UNIT_MEASURE, c.sex AS SEX, c.value AS OBS_VALUE,
         c.obs_status AS OBS_STATUS, p.value AS PREVIOUS_YEAR_OBS_VALUE,
         p.rate AS PREVIOUS_YEAR_EXCHANGE_RATE, rc.rate AS EXCHANGE_RATE
  FROM (SELECT * FROM wl WHERE dataset = '{dataset}' AND year = {year}) c
  LEFT JOIN rates rc ON rc.currency = c.currency AND rc.year = {year}
  LEFT JOIN (SELECT w.ref_area, w.value, r.rate FROM wl w
             LEFT JOIN rates r ON r.currency = w.currency AND r.year = {year - 1}
             WHERE w.dataset = '{dataset}' AND w.year = {year - 1}) p
    ON p.ref_area = c.ref_area AND trim(c.ref_area) <> ''
)"""
