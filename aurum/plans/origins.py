"""Which landed records each published figure comes from, and which figures a record touches.

The index has a row for every record behind an area's rows in a published table. It is stored twice, once in
the order of the figures and once in the order of the records, so that either question reads few row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.operators import fx, gold, records, wages
from aurum.operators.dims import bounded, in_scope_areas
from aurum.plans.published import INDICATOR_TABLES, WAGE_TABLES, yearly_prices
from aurum.plans.snapshots import DEFAULT_YEAR
from aurum.plans.sql_common import CURRENT_VALUES, RATES, WAGE_LINES
from aurum.session import work_folder
from aurum.sources.tables import Inputs

ORIGIN = ("table_name", "country_iso3_code", "role", "source_id", "item")
# Landed tables that an index row can point to.
INDICATOR_RECORDS, WAGE_LINE_RECORDS, PRICE_RECORDS = "indicator_values", "wage_rows", "gold_prices"


def _table_names(key: str, names: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(part) for pair in names.items() for part in pair])[F.col(key)]


def _origin(role: Column, source: str, source_id: str, item: Column) -> Column:
    return F.struct(role.alias("role"), F.lit(source).alias("source"), F.col(source_id).alias("source_id"), item.alias("item"))


def indicator_origins(indicator_values: DataFrame, year: int) -> DataFrame:
    """The two records behind each area's row of the indicator tables."""
    current = records.current_values(indicator_values, tuple(INDICATOR_TABLES), years=[year, year - 1])
    role = F.when(F.col("year") == year, "value").otherwise("previous_value")
    record = _origin(role, INDICATOR_RECORDS, "load_id", F.col("pos"))
    pairs = current.where("value IS NOT NULL").groupBy("indicator", "area").agg(F.collect_list(record).alias("origins"))  # two at most
    return pairs.where(F.size("origins") == 2).select(
        _table_names("indicator", INDICATOR_TABLES).alias("table_name"), F.col("area").alias("country_iso3_code"), F.inline("origins")
    )


def wage_origins(inputs: Inputs, year: int) -> DataFrame:
    """The wage lines of both years behind each area's rows of the wage tables, and the records of their rates.

    Lines of the two years are not paired: a previous line counts if its area has a row in the same table.
    """
    known = fx.area_currency_rates(inputs.indicator_values(), inputs.areas()).where("value IS NOT NULL")
    rates = records.latest_by(known, ["currency", "year"], records.ORDER, ["value"]).select(
        F.col("currency").alias("_currency"), F.col("year").alias("_year"), F.col("load_id").alias("rate_load"), F.col("pos").alias("rate_pos")
    )
    lines = wages.wage_lines(inputs.wage_rows(), wages.CORE_DATASETS, [year, year - 1])
    rated = lines.join(bounded(rates), (F.col("currency") == F.col("_currency")) & (F.col("year") == F.col("_year")), "left")
    scope = bounded(in_scope_areas(inputs.areas()).select(F.col("area_code").alias("_code")))
    excluded = bounded(inputs.areas().where("wage_excluded").select(F.col("area_code").alias("ref_area")))
    published = (
        rated.where((F.col("year") == year) & F.col("value").isNotNull() & F.col("rate_load").isNotNull())
        .join(scope, F.substring_index("ref_area", "_", 1) == F.col("_code"), "left_semi")
        .join(excluded, "ref_area", "left_anti")
    )
    before = rated.where(F.col("year") == year - 1).join(published.select("dataset", "ref_area").distinct(), ["dataset", "ref_area"], "left_semi")

    def origins(lines: DataFrame, prefix: str) -> DataFrame:
        both = F.array(
            _origin(F.lit(f"{prefix}value"), WAGE_LINE_RECORDS, "file_id", F.col("line_no")),
            _origin(F.lit(f"{prefix}rate"), INDICATOR_RECORDS, "rate_load", F.col("rate_pos")),
        )
        return lines.select(_table_names("dataset", WAGE_TABLES).alias("table_name"), F.col("ref_area").alias("country_iso3_code"), F.inline(both))

    return origins(published, "").unionByName(origins(before, "previous_")).where("source_id IS NOT NULL").distinct()


def origin_index(inputs: Inputs, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every record behind each area's rows of the five published tables, each once.

    Columns: table_name, country_iso3_code, role, source (the landed table), source_id, item. Fails, as publishing
    does, if a year has no price.
    """
    gold.require_prices(yearly_prices(inputs.spark, inputs), [year, year - 1])
    amounts = indicator_origins(inputs.indicator_values(), year).unionByName(wage_origins(inputs, year))
    first = inputs.gold_prices().where(F.col("year").isin(year, year - 1)).groupBy("year").agg(F.min("row_id").alias("row_id"))
    role = F.when(F.col("year") == year, "price").otherwise("previous_price")
    prices = first.select(_origin(role, PRICE_RECORDS, "row_id", F.lit(0)).alias("origin"))
    both = prices.agg(F.collect_list("origin")).scalar()  # every row is restated at the same two prices
    figures = amounts.where("role = 'value'").select("table_name", "country_iso3_code").distinct()
    return amounts.unionByName(figures.select("*", F.inline(both)))


class OriginIndex:
    """The stored index under one folder, searched by figure or by record."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.by_figure, self.by_record = spark, f"{folder}/by_figure", f"{folder}/by_record"

    def write(self, index: DataFrame) -> None:
        """Store a new index; the folder must not hold one yet."""

        def store(rows: DataFrame, path: str, part: str, *order: str) -> None:
            rows.repartitionByRange(part, *order).sortWithinPartitions(part, *order).write.partitionBy(part).parquet(path)

        store(index, self.by_figure, "table_name", "country_iso3_code", "role")
        store(self.spark.read.parquet(self.by_figure), self.by_record, "source", "source_id", "item")

    def records_of(self, table_name: str, country_iso3_code: str) -> DataFrame:
        """The records that an area's rows of a published table are computed from."""
        return self.spark.read.parquet(self.by_figure).where((F.col("table_name") == table_name) & (F.col("country_iso3_code") == country_iso3_code))

    def figures_of(self, changed: DataFrame) -> DataFrame:
        """Tables and areas whose rows depend on any of the ``changed`` records: source, source_id, item."""
        found = self.spark.read.parquet(self.by_record).join(changed, ["source", "source_id", "item"], "left_semi")
        return found.select("table_name", "country_iso3_code").distinct()


def figure_origins(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Store the index from records to published figures in a fresh shared folder and return it."""
    index = OriginIndex(spark, work_folder(spark, "figure-origins"))
    index.write(origin_index(Inputs(spark, base_dir), year))
    return spark.read.parquet(index.by_figure).select(*ORIGIN)


FIGURE_ORIGINS_SQL = "WITH " + CURRENT_VALUES + "," + RATES.replace("value AS rate FROM", "value AS rate, load_id, pos FROM") + "," + WAGE_LINES + """,
pair AS (
  SELECT CASE c.indicator WHEN 'EC.GDP.PPP.USD' THEN 'gdp_ppp' WHEN 'EC.GDP.PPPC.USD' THEN 'gdp_ppp_per_capita'
         ELSE 'current_account_balance' END AS t, c.area AS code, c.load_id, c.pos, p.load_id AS p_load, p.pos AS p_pos
  FROM cur c JOIN cur p ON p.indicator = c.indicator AND p.area = c.area AND p.year = 2023
  WHERE c.year = 2024 AND c.indicator IN ('EC.GDP.PPP.USD', 'EC.GDP.PPPC.USD', 'EC.CAB.BAL.USD')
    AND c.value IS NOT NULL AND p.value IS NOT NULL
),
line AS (
  SELECT CASE w.dataset WHEN 'EARN_MIN_CUR' THEN 'minimum_wage' ELSE 'average_wage' END AS t, w.ref_area AS code,
         w.year, w.file_id, w.line_no, w.value, r.rate, r.load_id, r.pos
  FROM wl w LEFT JOIN rates r ON r.currency = w.currency AND r.year = w.year
  WHERE w.dataset IN ('EARN_MIN_CUR', 'EARN_AVG_AN')
),
now AS (
  SELECT * FROM line WHERE year = 2024 AND value IS NOT NULL AND rate IS NOT NULL
    AND split_part(code, '_', 1) IN (SELECT area_code FROM areas WHERE in_scope)
    AND code NOT IN (SELECT area_code FROM areas WHERE wage_excluded)
),
past AS (SELECT * FROM line l WHERE year = 2023 AND EXISTS (SELECT 1 FROM now n WHERE n.t = l.t AND n.code = l.code))
SELECT t AS table_name, code AS country_iso3_code, 'value' AS role, load_id AS source_id, pos AS item FROM pair
UNION SELECT t, code, 'previous_value', p_load, p_pos FROM pair
UNION SELECT t, code, 'value', file_id, line_no FROM now
UNION SELECT t, code, 'rate', load_id, pos FROM now
UNION SELECT t, code, 'previous_value', file_id, line_no FROM past
UNION SELECT t, code, 'previous_rate', load_id, pos FROM past WHERE load_id IS NOT NULL
UNION SELECT t, code, CASE year WHEN 2024 THEN 'price' ELSE 'previous_price' END, row_id, 0
FROM (SELECT t, code FROM pair UNION SELECT t, code FROM now),
     (SELECT year, min(row_id) AS row_id FROM gold_prices WHERE year IN (2023, 2024) GROUP BY year)
"""
