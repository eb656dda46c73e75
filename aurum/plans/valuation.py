"""Landed dollar amounts in gold at the price that was known when they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aurum.functions import kg_price_from_ounce
from aurum.sources.spot import parse_quotes
from aurum.sources.tables import Inputs

# Endings of the codes of indicators that are amounts in US dollars.
DOLLAR_CODES = (".USD", ".CD")


def known_prices(gold_prices: DataFrame, spot_quotes: DataFrame) -> DataFrame:
    """Every gold price with the time from which it was known: known_at, from_quote, number, usd_per_kg."""
    stored = gold_prices.select(
        F.col("inserted_at").alias("known_at"), F.lit(False).alias("from_quote"), F.col("row_id").alias("number"),
        F.coalesce("usd_per_kg", kg_price_from_ounce("usd_per_troy_ounce")).alias("usd_per_kg"),
    )
    quoted = parse_quotes(spot_quotes).where("status = 'ok'").select(
        F.col("requested_at").alias("known_at"), F.lit(True).alias("from_quote"), F.col("quote_id").alias("number"), "usd_per_kg"
    )
    return stored.unionByName(quoted).where(F.col("usd_per_kg").isNotNull() & F.col("known_at").isNotNull())


def last_known(events: DataFrame, prices: DataFrame, at: str) -> DataFrame:
    """Each event with the price known last, but not after its time ``at``: adds usd_per_kg and priced_at.

    The times of events and prices are put in order within each day, and a time without an earlier price on its
    day takes the one that the days before ended with. Only distinct times are ordered, so many events of one
    instant, such as a large load, fill no single task. At equal times a quote comes after a stored price, then the greater number.
    """
    # One row per time: only the last price known at an instant can be in force after it.
    price = F.max(F.struct("from_quote", "number", "usd_per_kg")).getField("usd_per_kg").alias("usd_per_kg")
    by_time = prices.groupBy(F.col("known_at").alias("priced_at")).agg(price)
    times = events.select(F.col(at).alias("priced_at")).distinct().withColumn("asked", F.lit(True))
    line = times.unionByName(by_time.withColumn("asked", F.lit(False)), allowMissingColumns=True)

    day = F.to_date("priced_at").alias("day")
    known = F.when(~F.col("asked"), F.struct("priced_at", "usd_per_kg"))
    within = Window.partitionBy("day").orderBy("priced_at", "asked")
    line = line.select("*", day).withColumn("last", F.last(known, ignorenulls=True).over(within))
    # One row per calendar day, so this window is small whatever the number of events.
    ends = line.groupBy("day").agg(F.max(known).alias("end"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("day"), F.last("end", ignorenulls=True).over(before).alias("carried"))
    found = line.where("asked").join(carried, "day").select(F.col("priced_at").alias("_at"), F.coalesce("last", "carried").alias("_price"))
    joined = events.join(found, F.col(at) == F.col("_at"), "left")
    return joined.withColumns({"usd_per_kg": F.col("_price.usd_per_kg"), "priced_at": F.col("_price.priced_at")}).drop("_at", "_price")


def gold_value_at_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record of a dollar indicator in kilograms of gold, at the last price known when it landed."""
    inp = Inputs(spark, base_dir)
    code = F.col("indicator.id")
    dollars = code.endswith(DOLLAR_CODES[0]) | code.endswith(DOLLAR_CODES[1])
    records = inp.indicator_values().where(dollars).select("load_id", "pos", "value", "loaded_at").distinct()
    priced = last_known(records, known_prices(inp.gold_prices(), inp.spot_quotes()), "loaded_at")
    gold_kg = F.when(F.col("usd_per_kg") != 0, F.col("value") / F.col("usd_per_kg")).alias("gold_kg")
    return priced.select("load_id", "pos", "value", "usd_per_kg", "priced_at", gold_kg)


GOLD_VALUE_AT_LANDING_SQL = """
WITH quotes AS (
  SELECT requested_at, quote_id, TRY_CAST(json_extract(body, '$.prev_close_price') AS DOUBLE) AS ounce
  FROM spot_quotes
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.prev_close_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), prices AS (
  SELECT inserted_at AS known_at, 0 AS from_quote, row_id AS number,
         coalesce(usd_per_kg, usd_per_troy_ounce * 1000 / 31.1034768) AS usd_per_kg
  FROM gold_prices
  UNION ALL
  SELECT requested_at, 1, quote_id, ounce * 1000 / 31.1034768 FROM quotes WHERE ounce > 0
), records AS (
  SELECT DISTINCT load_id, pos, value, loaded_at FROM indicator_values
  WHERE suffix(indicator.id, '.USD') OR suffix(indicator.id, '.CD')
), priced AS (
  SELECT l.loaded_at, max_by(struct_pack(usd_per_kg := p.usd_per_kg, known_at := p.known_at), (p.known_at, p.from_quote, p.number)) AS price
  FROM (SELECT DISTINCT loaded_at FROM records) l JOIN prices p ON p.known_at <= l.loaded_at AND p.usd_per_kg IS NOT NULL
  GROUP BY l.loaded_at
)
SELECT load_id, pos, value, price.usd_per_kg AS usd_per_kg, price.known_at AS priced_at,
       CASE WHEN price.usd_per_kg <> 0 THEN value / price.usd_per_kg END AS gold_kg
FROM records LEFT JOIN priced USING (loaded_at)
"""
