"""Landed indicator records and the value each key currently holds.

A key is (indicator, area, year). Loads revise earlier loads, so the current value of a key
is the record of the latest ``loaded_at``, then the greatest ``load_id``, then the greatest
position in its load. The pick is one ``max`` over a struct per key: Spark aggregates it
partially on the map side, so a hot area (one key holding a large share of the rows) is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from aurum.functions import area_key, is_year_text

# Indicator codes of the feeds the yearly job publishes.
FX_INDICATOR = "FX.LCU.USD.AVG"
GDP_PPP = "EC.GDP.PPP.USD"
GDP_PPP_PER_CAPITA = "EC.GDP.PPPC.USD"
CURRENT_ACCOUNT = "EC.CAB.BAL.USD"
CORE_INDICATORS = (GDP_PPP, GDP_PPP_PER_CAPITA, CURRENT_ACCOUNT)

# Panel column name of each core indicator.
PANEL_COLUMNS = {
    GDP_PPP: "gdp_ppp_dollars",
    GDP_PPP_PER_CAPITA: "gdp_ppp_per_capita_dollars",
    CURRENT_ACCOUNT: "current_account_balance_dollars",
}

# Records of freshly parsed pages (from_page) come after all landed ones; landed tables lack the column.
ORDER = ("from_page", "loaded_at", "load_id", "pos")


def keyed_records(
    records: DataFrame,
    indicators: list[str] | tuple[str, ...] | None = None,
    years: list[int] | None = None,
) -> DataFrame:
    """Records with a usable key: four-digit date and non-blank area.

    ``indicators`` and ``years`` become filters on the raw columns, which the Parquet reader
    uses to skip row groups. Columns: indicator, indicator_name, area, year, value,
    country_name, from_page, loaded_at, load_id, pos.
    """
    df = records if "from_page" in records.columns else records.withColumn("from_page", F.lit(False))
    if indicators is not None:
        df = df.where(F.col("indicator.id").isin(list(indicators)))
    if years is not None:
        df = df.where(F.col("date").isin([str(y) for y in years]))
    df = df.where(is_year_text("date"))
    return df.select(
        F.col("indicator.id").alias("indicator"),
        F.col("indicator.value").alias("indicator_name"),
        area_key("countryiso3code").alias("area"),
        F.col("date").cast("int").alias("year"),
        "value",
        F.col("country.value").alias("country_name"),
        "from_page",
        "loaded_at",
        "load_id",
        "pos",
    ).where(F.col("area").isNotNull())


def latest_by(df: DataFrame, keys: list[str], order: tuple[str, ...], carry: list[str]) -> DataFrame:
    """For each key, the ``carry`` columns of the row with the greatest ``order`` tuple.

    NULL carried values are kept: the winner is chosen by the order columns alone.
    """
    w = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])).alias("_w")
    return df.groupBy(*keys).agg(w).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in order + tuple(carry) if c not in keys]
    )


def current_values(
    records: DataFrame,
    indicators: list[str] | tuple[str, ...] | None = None,
    carry: tuple[str, ...] = ("value",),
    as_of: Column | None = None,
    years: list[int] | None = None,
) -> DataFrame:
    """One row per (indicator, area, year): the current value and the carried columns.

    ``as_of`` limits the records to those loaded at or before that instant (a vintage view).
    Columns: indicator, area, year, from_page, loaded_at, load_id, pos and the carried columns.
    """
    df = keyed_records(records, indicators, years)
    if as_of is not None:
        df = df.where(F.col("loaded_at") <= as_of)
    return latest_by(df, ["indicator", "area", "year"], ORDER, list(carry))


def current_with_rates(records: DataFrame) -> DataFrame:
    """All current values with their country names, and for exchange rates the last record that has a value.

    That record is `known_rate`, NULL for other indicators. The keys are led by their hash, as Spark sorts the
    records by them and numbers are compared faster than texts that begin alike.
    """
    keys, held = ["indicator", "area", "year"], [*ORDER, "value", "country_name"]
    is_rate = (F.col("indicator") == FX_INDICATOR) & F.col("value").isNotNull()
    latest = keyed_records(records).groupBy(F.xxhash64(*keys), *keys).agg(
        F.max(F.struct(*held)).alias("_w"), F.max(F.when(is_rate, F.struct(*held))).alias("known_rate")
    )
    return latest.select(*keys, "_w.*", "known_rate")


def as_landed(values: DataFrame) -> DataFrame:
    """What `current_with_rates` gives in the layout of landed records, for jobs that need current values and known rates.

    An exchange rate that was withdrawn later stands there with its last value. Indicators have no names.
    """
    rate = F.col("indicator").eqNullSafe(FX_INDICATOR)
    held = {c: F.when(rate, F.col(f"known_rate.{c}")).otherwise(F.col(c)) for c in (*ORDER, "value", "country_name")}
    return values.where(~rate | F.col("known_rate").isNotNull()).withColumns(held).select(
        F.struct(F.col("indicator").alias("id"), F.lit(None).cast("string").alias("value")).alias("indicator"),
        F.struct(F.col("country_name").alias("value")).alias("country"),
        F.col("area").alias("countryiso3code"),
        F.lpad(F.col("year").cast("string"), 4, "0").alias("date"),
        "value",
        *ORDER,
    )


def year_pair(
    records: DataFrame,
    year: int,
    indicators: list[str] | tuple[str, ...] | None = None,
    carry: tuple[str, ...] = ("value",),
) -> DataFrame:
    """Current value of ``year`` and of ``year - 1`` per (indicator, area), in one pass.

    One aggregation keyed by (indicator, area) picks both years' winners with conditional
    maxima, so the records are scanned and shuffled once (no self-join). One row per key
    with a current value for ``year``; previous_value is NULL when ``year - 1`` has none.
    Columns: indicator, area, year, the carried columns, previous_value.
    """
    df = keyed_records(records, indicators, [year, year - 1])
    order = [F.col(c) for c in ORDER]
    cur = F.max(F.when(F.col("year") == year, F.struct(*order, *[F.col(c) for c in carry]))).alias("_c")
    prev = F.max(F.when(F.col("year") == year - 1, F.struct(*order, F.col("value")))).alias("_p")
    g = df.groupBy("indicator", "area").agg(cur, prev).where(F.col("_c").isNotNull())
    return g.select(
        "indicator",
        "area",
        F.lit(year).alias("year"),
        *[F.col(f"_c.{c}").alias(c) for c in carry],
        F.col("_p.value").alias("previous_value"),
    )


def year_before(keys: list[str]) -> WindowSpec:
    """Window over the row of the same keys one calendar year earlier; empty over a gap."""
    return Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)


def with_previous_year(values: DataFrame) -> DataFrame:
    """Every current value beside the same key's value one calendar year earlier.

    Adds previous_value and has_previous (a year - 1 row exists, even with a NULL value).
    The window spans one key's years and matches the year itself, so gap years stay NULL.
    """
    before = year_before(["indicator", "area"])
    return values.select(
        "*", F.first("value").over(before).alias("previous_value"), (F.count(F.lit(1)).over(before) > 0).alias("has_previous")
    )
