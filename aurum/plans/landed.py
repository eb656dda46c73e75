"""Typed amounts read from the stored replies of the wage and price feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions import parse_decimal
from aurum.sources.spot import parse_quotes
from aurum.sources.wage_csv import reply_lines


def landed_wages(replies: DataFrame) -> DataFrame:
    """One row per data line of the wage feed's CSV replies (``reply_id``, ``http_status``, ``body``).

    Columns: feed, reply_id, item (the line's place in its reply), code, year, area, unit, value. Replies of another
    status than 200 hold no lines.
    """
    lines = reply_lines(replies.where("http_status = 200"))
    return lines.select(
        F.lit("wage").alias("feed"), "reply_id", "item", F.col("MEASURE").alias("code"),
        F.col("TIME_PERIOD").try_cast("int").alias("year"), F.col("REF_AREA").alias("area"),
        F.col("UNIT_MEASURE").alias("unit"), parse_decimal("OBS_VALUE").alias("value"),
    )


def landed_prices(replies: DataFrame) -> DataFrame:
    """One row per reply of the price feed (``reply_id``, ``requested_at``, ``http_status``, ``body``), in the same columns.

    ``value`` is the price in US dollars per troy ounce, NULL for replies without a usable one.
    """
    none = F.lit(None).cast("string")
    return parse_quotes(replies.withColumnRenamed("reply_id", "quote_id")).select(
        F.lit("price").alias("feed"), F.col("quote_id").alias("reply_id"), F.lit(1).alias("item"), none.alias("code"),
        "year", none.alias("area"), none.alias("unit"), F.col("usd_per_troy_ounce").alias("value"),
    )
