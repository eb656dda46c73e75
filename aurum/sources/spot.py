"""Spot gold quotes: raw replies of the price feed parsed into ounce and kilogram prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions import kg_price_from_ounce, utc_year


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """One row per reply with its status and prices.

    status: 'ok' (HTTP 200, a JSON object with a numeric prev_close_price > 0, whatever other
    fields it has), 'no_price' (HTTP 200 and a JSON object, without a usable price) or 'bad'
    (anything else: error objects without a price, HTML, empty bodies, other statuses). The price is the previous close in USD
    per troy ounce. Columns: quote_id, year, requested_at, status, usd_per_troy_ounce, usd_per_kg.
    """
    keys = F.json_object_keys("body")
    is_object = keys.isNotNull()
    is_error = F.coalesce(F.array_contains(keys, "error") | F.array_contains(keys, "message"), F.lit(False))
    # A quoted number is not a number: the declared double field then parses to NULL.
    price = F.from_json("body", "prev_close_price double").getField("prev_close_price")
    usable = price.isNotNull() & ~F.isnan(price) & (price > 0) & (price < F.lit(float("inf")))
    reply_ok = (F.col("http_status") == 200) & is_object
    status = F.when(reply_ok & usable, "ok").when(reply_ok & ~is_error, "no_price").otherwise("bad")
    oz = F.when(status == "ok", price)
    return quotes.select(
        "quote_id",
        utc_year("requested_at").alias("year"),
        "requested_at",
        status.alias("status"),
        oz.alias("usd_per_troy_ounce"),
        kg_price_from_ounce(oz).alias("usd_per_kg"),
    )
