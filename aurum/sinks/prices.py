"""Keeping a gold price table current in place: append only the years it lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions import kg_price_from_ounce

PRICE_SCHEMA = "row_id bigint, year int, usd_per_troy_ounce double, usd_per_kg double, inserted_at timestamp"


def append_new_years(spark: SparkSession, table_path: str, candidates: DataFrame) -> DataFrame:
    """Append one row per candidate year absent from the price table at ``table_path``.

    ``candidates`` has year and usd_per_troy_ounce (one row per year, see
    ``feeds.quote_candidates``). New rows continue the row ids and carry the kilogram price.
    Years already in the table are never touched, so running twice appends nothing the
    second time. The new rows are at most one per calendar year; they are gathered before
    the append so the table is never read and written by the same job. Returns the rows
    appended.
    """
    table = spark.read.parquet(table_path)
    new = candidates.join(table.select("year").distinct(), "year", "left_anti").select(
        "year", "usd_per_troy_ounce"
    )
    rows = sorted((r["year"], r["usd_per_troy_ounce"]) for r in new.collect())
    next_id = (table.agg(F.max("row_id")).first()[0] or 0) + 1
    now = dt.datetime.now(dt.timezone.utc)
    appended = spark.createDataFrame(
        [(next_id + i, y, oz, None, now) for i, (y, oz) in enumerate(rows)], PRICE_SCHEMA
    ).withColumn("usd_per_kg", kg_price_from_ounce("usd_per_troy_ounce"))
    if rows:
        appended.select(*table.columns).write.mode("append").parquet(table_path)
    return appended
