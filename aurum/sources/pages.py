"""Raw pages of the indicator feed: status of each page and its typed records.

A good body is a JSON array ``[metadata, records]`` whose records element is an array of
objects. Every other body (error envelope, ``{"error": ...}``, ``[metadata, null]``, HTML,
empty text) yields no records and never raises. The record schema is declared, never
inferred, and JSON decoding makes escaped and unescaped Unicode equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared schema of one record of the indicator feed, and of a page's records array.
RECORD_TYPE = (
    "struct<indicator: struct<id: string, value: string>, "
    "country: struct<id: string, value: string>, countryiso3code: string, date: string, "
    "value: double, unit: string, obs_status: string, decimal: int>"
)
RECORD_SCHEMA = f"array<{RECORD_TYPE}>"
# Declared schema of the metadata element.
META_SCHEMA = "struct<page: int, pages: int, per_page: int, total: int, lastupdated: string>"


def latest_fetches(pages: DataFrame, keys=("indicator_code", "request_year", "page")) -> DataFrame:
    """Only the counted fetch of each page: latest fetched_at, then greatest page_id.

    The pick aggregates small key columns only; the page bodies stay where they are and
    are kept by a semi join on the winning page ids.
    """
    winners = pages.groupBy(*keys).agg(F.max(F.struct("fetched_at", "page_id")).alias("_w")).select(
        F.col("_w.page_id").alias("page_id")
    )
    return pages.join(winners, "page_id", "left_semi")


def classify(pages: DataFrame) -> DataFrame:
    """Adds status ('ok', 'error', 'no_records', 'unreadable'), records (count) and the parsed
    metadata ``meta`` and ``recs`` (NULL unless ok, and where an element is not an object).

    The status checks use Spark's JSON path functions and the records go through ``from_json`` with
    the declared schema. Parsing each body once into a VARIANT and reading everything from it
    was measured about twice as slow on the landed pages, so the text is read directly.
    """
    body = F.col("body")
    arr_len = F.json_array_length(body)
    second = F.get_json_object(body, "$[1]")
    second_len = F.json_array_length(second)
    first_keys = F.json_object_keys(F.get_json_object(body, "$[0]"))
    obj_keys = F.json_object_keys(body)

    def has_error(keys):
        return F.coalesce(F.array_contains(keys, "message") | F.array_contains(keys, "error"), F.lit(False))

    is_ok = arr_len.isNotNull() & second_len.isNotNull()
    is_error = ~is_ok & ((arr_len.isNotNull() & has_error(first_keys)) | (obj_keys.isNotNull() & has_error(obj_keys)))
    # get_json_object renders a JSON null element as the text 'null'.
    is_empty = arr_len.isNotNull() & (arr_len >= 2) & (second.isNull() | (second == "null"))
    status = (
        F.when(is_ok, "ok").when(is_error, "error").when(is_empty, "no_records").otherwise("unreadable")
    )
    return pages.withColumn("_recs", F.from_json(second, RECORD_SCHEMA)).withColumns(
        {
            "status": status,
            "records": F.when(is_ok, second_len).otherwise(F.lit(0)),
            "meta": F.when(is_ok, F.from_json(F.get_json_object(body, "$[0]"), META_SCHEMA)),
            # An array that holds anything but objects parses to NULL, or to an array with NULLs.
            "recs": F.when(is_ok & ~F.exists("_recs", lambda rec: rec.isNull()), F.col("_recs")),
        }
    ).drop("_recs")


def good_records(body: str) -> Column:
    """The typed records of a body that ``classify`` calls ok, as an array of one array; empty when it gives none.

    The steps pass their result on as an array's element, so that each is worked out once however often the next uses it.
    """
    second = F.array(F.when(F.json_array_length(body).isNotNull(), F.get_json_object(body, "$[1]")))
    parsed = F.transform(second, lambda text: F.when(F.json_array_length(text).isNotNull(), F.from_json(text, RECORD_SCHEMA)))
    return F.filter(parsed, lambda recs: ~F.exists(recs, lambda rec: rec.isNull()))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of each good page, with its 0-based position in the page.

    Columns: page_id, indicator_code, indicator_name, request_year, page, fetched_at, pos,
    countryiso3code, country_id, country_name, date, value.
    """
    fetch = ["page_id", "indicator_code", "request_year", "page", "fetched_at"]
    rec = pages.select(*fetch, F.explode(good_records("body")).alias("recs")).select(*fetch, F.posexplode("recs").alias("pos", "r"))
    return rec.select(
        "page_id",
        "indicator_code",
        F.col("r.indicator.value").alias("indicator_name"),
        "request_year",
        "page",
        "fetched_at",
        "pos",
        F.col("r.countryiso3code").alias("countryiso3code"),
        F.col("r.country.id").alias("country_id"),
        F.col("r.country.value").alias("country_name"),
        F.col("r.date").alias("date"),
        F.col("r.value").alias("value"),
    )
