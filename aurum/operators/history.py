"""Per-area history: de-duplication, the yearly merge, quality counts and gaps.

History is keyed by (country_iso3_code, year). Every pick among repeated keys is one
``max`` over a struct, which Spark aggregates partially before the shuffle, so even a key
repeated across a third of the rows is reduced map-side rather than in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.operators.dims import bounded
from aurum.operators.gold import HISTORY_METRICS

KEY = ["country_iso3_code", "year"]
HISTORY_COLUMNS = ["country_iso3_code", "country_name", "year", *HISTORY_METRICS]


def dedup(rows: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per key: the greatest five-metric tuple wins, NULL lowest.

    Struct ordering in Spark puts NULL first, which is exactly "NULL counts lowest".
    The display slug breaks any remaining tie so the result is deterministic.
    """
    pick = F.max(F.struct(*HISTORY_METRICS, "country_name")).alias("_w")
    aggs = [pick] + ([F.count(F.lit(1)).alias("copies")] if with_copies else [])
    out = rows.groupBy(*KEY).agg(*aggs)
    cols = ["country_iso3_code", F.col("_w.country_name").alias("country_name"), "year"]
    cols += [F.col(f"_w.{m}").alias(m) for m in HISTORY_METRICS]
    return out.select(*cols, *(["copies"] if with_copies else []))


def new_year_rows(panel: DataFrame, in_scope: DataFrame) -> DataFrame:
    """Panel rows of published areas, shaped as history rows with the area's slug."""
    dim = bounded(in_scope.select(F.col("area_code").alias("country_iso3_code"), F.col("slug").alias("country_name")))
    return panel.join(dim, "country_iso3_code", "inner").select(*HISTORY_COLUMNS)


def union_new_year(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bag union by column name, with origin 'history' or 'panel'."""
    return history.select(*HISTORY_COLUMNS).withColumn("origin", F.lit("history")).unionByName(
        new_rows.select(*HISTORY_COLUMNS).withColumn("origin", F.lit("panel"))
    )


def merge(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One row per key from history and new rows; a new row beats an old one.

    Among rows of the same origin the greatest five-metric tuple wins (NULL lowest), so
    merging the result again with the same new rows changes nothing.
    """
    both = history.select(*HISTORY_COLUMNS, F.lit(0).alias("_origin")).unionByName(
        new_rows.select(*HISTORY_COLUMNS, F.lit(1).alias("_origin"))
    )
    pick = F.max(F.struct("_origin", *HISTORY_METRICS, "country_name")).alias("_w")
    out = both.groupBy(*KEY).agg(pick)
    return out.select(
        "country_iso3_code",
        F.col("_w.country_name").alias("country_name"),
        "year",
        *[F.col(f"_w.{m}").alias(m) for m in HISTORY_METRICS],
    )


def all_metrics_present():
    """The warn-only rule ``all_data_exist``: every one of the five metrics is non-NULL."""
    cond = F.lit(True)
    for m in HISTORY_METRICS:
        cond = cond & F.col(m).isNotNull()
    return cond


def quality_report(history: DataFrame) -> DataFrame:
    """Per area: rows passing and failing ``all_data_exist``; no row is removed."""
    ok = all_metrics_present()
    return history.groupBy("country_iso3_code").agg(
        F.lit("all_data_exist").alias("rule"),
        F.count_if(ok).alias("passed"),
        F.count_if(~ok).alias("failed"),
    )


def gap_years(history: DataFrame) -> DataFrame:
    """Years missing strictly inside each entity's span: country_iso3_code, year."""
    years = history.select(*KEY).distinct()
    span = years.groupBy("country_iso3_code").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    inside = span.where(F.col("hi") - F.col("lo") > 1).select(
        "country_iso3_code", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("year")
    )
    return inside.join(years, KEY, "left_anti")


def area_slice(history: DataFrame, code) -> DataFrame:
    """Rows of one area and its regional entities (``<code>_...``), as a bag."""
    c = F.col("country_iso3_code")
    code = F.lit(code) if isinstance(code, str) else code
    return history.where((c == code) | c.startswith(F.concat(code, F.lit("_"))))
