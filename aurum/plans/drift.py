"""Comparison of each load of an indicator with all earlier ones, from small summaries kept per load.

A summary holds the number of values, a KLL sketch of them and an HLL sketch of the areas. Sketches can be merged, so a
new load is judged by the merged summaries of the loads before it, and only its own records are read. A feed
that changed its unit shows in ``outside_share``, one that lost areas in ``areas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aurum.functions import area_key
from aurum.session import work_folder
from aurum.sources import paths
from aurum.sources.tables import Inputs

VALUES_K = 800  # size of the value sketches: ranks are off by less than half a percent
AREAS_LG_K = 13  # size of the area sketches: counts are off by about one percent
LOAD = ["load_id", "indicator"]


def loaded_values(records: DataFrame) -> DataFrame:
    """Landed records, each once: load_id, pos, indicator, loaded_at, area, value.

    The records of a load come together, so that its summary is made in one place.
    """
    area = area_key("countryiso3code").alias("area")
    rows = records.select("load_id", "pos", F.col("indicator.id").alias("indicator"), "loaded_at", area, "value")
    return rows.repartition(*LOAD).distinct()


def load_summaries(values: DataFrame) -> DataFrame:
    """One summary of limited size per load and indicator."""
    return values.groupBy(*LOAD).agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count("value").alias("value_count"),
        F.kll_sketch_agg_double("value", VALUES_K).alias("value_sketch"),
        F.hll_sketch_agg("area", AREAS_LG_K).alias("area_sketch"),
    )


def store_summaries(values: DataFrame, folder: str) -> DataFrame:
    """Add the summaries of loads that have none yet to those in a folder, and return all of them."""
    spark = values.sparkSession
    if paths.exists(spark, folder):
        known = spark.read.parquet(folder).select("load_id").distinct()
        values = values.join(known, "load_id", "left_anti")
    load_summaries(values).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def drift(summaries: DataFrame, values: DataFrame, folder: str) -> DataFrame:
    """How the loads that ``values`` holds differ from the loads of their indicators before them.

    Quantiles are values that occurred. They and ``outside_share``, the exact share of the load's values outside the
    middle 90 percent of the earlier ones, are NULL where there are no values. Merging sketches is not repeatable to
    the last value, so the quantiles are written to ``folder`` once, and the share is taken from those.
    """
    # One row per load: an indicator has as many as there were fetches of it.
    earlier = Window.partitionBy("indicator").orderBy("loaded_at", "load_id").rowsBetween(Window.unboundedPreceding, -1)
    before = summaries.withColumns(
        {
            "earlier_count": F.coalesce(F.sum("value_count").over(earlier), F.lit(0)),
            "earlier_values": F.kll_merge_agg_double("value_sketch", VALUES_K).over(earlier),
            "earlier_areas": F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("area_sketch").over(earlier)), F.lit(0)),
        }
    )

    def quantile(sketch: str, count: str, rank: float):
        return F.when(F.col(count) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))

    before.join(values.select(*LOAD).distinct(), LOAD, "left_semi").select(
        *LOAD, "value_count", "earlier_count",
        quantile("value_sketch", "value_count", 0.5).alias("median"),
        quantile("earlier_values", "earlier_count", 0.05).alias("earlier_p05"),
        quantile("earlier_values", "earlier_count", 0.5).alias("earlier_median"),
        quantile("earlier_values", "earlier_count", 0.95).alias("earlier_p95"),
        F.hll_sketch_estimate("area_sketch").alias("areas"), "earlier_areas",
    ).write.parquet(folder)
    judged = summaries.sparkSession.read.parquet(folder)
    outside = (F.col("value") < F.col("earlier_p05")) | (F.col("value") > F.col("earlier_p95"))
    bounds = judged.select(*LOAD, "earlier_p05", "earlier_p95")
    shares = values.join(bounds, LOAD).groupBy(*LOAD).agg(F.avg(outside.cast("int")).alias("outside_share"))
    return judged.join(shares, LOAD).select(
        *LOAD, "value_count", "earlier_count", "median", "earlier_p05", "earlier_median", "earlier_p95", "outside_share", "areas", "earlier_areas"
    )


def load_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed load of an indicator beside all earlier loads of it."""
    folder = work_folder(spark, "load-drift")
    # Stored once, as the summaries, the list of loads and the shares all read them.
    loaded_values(Inputs(spark, base_dir).indicator_values()).write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    return drift(store_summaries(values, f"{folder}/summaries"), values, f"{folder}/judged")
