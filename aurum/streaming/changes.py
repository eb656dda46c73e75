"""Year-over-year changes kept current while indicator records arrive.

The state of a series, one area's values of one indicator, holds the current record of each year. A record that
is newer than the one held corrects its own year and the next, and each correction is passed on at once;
any other record changes nothing. The result thus depends neither on the order nor on the batching of arrivals.

A state processor takes its rows one by one, which costs far more than the work on a record. The records of a series
that arrive together are therefore packed into few rows first.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import Row

from aurum.operators.records import keyed_records
from aurum.plans.sql_common import CURRENT_VALUES
from aurum.session import work_folder
from aurum.sources.tables import table_path
from aurum.streaming.jobs import file_stream

ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
CORRECTION = "indicator string, area string, year int, value double, previous_value double, updated long, correction long"
SERIES = "corrections long, years array<struct<year: int, loaded: long, load_id: long, pos: int, value: double>>"
KEYS, RECORD = ["indicator", "area"], ["year", "loaded", "load_id", "pos", "value"]
PACKED = "indicator string, area string, year array<int>, loaded array<long>, load_id array<long>, pos array<int>, value array<double>"
PACKED_ROWS = 500_000  # records that a task holds at once
Correction = Row("indicator", "area", "year", "value", "previous_value", "updated", "correction")
CORRECTIONS = "indicator string, area string, year int, value double, previous_value double, percentage_change double, updated_at timestamp, correction long"


class Series(StatefulProcessor):
    """The current record of each year of one series, and the number of corrections passed on so far.

    All years are one value, read and written once per batch; there are as many as the calendar has.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.series = handle.getValueState("series", SERIES)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        number, years = self.series.get() if self.series.exists() else (0, [])
        held = {year: tuple(record) for year, *record in years}
        corrected = set()
        for year, *record in (each for row in rows for each in zip(*(row[name] for name in RECORD))):
            if year not in held or tuple(record[:3]) > held[year][:3]:
                held[year] = tuple(record)
                corrected |= {year, year + 1}
        for year in sorted(corrected & held.keys()):
            now, before = held[year], held.get(year - 1)
            number += 1
            previous, since = (before[3], max(now[0], before[0])) if before else (None, now[0])
            yield Correction(*key, year, now[3], previous, since, number)
        if corrected:
            self.series.update((number, [(year, *record) for year, record in held.items()]))

    def close(self) -> None:
        pass


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each series as one row of lists, for every ``PACKED_ROWS`` records or so."""

    def pack(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        series = pa.Table.from_batches(held).group_by(KEYS, use_threads=False).aggregate([(name, "list") for name in RECORD])
        return series.select([*KEYS, *(f"{name}_list" for name in RECORD)]).rename_columns([*KEYS, *RECORD]).to_batches(1000)

    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PACKED_ROWS:
            yield from pack(held)
            held = []
    if held:
        yield from pack(held)


def change_corrections(records: DataFrame) -> DataFrame:
    """A stream of indicator records as a stream of corrected changes; the greatest ``correction`` of a series is the latest."""
    rows = keyed_records(records).select("indicator", "area", "year", F.unix_micros("loaded_at").alias("loaded"), "load_id", "pos", "value")
    series = rows.repartition(*KEYS).mapInArrow(packed, PACKED)
    found = series.groupBy(*KEYS).transformWithState(Series(), CORRECTION, "append", "none")
    change = F.when(F.col("previous_value") != 0, (F.col("value") - F.col("previous_value")) / F.col("previous_value") * 100)
    return found.select(
        "indicator", "area", "year", "value", "previous_value", change.alias("percentage_change"),
        F.timestamp_micros("updated").alias("updated_at"), "correction",
    )


@contextmanager
def rocks_db(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in the store that a StatefulProcessor needs."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def land_corrections(records: DataFrame, folder: str) -> DataFrame:
    """Add the corrections that newly arrived records cause to those under ``folder``, and return the current changes.

    The folder keeps the state, so calling this again goes on from it.
    """
    spark = records.sparkSession
    with rocks_db(spark):
        writer = change_corrections(records).writeStream.format("parquet").option("path", f"{folder}/corrections")
        writer.option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start().awaitTermination()
    stored = spark.read.schema(CORRECTIONS).parquet(f"{folder}/corrections")
    fields = ["value", "previous_value", "percentage_change", "updated_at"]
    latest = F.max_by(F.struct(*fields), "correction").alias("latest")
    return stored.groupBy("indicator", "area", "year").agg(latest).select("indicator", "area", "year", *(f"latest.{f}" for f in fields))


def yoy_change_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year-over-year change of every current indicator value, from the landed records read as a stream."""
    return land_corrections(file_stream(spark, table_path(base_dir, "indicator_values")), work_folder(spark, "yoy-changes"))


YOY_CHANGE_STREAM_SQL = "WITH " + CURRENT_VALUES + """
SELECT c.indicator, c.area, c.year, c.value, p.value AS previous_value,
       (c.value - p.value) / nullif(p.value, 0) * 100 AS percentage_change, greatest(c.loaded_at, p.loaded_at) AS updated_at
FROM cur c LEFT JOIN cur p ON p.indicator = c.indicator AND p.area = c.area AND p.year = c.year - 1
"""
