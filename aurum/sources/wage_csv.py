"""Wage CSV files of the earnings feed, read by header name.

Columns are bound by their header names, never by position, so files whose columns come in
another order are read correctly; a file lacking a required column fails the read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.operators.wages import REQUIRED_COLUMNS


class MissingColumnError(ValueError):
    """A wage file lacks a column the jobs need."""


def read_wage_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All fields as text, one row per data line, plus the source file name.

    Each file is read with its own header: the union is by column name, and a file without
    one of the required columns raises ``MissingColumnError``.
    """
    frames = []
    for path in paths:
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
        missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
        if missing:
            raise MissingColumnError(f"{path}: missing column(s) {missing}")
        frames.append(df.select(*REQUIRED_COLUMNS).withColumn("source_file", F.input_file_name()))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def reply_lines(replies: DataFrame, columns: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """The data lines of CSV replies: ``reply_id``, the line's place in its reply from 1, and the columns as text.

    ``replies`` has ``reply_id`` and ``body``. Quoted fields may hold commas, quotes and line breaks; all text stays as
    it is, but for empty fields, which are NULL. A reply without a line has no rows, and one whose
    header lacks a column raises ``MissingColumnError``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for reply_id, body in zip(batch["reply_id"], batch["body"]):
                text = (body.as_py() or "").encode() + b"\n"  # a header alone must end its line
                if not text.strip():
                    continue
                table = csv.read_csv(
                    pa.BufferReader(text), csv.ReadOptions(block_size=len(text) + 1, use_threads=False),
                    csv.ParseOptions(newlines_in_values=True), csv.ConvertOptions(column_types=dict.fromkeys(columns, pa.string())),
                )
                missing = [c for c in columns if c not in table.column_names]
                if missing:
                    raise MissingColumnError(f"reply {reply_id}: missing column(s) {missing}")
                fields = [table[c].combine_chunks() for c in columns]
                fields = [pc.if_else(pc.equal(f, ""), pa.scalar(None, pa.string()), f) for f in fields]
                place = pa.array(range(1, len(table) + 1), pa.int32())
                yield pa.record_batch([pa.repeat(reply_id, len(table)), place, *fields], names=["reply_id", "item", *columns])

    return replies.select("reply_id", "body").mapInArrow(parse, f"reply_id long, item int, {', '.join(f'{c} string' for c in columns)}")


def unreadable_value_count(typed: DataFrame) -> DataFrame:
    """Lines whose OBS_VALUE is non-empty but not a number, as one row: unreadable_values."""
    return typed.agg(F.count_if("value_unreadable").alias("unreadable_values"))
