"""A corpus in shuffled shards: a two-pass external shuffle in DataFrame operations.

The shard of a document follows from its doc_id and the number of shards alone: each shard draws a
hash of the doc_id and the highest wins, so adding a shard moves documents only into the new one.
Pass one scatters the documents by seeded hashes into buckets of about `bucket_bytes` within their
shard; pass two holds one bucket at a time, puts it in Fisher-Yates order and writes it.

A null text counts as empty. Documents that share a doc_id share a shard, each with its own slot. An
empty table gives no rows. The document's columns are kept together in the column `document`, so none
of them can clash with the shard's own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.session import work_folder
from aurum.sources.tables import read_table

SHARDS = 40
BUCKET_BYTES = 16 << 20
SEED = 20240229
BROADCAST_BUCKETS = 200_000


def text_size(text: str) -> Column:
    """Bytes a record takes: its text in UTF-8 and 16 for the rest."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shard_of(doc_id: str, shards: int) -> Column:
    """Shard with the highest hash of the document's id."""
    draws = F.array(*[F.xxhash64(F.col(doc_id), F.lit(shard)) for shard in range(shards)])
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def write_shuffled_shards(
    docs: DataFrame, folder: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED
) -> None:
    """Write every document once to `folder`, one sub-folder per shard, rows in slot order.

    The files hold `slot`, the document's place in its shard from 0 without gaps, and `document`. A
    seed gives the same order again for the same table and number of tasks.
    """
    total = docs.agg(F.sum(text_size("text"))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    placed = docs.select(
        shard_of("doc_id", shards).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(F.xxhash64(F.lit(seed + 1), "doc_id").alias("draw"), F.struct("*").alias("document")).alias("record"),
    )
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    )
    if shards * buckets <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    shuffled = (
        placed.repartition(shards * buckets, "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.shuffle(F.array_sort(F.collect_list("record"), _by_draw), seed).alias("records"))
        .join(starts, ["shard", "bucket"])
        .select("shard", "start", F.posexplode("records").alias("place", "record"))
        .select("shard", (F.col("start") + F.col("place")).alias("slot"), "record.document")
    )
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def _by_draw(left: Column, right: Column) -> Column:
    return F.when(left["draw"] < right["draw"], -1).when(left["draw"] > right["draw"], 1).otherwise(0)


def corpus_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents in shuffled shards and report each one's place as the files have it."""
    folder = work_folder(spark, "shuffled-shards")
    write_shuffled_shards(read_table(spark, sf_dir, "documents"), folder)
    schema = f"slot long, document struct<doc_id: long, text: string>, shard int"
    return spark.read.schema(schema).parquet(folder).select(
        "document.doc_id",
        text_size("document.text").alias("size"),
        F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("document.doc_id", SHARDS + 1).alias("grown_shard"),
    )
