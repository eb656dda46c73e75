"""Test items inside training documents: MinHash containment search, partitioned by item size.

An item is contained when at least `least` of its different five-word shingles stand in a document. Of
each item the shingles with the smallest seeded hashes are looked up in the documents. How many depends
on the item's size partition: one more than may be missing where items are short, so that none can be
overlooked, and for long items as many as keep the chance of that below one in a million. Hits are
verified by the exact share of the item's shingles. All steps are DataFrame operations.

The items go to the executors in blocks of a bounded size; each block is compared with all documents.
Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. Null texts, documents and
items of under five words match nothing. Rows that share a doc_id or item_id give one row with the
highest share. Columns other than doc_id, item_id and text are ignored, whatever their names.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.sources.tables import read_table

WORDS = 5
LEAST = 0.8
BLOCK_BYTES = 32 << 20
MISS_CHANCE = 1e-6
SEED = 17


def with_shingles(rows: DataFrame, key: str, words: int = WORDS) -> DataFrame:
    """Hashes of all runs of `words` words of each text, null for texts without any: key, shingles.

    Rows are not filtered by the hashes here or by a plain explode(): such a filter moves below this
    projection and works out the words anew for every run.
    """
    split = F.array_remove(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - words + 1, F.lit(1)))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, words)))
    shingles = F.when(F.size("words") >= words, hashes).alias("shingles")
    return rows.select(key, split.alias("words")).select(key, shingles)


def looked_up(size: Column, least: float = LEAST) -> Column:
    """Shingles to look up for the items of one size partition, whose bounds are powers of two."""
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(size)))
    enough = math.ceil(math.log(MISS_CHANCE) / math.log(1 - least)) if least < 1 else 1
    return F.least(F.floor(largest * (1 - least) + 1e-9) + 1, F.lit(enough), size).cast("int")


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST) -> DataFrame:
    """Items contained in documents: doc_id, item_id, containment."""
    wanted = (
        with_shingles(items, "item_id")
        .select("item_id", F.array_distinct("shingles").alias("item"))
        .withColumn("looked_up", looked_up(F.size("item"), least))
    )
    size = wanted.agg(F.sum(F.size("item") * F.col("looked_up") * 8)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    by_hash = F.transform("item", lambda shingle: F.struct(F.xxhash64(F.lit(SEED), shingle).alias("rank"), shingle.alias("shingle")))
    probes = wanted.select("item_id", "item", F.explode_outer(F.slice(F.array_sort(by_hash), 1, F.col("looked_up"))["shingle"]).alias("shingle"))
    read = with_shingles(docs, "doc_id").select("doc_id", "shingles", F.explode_outer("shingles").alias("shingle"))
    share = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    found = [
        read.join(F.broadcast(probes.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)), "shingle")
        .select("doc_id", "item_id", share.alias("containment"))
        .where(F.col("containment") >= least)
        for block in range(blocks)
    ]
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and how much of them."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
