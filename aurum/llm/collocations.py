"""Phrases whose words belong together, per language, counted by dynamic itemset counting.

The texts are dealt into shards that are scanned in a cycle. Single words are counted from the first scan on.
A longer phrase is counted from the scan after both phrases it overlaps (all words but the last, all but the
first) have reached the least count, until it has reached that count itself or a full cycle is over, so phrases of
several lengths share each scan. Those that have reached it get their full counts in one last cycle. They are kept in
a table of fixed size, indexed by a hash: two phrases with one index only make one of them be counted in vain.

Words are what stands between spaces, tabs and marks `.,;:!?` or line ends; no phrase crosses a mark or line end.
A-Z counts as a-z. A null text has no words, a null language is `und`, rows that repeat count each time, and
columns other than `lang` and `text` are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aurum.llm.words import mix, text_slices, utf8_bytes
from aurum.session import work_folder
from aurum.sources.tables import read_table

SHARDS = 2
LEAST = 10  # occurrences that make a phrase a candidate
LONGEST = 3
INSIDE_PERCENT = 50  # a phrase is dropped if so much of it stands inside one longer candidate
SLOTS = 1 << 26  # indexes of the table of phrases that have reached the least count
BLOCKS = 1 << 12  # parts of that table, each filled by one group
KEY_BITS = 24  # what tells phrases of one block apart: their place in it, and more bits of their mark
MORE_BITS = KEY_BITS - (SLOTS // BLOCKS - 1).bit_length()
NEVER = 255
SLICE_BYTES = 4 << 20
PACKED_PLACES = 1 << 21
COUNT_SCHEMA = "begin int, block int, keys binary, n binary"

_codes = np.arange(256)
LOWERED = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
ENDS_PIECE = np.isin(_codes, [*b".,;:!?", *range(0x0A, 0x0E)])
IN_WORD = ~ENDS_PIECE & ~np.isin(_codes, [0x20, 0x09])


class Positions:
    """Words of some texts in order: `ids` into `names`, and the piece of text each one stands in."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(texts)
        inside = IN_WORD[data]
        bounds = np.sort(np.concatenate([np.flatnonzero(ENDS_PIECE[data]), offsets]), kind="stable")
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
        opens[edges] |= inside[edges]
        closes[edges - 1] |= inside[edges - 1]
        starts = np.flatnonzero(opens)
        ends = np.concatenate([[0], np.cumsum(np.flatnonzero(closes) + 1 - starts)]).astype(np.int64)
        letters = pa.py_buffer(LOWERED[data[inside]])
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), letters]).dictionary_encode()
        self.names = coded.dictionary
        self.ids = coded.indices.to_numpy().astype(np.int64)
        self.hashes = pd.util.hash_array(self.names.to_numpy(zero_copy_only=False), categorize=False)
        self.pieces = np.searchsorted(bounds, starts, side="right")

    def runs(self, length: int) -> np.ndarray:
        """Where phrases of `length` words start."""
        last = max(len(self.ids) - length + 1, 0)
        return np.flatnonzero(self.pieces[:last] == self.pieces[length - 1 :])

    def marks(self, lang: str, length: int) -> np.ndarray:
        """For each place 64 bits that tell phrases of `length` words apart; the lowest ones are their index."""
        mark = np.full(max(len(self.ids) - length + 1, 0), zlib.crc32(lang.encode()), np.uint64)
        for step in range(length):
            mark = mix(mark + self.hashes[self.ids[step : step + len(mark)]])
        return mark.view(np.int64)

    def spelt(self, at: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """The different phrases that start at the given places, and how often each does."""
        code = self.ids[at]
        for step in range(1, length):
            if step > 1:  # keeps the code below the number of places times the number of words
                code = np.unique(code, return_inverse=True)[1]
            code = code * len(self.names) + self.ids[at + step]
        _, first, n = np.unique(code, return_index=True, return_counts=True)
        parts = [self.names.take(pa.array(self.ids[at[first] + step])) for step in range(length)]
        phrases = parts[0] if length == 1 else pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
        return phrases.cast(pa.binary()).cast(pa.string()), n


def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Positions]]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for _, texts in text_slices(batch["text"].filter(pc.equal(batch["lang"], lang)), SLICE_BYTES):
                yield lang, Positions(texts)


def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column of the rows of `values` (bytes), cut at the given starts."""
    ends = np.append(starts, len(values)) * values.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.tobytes())])


def packed_counts(begins: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each mark occurs, in one row for each block and begin: 3 bytes for a phrase and 4 for its count."""
    marks = marks.view(np.uint64)
    keys = (marks & np.uint64(SLOTS - 1)) << np.uint64(MORE_BITS) | marks >> np.uint64(64 - MORE_BITS)
    for begin in np.unique(begins):
        different, n = np.unique(keys[begins == begin], return_counts=True)
        blocks, starts = np.unique(different >> np.uint64(KEY_BITS), return_index=True)
        low = different.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]
        columns = [pa.repeat(pa.scalar(int(begin), pa.int32()), len(blocks)), pa.array(blocks.astype(np.int32))]
        columns += [lists(low, starts), lists(n.astype("<i4").view(np.uint8).reshape(-1, 4), starts)]
        yield pa.record_batch(columns, names=["begin", "block", "keys", "n"])


def count_due(docs: DataFrame, scan: int, shards: int, longest: int, since: np.ndarray) -> DataFrame:
    """Packed counts of the phrases that are due in one scan, with the scan in which their cycle began, not yet summed.

    `since` holds for each index the scan from which its phrases count as frequent.
    """
    packed = pa.compress(since, "zstd", asbytes=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(pa.decompress(packed, SLOTS, "zstd"), np.uint8)
        begins, dues, places = [], [], 0
        for lang, found in by_slice(batches):
            shorter = None
            for length in range(1, longest + 1):
                at, marks = found.runs(length), found.marks(lang, length)
                known = since[marks & (SLOTS - 1)]
                begin = np.zeros(len(at), np.uint8) if shorter is None else np.maximum(shorter[at], shorter[at + 1])
                shorter = known
                due = (begin <= scan) & (scan < begin.astype(np.int64) + shards) & (known[at] == NEVER)
                begins.append(begin[due])
                dues.append(marks[at[due]])
                places += len(dues[-1])
            if places >= PACKED_PLACES:
                yield from packed_counts(np.concatenate(begins), np.concatenate(dues))
                begins, dues, places = [], [], 0
        if places:
            yield from packed_counts(np.concatenate(begins), np.concatenate(dues))

    return docs.select("lang", "text").mapInArrow(count, COUNT_SCHEMA)


def spell_out(docs: DataFrame, longest: int, flags: np.ndarray) -> DataFrame:
    """Texts and counts of the phrases whose index and those of all their parts are flagged, not yet summed over tasks."""
    packed = pa.compress(flags, "zstd", asbytes=True)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.frombuffer(pa.decompress(packed, SLOTS, "zstd"), bool)
        for lang, found in by_slice(batches):
            for length in range(longest + 1):
                if length:
                    flagged = flags[found.marks(lang, length) & (SLOTS - 1)]
                    shorter = flagged if length == 1 else flagged & shorter[:-1] & shorter[1:]
                    at = found.runs(length)
                    phrases, n = found.spelt(at[shorter[at]], length)
                else:
                    phrases, n = pa.array([""]), np.array([len(found.ids)])
                same = [pa.repeat(lang, len(n)), pa.repeat(pa.scalar(length, pa.int32()), len(n))]
                yield pa.record_batch([*same, phrases, pa.array(n)], names=["lang", "words", "phrase", "n"])

    return docs.select("lang", "text").mapInArrow(spell, "lang string, words int, phrase string, n long")


def reached(counts: DataFrame, least: int) -> np.ndarray:
    """A flag for each index, set where a phrase has reached the least count: SLOTS bits, whatever the input."""

    def flag(block: pa.Table) -> pa.Table:
        low = np.frombuffer(b"".join(block["keys"].to_pylist()), np.uint8).reshape(-1, KEY_BITS // 8)
        keys = np.pad(low, ((0, 0), (0, 4 - KEY_BITS // 8))).view("<u4").ravel()
        different, place = np.unique(keys, return_inverse=True)
        n = np.bincount(place, np.frombuffer(b"".join(block["n"].to_pylist()), "<i4"))
        flags = np.zeros(SLOTS // BLOCKS, bool)
        flags[different[n >= least] >> MORE_BITS] = True
        return pa.table({"block": block["block"][:1], "bits": pa.array([np.packbits(flags).tobytes()])})

    flags = np.zeros((BLOCKS, SLOTS // BLOCKS), bool)
    for block, bits in counts.select("block", "keys", "n").groupBy("block").applyInArrow(flag, "block int, bits binary").collect():
        flags[block] = np.unpackbits(np.frombuffer(bits, np.uint8))
    return flags.ravel()


def frequent_phrases(docs: DataFrame, folder: str, least: int, longest: int, shards: int) -> DataFrame:
    """Phrases of up to `longest` words with at least `least` occurrences, and the number of all words as phrase of no words.

    The documents have a column `shard`. Columns: lang, words, phrase, n.
    """
    since, scan, latest, scans = np.full(SLOTS, NEVER, np.uint8), 0, 0, []
    while scan < latest + shards:
        scans.append(f"{folder}/{scan}")
        count_due(docs.where(F.col("shard") == scan % shards), scan, shards, longest, since).write.parquet(scans[-1])
        running = docs.sparkSession.read.schema(COUNT_SCHEMA).parquet(*scans[-shards:]).where(F.col("begin") > scan - shards)
        fresh = reached(running, least) & (since == NEVER)
        scan += 1
        since[fresh] = scan
        if fresh.any() and scan <= shards * (longest - 1):  # later only phrases of the greatest length are fresh
            latest = scan
    # Two phrases can share a mark, so the counts that leave here are taken from the texts themselves.
    totals = spell_out(docs, longest, since != NEVER).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return totals.where((F.col("n") >= least) | (F.col("words") == 0))


def part(phrase: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def weakest_cuts(frequent: DataFrame) -> DataFrame:
    """Each candidate with the cut in two that scores lowest: lang, words, phrase, a, l, r, score."""
    cuts = frequent.where("words > 1").withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"first": part("phrase", F.lit(1), F.col("k")), "rest": part("phrase", F.col("k") + 1, F.col("words"))})
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumns({"above": a * a * F.lit(1000000), "below": l * r})
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "words", "phrase", "a").agg(lowest).select("lang", "words", "phrase", "a", "cut.l", "cut.r", "cut.score")


def standing_alone(candidates: DataFrame, frequent: DataFrame, inside_percent: int) -> DataFrame:
    """Candidates that do not stand mostly inside one longer candidate."""
    inner = frequent.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    inner = inner.groupBy("lang", part("phrase", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    apart = F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent)
    return candidates.join(inner, ["lang", "phrase"], "left").where(apart).drop("longer")


def first_of_each(phrases: DataFrame, top: int) -> DataFrame:
    """The best `top` phrases of each language with their rank.

    They are found among ever fewer groups, so that no task sorts all phrases of a language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for groups in (1024, 32, 1):
        rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.crc32("phrase"), F.lit(groups))).orderBy(*order))
        phrases = phrases.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return phrases


def collocations(docs: DataFrame, folder: str, top: int = 2000, least: int = LEAST, longest: int = LONGEST, inside_percent: int = INSIDE_PERCENT, shards: int = SHARDS) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    `a` counts the phrase, `l` and `r` the two parts of its weakest cut, `n` all words of the language; the score is
    a million times a * a / (l * r), rounded down. Equal scores go by `a`, then by the phrase's bytes.
    """
    spark = docs.sparkSession
    dealt = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", (F.monotonically_increasing_id() % shards).alias("shard"))
    dealt.where("text is not null").write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/shards")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")
    frequent_phrases(texts, f"{folder}/scans", least, longest, shards).write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent")
    best = first_of_each(standing_alone(weakest_cuts(frequent), frequent, inside_percent), top)
    sizes = frequent.where("words = 0").select("lang", F.col("n").alias("all_words"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(read_table(spark, sf_dir, "documents"), work_folder(spark, "collocations"))
