"""Quality selection by importance resampling.

Two generative models of hashed n-grams are fitted: one on documents labelled as good (the target), one
on the whole corpus (the raw text). A document's importance is the ratio of its likelihoods under them,
taken per n-gram so that length does not matter. Sampling without replacement by importance is a top-k
over log importance plus Gumbel noise; k is the number of documents whose importance passes the cut that
parts labelled good from labelled bad or toxic documents, with a lost good one counting ten times.

A few toxic words vanish in the mean over a whole text, so toxicity has a likelihood ratio of its own:
words and word pairs in documents labelled toxic against those in other labelled ones. A document is as
toxic as its strongest passage; past the cut that parts the labelled ones it loses its importance. The
labels of a document never take part in its own score: ids are dealt into folds, and each fold is scored
by the labels of the others.

n-grams are three bytes of lower-cased text, and for each word how many words ago it stood last (1 to 8,
or not), which tells repetition. At most `labelled` labelled documents are used, chosen by a hash of their
ids; all counts and scores cover all documents and whole texts.

Null, empty and very short texts have an importance near 1. Without labels of both kinds every document
is kept. Rows that share a doc_id are scored and drawn each for itself, ties in order of doc_id. An empty
table gives no rows. Columns other than doc_id, text, quality and toxic are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.words import BYTE_VALUE, mix, text_slices, utf8_bytes, word_hashes
from aurum.session import work_folder
from aurum.sources.tables import read_table

GRAM_BITS = 14
LAGS = 8
LABELLED = 20_000
SHARPNESS = 50.0  # how much one unit of log importance per n-gram outweighs the noise
PRIOR = 20  # n-grams of even odds added to every text
STEPS = 1024  # histogram bins per unit in the top-k
SEED = 5
FOLDS = 4
PASSAGE = 8  # words
BEYOND_CHANCE = 30.0  # log-likelihood statistic from which a word or pair tells toxic documents
SHRINK = 5  # documents of the usual odds added to every word or pair
TOXIC_COST = 10.0  # log importance lost by a toxic document, more than any text differs from another


def gram_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte grams of all texts: the text's place and the gram's number."""
    data, offsets = utf8_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    values, grams = BYTE_VALUE[data], np.zeros(len(data) - 2, np.uint64)
    for k in range(3):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + values[k : len(data) - 2 + k]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    whole = owner[:-2] == owner[2:]
    return owner[:-2][whole], (mix(grams) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)[whole]


def lag_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every word its text and how many words ago it stood last in the text, 0 for over LAGS."""
    words = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), words.counts())
    lags = np.zeros(len(owner), np.int64)
    for lag in range(LAGS, 0, -1):
        same = (words.hashes[lag:] == words.hashes[:-lag]) & (owner[lag:] == owner[:-lag])
        lags[lag:][same] = lag
    return owner, lags


def count_grams(docs: DataFrame) -> DataFrame:
    """Counts of each gram in all documents and in those with `target`: gram, raw, target."""
    size = (1 << GRAM_BITS) + LAGS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            targets = np.array(batch.column("target").to_pylist(), bool)
            for at, texts in text_slices(batch.column("text")):
                target = targets[at : at + len(texts)]
                owner, grams = gram_numbers(texts)
                word_owner, lags = lag_numbers(texts)
                owner, grams = np.concatenate([owner, word_owner]), np.concatenate([grams, lags + (1 << GRAM_BITS)])
                counts[0] += np.bincount(grams, minlength=size)
                counts[1] += np.bincount(grams[target[owner]], minlength=size)
        seen = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(counts[0][seen]), pa.array(counts[1][seen])], names=["gram", "raw", "target"])

    parts = docs.select("text", "target").mapInArrow(run, "gram int, raw long, target long")
    return parts.groupBy("gram").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log likelihood ratio of every gram; zeros if no document is labelled good."""
    grams = 1 << GRAM_BITS
    table = np.ones((2, grams + LAGS + 1))
    for gram, raw, target in counts.collect():  # one row per gram number, whatever the corpus
        table[:, gram] += (raw, target)
    if table[1].sum() == table.shape[1]:
        return np.zeros(table.shape[1])
    shares = np.concatenate([part / part.sum(axis=1, keepdims=True) for part in (table[:, :grams], table[:, grams:])], axis=1)
    return np.log(shares[1] / shares[0])


def fold_of(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED + 1), doc_id), F.lit(FOLDS)).cast("int")


def phrase_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word its text, its hash and the hash of it and the next word, 0 at a text's end."""
    words = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), words.counts())
    pairs = np.zeros(len(owner), np.uint64)
    if len(owner) > 1:
        pairs[:-1] = np.where(owner[1:] == owner[:-1], mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]), np.uint64(0))
    return owner, words.hashes.view(np.int64), pairs.view(np.int64)


def toxic_phrases(docs: DataFrame, chosen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words and pairs that tell toxic documents: their hashes in order, and each fold's log ratios."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                owner, words, pairs = phrase_numbers(texts)
                owner, phrases = np.concatenate([owner, owner[pairs != 0]]), np.concatenate([words, pairs[pairs != 0]])
                order = np.lexsort((phrases, owner))
                owner, phrases = owner[order], phrases[order]
                new = np.ones(len(owner), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (phrases[1:] != phrases[:-1])
                kind = batch.column("kind").slice(at, len(texts)).take(pa.array(owner[new]))
                yield pa.record_batch([pa.array(phrases[new]), kind], names=["phrase", "kind"])

    # Kinds: the fold for other documents, FOLDS more for toxic ones.
    kind = fold_of("doc_id") + F.when(F.col("is_toxic"), FOLDS).otherwise(0)
    sizes = np.zeros(2 * FOLDS)
    for number, count in chosen.groupBy(kind.alias("kind")).count().collect():
        sizes[number] = count
    others, toxic = sizes[:FOLDS], sizes[FOLDS:]
    if not others.sum() or not toxic.sum():
        return np.zeros(0, np.int64), np.zeros((FOLDS, 0))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", kind.alias("kind"))
    in_toxic, usual = F.count_if(F.col("kind") >= FOLDS), float(toxic.sum() / sizes.sum())
    part = lambda count, expected: F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)
    surprise = 2 * (part(F.col("toxic"), F.col("all") * usual) + part(F.col("all") - F.col("toxic"), F.col("all") * (1 - usual)))
    rows = (
        labelled.mapInArrow(run, "phrase long, kind int")
        .groupBy("phrase")
        .agg(in_toxic.alias("toxic"), F.count("*").alias("all"), *[F.count_if(F.col("kind") == k).alias(f"k{k}") for k in range(2 * FOLDS)])
        .where((F.col("toxic") > usual * F.col("all")) & (surprise > BEYOND_CHANCE))
        .drop("toxic", "all")
        .orderBy("phrase")
        .toPandas()  # the few phrases that mark toxic documents among at most `labelled`
    )
    counts = rows.drop(columns="phrase").to_numpy(float).T
    rest = counts.reshape(2, FOLDS, -1).sum(axis=1, keepdims=True) - counts.reshape(2, FOLDS, -1)
    share = (rest[1] + SHRINK * usual) / (rest.sum(axis=0) + SHRINK)
    return rows["phrase"].to_numpy(np.int64), np.maximum(0, np.log(share / usual) - np.log((1 - share) / (1 - usual)))


def strongest_passages(texts: pa.Array, folds: np.ndarray, phrases: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Highest sum of log ratios over PASSAGE words on end, for each text."""
    most = np.zeros(len(texts))
    if not len(phrases):
        return most
    owner, *numbers = phrase_numbers(texts)
    worth = np.zeros(len(owner))
    for found in numbers:
        at = np.minimum(np.searchsorted(phrases, found), len(phrases) - 1)
        known = np.flatnonzero(phrases[at] == found)
        worth[known] += ratios[folds[owner[known]], at[known]]
    sums = np.concatenate([[0], np.cumsum(worth)])
    ends = np.minimum(np.arange(len(owner)) + PASSAGE, np.searchsorted(owner, owner, side="right"))
    np.maximum.at(most, owner, sums[ends] - sums[:-1])
    return most


def score(docs: DataFrame, ratios: np.ndarray, toxic: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Log importance per gram and strongest toxic passage of every document: doc_id, importance, toxicity."""
    weights = docs.sparkSession.sparkContext.broadcast((ratios, *toxic))  # a fixed number of grams, few phrases

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_gram, phrases, of_phrase = weights.value
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                total = np.zeros(len(texts))
                for (owner, numbers), first in ((gram_numbers(texts), 0), (lag_numbers(texts), 1 << GRAM_BITS)):
                    known = np.bincount(owner, minlength=len(texts)) + PRIOR
                    total += np.bincount(owner, of_gram[numbers + first], len(texts)) / known
                folds = batch.column("fold").slice(at, len(texts)).to_numpy(zero_copy_only=False)
                toxicity = strongest_passages(texts, folds, phrases, of_phrase)
                yield pa.record_batch([batch.column("doc_id").slice(at, len(texts)), pa.array(total), pa.array(toxicity)], names=["doc_id", "importance", "toxicity"])

    return docs.select("doc_id", "text", fold_of("doc_id").alias("fold")).mapInArrow(run, "doc_id long, importance double, toxicity double")


def best_cut(importance: np.ndarray, good: np.ndarray) -> float:
    """Cut with the fewest errors among labelled documents, a lost good one counting ten times."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(importance)
    value, good = importance[order], good[order]
    errors = 10 * np.concatenate([[0], np.cumsum(good)]) + (~good).sum() - np.concatenate([[0], np.cumsum(~good)])
    best = np.flatnonzero(errors == errors.min())
    at = best[len(best) // 2]
    return -np.inf if at == 0 else float(value[at - 1] + value[min(at, len(value) - 1)]) / 2


def gumbel_top(scored: DataFrame, count: int, sharpness: float = SHARPNESS, seed: int = SEED) -> DataFrame:
    """Mark exactly `count` rows drawn without replacement by importance: adds key and kept.

    A histogram of the keys finds the bin in which the draw ends, and only that bin is put in order.
    """
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = scored.withColumn("key", F.col("importance") * sharpness - F.log(-F.log(chance)))
    drawn = drawn.withColumn("bin", F.floor(F.col("key") * STEPS))
    above = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        drawn.groupBy("bin")
        .agg(F.count("*").alias("rows"))
        .select("bin", "rows", F.sum("rows").over(above).alias("so_far"))
        .where(F.col("so_far") >= count)
        .orderBy(F.desc("bin"))
        .first()
    )
    if last is None or count == 0:
        return drawn.withColumn("kept", F.lit(count > 0)).drop("bin")
    edge = Window.partitionBy("bin").orderBy(F.desc("key"), "doc_id")
    missing = count - (last["so_far"] - last["rows"])
    ranked = drawn.where(F.col("bin") == last["bin"]).withColumn("kept", F.row_number().over(edge) <= missing)
    rest = drawn.where(F.col("bin") != last["bin"]).withColumn("kept", F.col("bin") > last["bin"])
    return rest.unionByName(ranked).drop("bin")


def resample(docs: DataFrame, labels: DataFrame, folder: str, labelled: int = LABELLED) -> DataFrame:
    """Importance of every document and whether it was drawn: doc_id, importance, key, kept."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", good.alias("good"), (F.coalesce("toxic", F.lit(0)) != 0).alias("is_toxic"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(labelled)
    )
    targets = F.broadcast(chosen.where("good").select("doc_id", F.lit(True).alias("target")))  # at most `labelled` ids
    marked = docs.select("doc_id", "text").join(targets, "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False)))
    toxic = toxic_phrases(docs, chosen)
    score(docs, log_ratios(count_grams(marked)), toxic).write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    known = scored.join(F.broadcast(chosen), "doc_id").select("importance", "toxicity", "good", "is_toxic").toPandas()
    importance, toxicity = known["importance"].to_numpy(float), known["toxicity"].to_numpy(float)
    bound = -best_cut(-toxicity, ~known["is_toxic"].to_numpy(bool))
    cut = best_cut(importance - TOXIC_COST * (toxicity > bound), known["good"].to_numpy(bool))
    cost = F.when(F.col("toxicity") > float(bound), TOXIC_COST).otherwise(0.0)
    scored = scored.select("doc_id", (F.col("importance") - cost).alias("importance"))
    return gumbel_top(scored, scored.where(F.col("importance") >= cut).count())


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its importance and whether the quality sample keeps it."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return resample(docs, labels, work_folder(spark, "importance"))
