"""Near copies of documents: a Jaccard join on five-word shingles through a MinHash LSH forest.

Each tree of the forest keeps documents in a trie of MinHashes, so documents below one node share a prefix
of their signatures. Matching starts from the full depth and shortens the prefix until a pair at the
threshold is found with the target recall; documents below the nodes of that depth are then compared
exactly. Documents with the same shingles in the same numbers are compared once for all of them.

A text of one to four words has one shingle of all its words. Null texts and texts without words link with
nothing. Rows that share a doc_id count as one document if their texts have the same shingles; otherwise
each row has its own links. An empty table gives no rows. Columns other than doc_id and text are ignored,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.links import components, count_links, shared_groups
from aurum.llm.words import mix, shingle_hashes, text_slices, word_hashes
from aurum.session import work_folder
from aurum.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
TREES = 24
DEPTH = 10
RECALL = 0.999
SAME = ("same", "check", "n_shingles")
_COLUMNS = 4096


def prefix_depth(threshold: float = THRESHOLD, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Longest prefix that a pair at the threshold shares in at least one tree with the target recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _seeds(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(docs: DataFrame, words: int = WORDS, trees: int = TREES, depth: int | None = None) -> DataFrame:
    """Per document two keys equal for equal shingles, their number and its node in each tree.

    Columns: doc_id, same, check, n_shingles, nodes. Documents without words have no nodes.
    """
    depth = depth or prefix_depth(trees=trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = _seeds(trees * depth)
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                doc_id = batch.column("doc_id").slice(at, len(texts))
                shingles = shingle_hashes(word_hashes(texts), words)
                some = shingles.counts() > 0
                first, nodes = shingles.first[:-1][some], np.zeros((some.sum(), trees), np.uint64)
                same = mix(np.asarray(doc_id.fill_null(0)).astype(np.int64).view(np.uint64))
                check = np.zeros(len(texts), np.uint64)
                if len(first):
                    same[some] = np.add.reduceat(mix(shingles.hashes), first)
                    check[some] = np.add.reduceat(shingles.hashes, first)
                    for tree in range(trees):
                        node = np.full(len(first), tree + 1, np.uint64)
                        for seed in seeds[tree * depth : (tree + 1) * depth]:
                            node = mix(node * np.uint64(31) + np.minimum.reduceat(shingles.hashes * seed, first))
                        nodes[:, tree] = node
                offsets = np.concatenate([[0], np.cumsum(some * trees)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(nodes.reshape(-1).view(np.int64)))
                columns = [doc_id, pa.array(same.view(np.int64)), pa.array(check.view(np.int64)), pa.array(shingles.counts()), lists]
                yield pa.record_batch(columns, names=["doc_id", *SAME, "nodes"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, same long, check long, n_shingles long, nodes array<long>")


def shingle_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Different shingles of every document: item, weight, values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                shingles = shingle_hashes(word_hashes(texts), words)
                owner = np.repeat(np.arange(len(texts)), shingles.counts())
                order = np.lexsort((shingles.hashes, owner))
                values, owner = shingles.hashes[order], owner[order]
                new = np.ones(len(values), bool)
                new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[new].view(np.int64)))
                rest = [batch.column(name).slice(at, len(texts)) for name in ("item", "weight")]
                yield pa.record_batch([*rest, lists], names=["item", "weight", "values"])

    return docs.select("item", "weight", "text").mapInArrow(run, "item long, weight long, values array<long>")


def similar_sets(values: np.ndarray, offsets: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which sets have at least that Jaccard similarity, from exact counts of common values."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[times[column[order]] > 1]  # a value of one set is common to none
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(sizes), len(sizes)), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        part = np.zeros((len(sizes), _COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def near_copies(docs: DataFrame, folder: str) -> DataFrame:
    """Every document's links and class: doc_id, n_links, class_id, kept.

    A class is all documents that links connect, named by its smallest doc_id, which is the one kept.
    `folder` takes the signatures and the rounds of the class search.
    """
    session = docs.sparkSession
    signatures(docs).write.parquet(f"{folder}/signatures")
    signed = session.read.parquet(f"{folder}/signatures")
    sets = signed.groupBy(*SAME).agg(F.min("doc_id").alias("item"), F.count("*").alias("weight"))
    nodes = signed.join(sets.select(*SAME, F.col("item").alias("doc_id")), [*SAME, "doc_id"], "left_semi")
    groups = shared_groups(nodes.select(F.col("doc_id").alias("item"), F.explode("nodes").alias("key")).distinct())
    groups.write.parquet(f"{folder}/groups")
    groups = session.read.parquet(f"{folder}/groups")
    wanted = sets.join(groups.select("item").distinct(), "item", "left_semi").select("item", "weight")
    texts = docs.select(F.col("doc_id").alias("item"), "text").join(wanted, "item")
    count_links(shingle_sets(texts), groups, similar_sets).write.parquet(f"{folder}/links")
    links = session.read.parquet(f"{folder}/links")
    classes = components(links.select("item", "root"), f"{folder}/classes")
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    found = sets.join(counts, "item", "left").join(classes, "item", "left")
    own_copies = F.when(F.col("n_shingles") > 0, F.col("weight") - 1).otherwise(0)
    found = found.select(*SAME, (F.coalesce("links", F.lit(0)) + own_copies).alias("n_links"), F.coalesce("component", "item").alias("class_id"))
    return signed.select("doc_id", *SAME).join(found, [*SAME]).select(
        "doc_id", "n_links", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy links and classes of all documents."""
    return near_copies(read_table(spark, sf_dir, "documents"), work_folder(spark, "near-copies"))
