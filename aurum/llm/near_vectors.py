"""Near copies of embeddings through spherical-cap filters.

The vectors are turned by random sign flips and Hadamard transforms and cut in two halves, each with its own
random code. All pairs of code words make up the filter directions, so a vector finds the directions it
exceeds a bound for from two short lists of products. Vectors of one label that share a direction are compared by
their exact cosine in double precision. A vector takes every direction above the common bound; where its best
one is lower or hardly higher, all within `margin` of its best, so that none goes without.

Vectors without a label, null, zero, or with null or non-finite components link with nothing, and so do
vectors of different lengths. Equal vectors are compared once for all of them. Rows that share a vec_id each
count as a vector. An empty table gives no rows. Columns other than vec_id, embedding and label are ignored,
whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.links import components, count_links, shared_groups
from aurum.llm.words import mix
from aurum.session import work_folder
from aurum.sources.tables import read_table

THRESHOLD = 0.98
FILTERS = 8  # directions above the common bound for an average vector
MARGIN = 0.07
SEED = 7
SAME = ("label", "same", "check")


class CapFilters:
    """Filter directions for vectors of one length: all pairs of words of two random codes."""

    def __init__(self, length: int, words: int, filters: float = FILTERS, margin: float = MARGIN, seed: int = SEED):
        draw = np.random.default_rng(seed)
        self.size, self.words, self.margin = max(2, 1 << (length - 1).bit_length()), words, margin
        self.signs = draw.choice((-1.0, 1.0), (3, self.size))
        codes = draw.normal(size=(2, words, self.size // 2))
        self.codes = codes / np.linalg.norm(codes, axis=2, keepdims=True)
        share = min(0.4, filters / words**2)
        self.bound = NormalDist().inv_cdf(1 - share) * math.sqrt(2 / self.size)

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        """Structured random rotation: three times sign flips and a Hadamard transform."""
        turned = np.zeros((len(vectors), self.size))
        turned[:, : vectors.shape[1]] = vectors
        for signs in self.signs:
            turned, step = turned * signs, 1
            while step < self.size:
                pairs = turned.reshape(len(turned), -1, 2, step)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), -1)
                step *= 2
            turned /= math.sqrt(self.size)
        return turned

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All directions of each unit vector: row and direction number.

        The second list is taken best word first, until no vector reaches its bound with any first word.
        """
        turned = self.turn(vectors)
        left, right = (half @ code.T for half, code in zip(np.split(turned, 2, axis=1), self.codes))
        order = np.argsort(-right, axis=1)
        right = np.take_along_axis(right, order, axis=1)
        best = left.max(axis=1)
        bound = np.minimum(self.bound, best + right[:, 0] - self.margin)
        rows, directions = [], []
        for k in range(self.words):
            open_rows = np.flatnonzero(best + right[:, k] >= bound)
            if not len(open_rows):
                break
            row, word = np.nonzero(left[open_rows] + right[open_rows, k, None] >= bound[open_rows, None])
            rows.append(open_rows[row])
            directions.append(word * self.words + order[open_rows[row], k])
        return np.concatenate(rows), np.concatenate(directions)


def vector_filters(vectors: DataFrame, words: int) -> DataFrame:
    """Per vector two keys equal for equal vectors and its filter directions.

    Columns: vec_id, label, same, check, filters. Vectors that cannot link have no filters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, CapFilters] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                vec_id = np.array(part.column("vec_id").fill_null(0)).astype(np.int64)
                same, check = mix(vec_id.view(np.uint64)), np.zeros(len(vec_id), np.uint64)
                filters: list[list[int]] = [[] for _ in vec_id]
                lengths = pc.list_value_length(part.column("embedding")).fill_null(0).to_numpy(zero_copy_only=False)
                for length in set(lengths[lengths > 0].tolist()):
                    at = np.flatnonzero(lengths == length)
                    flat = part.column("embedding").take(pa.array(at)).flatten()
                    values = np.array(flat.to_numpy(zero_copy_only=False), np.float64).reshape(len(at), length)
                    with np.errstate(invalid="ignore", over="ignore"):
                        norms = np.linalg.norm(values, axis=1)
                    usable = np.isfinite(values).all(axis=1) & (norms > 0) & np.isfinite(norms)
                    at, values, norms = at[usable], values[usable], norms[usable]
                    if not len(at):
                        continue
                    bits = mix((values + 0.0).view(np.uint64)) + np.arange(length, dtype=np.uint64)
                    same[at], check[at] = mix(bits).sum(axis=1), mix(bits * np.uint64(3)).sum(axis=1)
                    code = codes.setdefault(length, CapFilters(length, words))
                    for row, direction in zip(*(found.tolist() for found in code.decode(values / norms[:, None]))):
                        filters[at[row]].append(direction * 65536 + length)
                columns = [part.column("vec_id"), part.column("label"), pa.array(same.view(np.int64)), pa.array(check.view(np.int64)), pa.array(filters, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, names=["vec_id", *SAME, "filters"])

    narrow = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    return narrow.mapInArrow(run, "vec_id long, label long, same long, check long, filters array<long>")


def similar_vectors(values: np.ndarray, offsets: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which vectors of one length have at least that cosine."""
    vectors = values.astype(np.float64).reshape(len(offsets) - 1, -1)
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms) >= threshold


def near_vectors(vectors: DataFrame, folder: str) -> DataFrame:
    """Every vector's links and class: vec_id, n_links, component_id, kept.

    A class is all vectors that links connect, named by its smallest vec_id, which is the one kept. The
    number of directions grows with the table, so that each keeps a bounded share of a label's vectors.
    """
    session = vectors.sparkSession
    words = 1 << max(5, math.ceil(math.log2(vectors.count() + 1) / 2))
    vector_filters(vectors, words).write.parquet(f"{folder}/filters")
    filtered = session.read.parquet(f"{folder}/filters")
    usable = filtered.where("label is not null and size(filters) > 0")
    sets = usable.groupBy(*SAME).agg(F.min("vec_id").alias("item"), F.count("*").alias("weight"))
    first = usable.join(sets.select(*SAME, F.col("item").alias("vec_id")), [*SAME, "vec_id"], "left_semi")
    keys = first.select(F.col("vec_id").alias("item"), F.explode("filters").alias("filter"), "label")
    groups = shared_groups(keys.select("item", F.struct("label", "filter").alias("key")).distinct())
    groups.write.parquet(f"{folder}/groups")
    groups = session.read.parquet(f"{folder}/groups")
    items = vectors.select(F.col("vec_id").alias("item"), F.col("embedding").alias("values")).join(sets.select("item", "weight"), "item")
    count_links(items, groups, similar_vectors).write.parquet(f"{folder}/links")
    links = session.read.parquet(f"{folder}/links")
    classes = components(links.select("item", "root"), f"{folder}/classes")
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    found = sets.join(counts, "item", "left").join(classes, "item", "left").select(
        *SAME, (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "item").alias("component_id")
    )
    able = F.size("filters") > 0
    return filtered.select("vec_id", *[F.when(able, F.col(name)).alias(name) for name in SAME]).join(found, [*SAME], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy links and classes of all embeddings."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"), work_folder(spark, "near-vectors"))
