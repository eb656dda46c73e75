"""Words that differ by one letter, grouped under the form that is written most often.

Words are arranged in a trie by how often they hold the letters of each group, one level for each group. A word
finds those that have one letter more, or one letter replaced, by walking down the trie with a surplus and a deficit
of one letter to spend; the words it arrives at are then compared letter by letter. Subtrees below the first
levels are searched in separate tasks, and each word is sent to all subtrees that it can reach.

A word is a run of letters `[A-Za-z\\u00C0-\\u00FF]`, with A-Z counted as a-z. A null or empty text has no words, rows
that repeat count each time, and columns other than `text` are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.words import text_slices

SHORTEST = 7
LEAST = 2  # occurrences of a word that takes part
MORE_OFTEN = 10  # times the occurrences of a word that its form has
SUBTREE_WORDS = 20_000
LEAF_PAIRS = 4096  # words times visitors below which a subtree is compared as a whole
VERIFIED_AT_ONCE = 1 << 18
SLICE_BYTES = 8 << 20
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")  # UTF-8 bytes of a-z and U+00C0 to U+00FF
#: Letters counted together, one level of the trie for each; all others count in the last one.
GROUPS = ["eéèêë", "aàâäá", "nñ", "iîïí", "r", "t", "sß", "uùûüú", "oôöó", "l", "dm", "cçp", "gbv", "hfq", "jkwxyz"]

GROUP_OF = np.full(256, len(GROUPS) - 1)
for _level, _letters in enumerate(GROUPS):
    GROUP_OF[list(_letters.encode("latin-1"))] = _level


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Words of at least `shortest` letters and `least` occurrences: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"], SLICE_BYTES):
                found = Counter()
                for text in texts.drop_null().cast(pa.binary()).to_pylist():
                    found.update(LETTERS.findall(text.lower()))
                words = pa.array(found.keys(), pa.binary()).cast(pa.string())
                counts = pa.record_batch([words, pa.array(found.values(), pa.int64())], names=["word", "n"])
                yield counts.filter(pc.greater_equal(pc.utf8_length(words), shortest))

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def group_counts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of the words on end, the words' lengths, and their letters of each group."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    cells = np.repeat(np.arange(len(words)), lengths) * len(GROUPS) + GROUP_OF[letters]
    return letters, lengths, np.bincount(cells, minlength=len(words) * len(GROUPS)).reshape(-1, len(GROUPS))


def packed(counts: np.ndarray) -> np.ndarray:
    """Counts of up to 15 groups as one number, four bits each, the first group highest; 16 counts as 0 again."""
    out = np.zeros(len(counts), np.int64)
    for level in range(counts.shape[1]):
        out = (out << 4) | (counts[:, level] & 15)
    return out


def with_paths(words: DataFrame) -> DataFrame:
    """Adds the length and the packed counts of each word, which order the words as the trie does."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, lengths, counts = group_counts(batch["word"])
            yield pa.record_batch([batch["word"], batch["n"], pa.array(lengths), pa.array(packed(counts))], names=["word", "n", "length", "path"])

    return words.select("word", "n").mapInArrow(place, "word string, n long, length long, path long")


def top_levels(placed: DataFrame, most: int = SUBTREE_WORDS) -> int:
    """The least number of levels that leaves no subtree with more than `most` words, as far as the levels can."""
    depth = F.explode(F.sequence(F.lit(2), F.lit(len(GROUPS)))).alias("depth")
    subtree = F.expr(f"shiftright(path, 4 * ({len(GROUPS)} - depth))")
    sizes = placed.select("length", "path", depth).groupBy("depth", "length", subtree.alias("subtree")).count()
    largest = dict(sizes.groupBy("depth").agg(F.max("count")).collect())
    return min((d for d, size in largest.items() if size <= most), default=len(GROUPS))


def visits(placed: DataFrame, depth: int) -> DataFrame:
    """Each word with every subtree that it can reach: length of the words there, subtree, word, n.

    A surplus is spent before a deficit, so that of two words with one letter replaced only one finds the other.
    """
    steps = np.eye(depth, dtype=np.int64)
    more = [np.zeros(depth, np.int64), *steps]
    replaced = [*more, *(steps[i] - steps[j] for i in range(depth) for j in range(i + 1, depth))]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, lengths, counts = group_counts(batch["word"])
            for longer, moves in ((0, replaced), (1, more)):
                for move in moves:
                    there = counts[:, :depth] + move
                    columns = [pa.array(lengths + longer), pa.array(packed(there)), batch["word"], batch["n"]]
                    sent = pa.record_batch(columns, names=["length", "subtree", "word", "n"])
                    yield sent.filter(pa.array((there >= 0).all(axis=1)))

    return placed.select("word", "n").mapInArrow(send, "length long, subtree long, word string, n long")


def walk(inside: np.ndarray, visiting: np.ndarray, longer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Visitors and words of a subtree that may differ by one letter, found depth first.

    `inside` and `visiting` hold letters per group, `inside` in the order of the trie; `longer` tells which
    visitors look for words with one letter more than their own.
    """
    branches = [(0, 0, len(inside), np.arange(len(visiting)), np.zeros(len(visiting), np.int8))]
    while branches:
        level, start, end, who, spent = branches.pop()
        if level == inside.shape[1] or (end - start) * len(who) <= LEAF_PAIRS:
            yield np.repeat(who, end - start), np.tile(np.arange(start, end), len(who))
            continue
        here = inside[start:end, level]
        cuts = [0, *(np.flatnonzero(here[1:] != here[:-1]) + 1), end - start]
        for a, b in zip(cuts, cuts[1:]):
            step = here[a] - visiting[who, level]
            goes = (step == 0) | ((step == 1) & (spent == 0)) | ((step == -1) & (spent == 1) & ~longer[who])
            if goes.any():
                branches.append((level + 1, start + a, start + b, who[goes], spent[goes] + (step[goes] != 0)))


def one_letter_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter, or by one inserted letter if the second have one more."""
    width = short.shape[1]
    if width == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    ahead, behind = short == long[:, :-1], (short == long[:, 1:])[:, ::-1]
    same = [np.where(equal.all(axis=1), width, equal.argmin(axis=1)) for equal in (ahead, behind)]
    return same[0] + same[1] >= width


def search_subtree(words: pa.Table, visitors: pa.Table) -> pa.Table:
    """Words of one subtree and its visitors with their near words there: how many, and the one written most often."""
    empty = pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "form": pa.array([], pa.string())})
    if not len(words) or not len(visitors):
        return empty
    words = words.sort_by("path").combine_chunks()
    letters, lengths, inside = group_counts(words["word"].combine_chunks())
    spelt = letters.reshape(len(words), -1)
    found = []
    for longer in (False, True):
        length = int(lengths[0]) - longer
        some = visitors.filter(pc.equal(pc.utf8_length(visitors["word"]), length)).combine_chunks()
        if not len(some):
            continue
        letters, _, visiting = group_counts(some["word"].combine_chunks())
        own, held, pairs = letters.reshape(len(some), length), 0, []

        def verify() -> None:
            who, at = (np.concatenate(side) for side in zip(*pairs))
            near = one_letter_apart(own[who], spelt[at])
            who, at = who[near], at[near]
            if not longer:  # both words may look for each other: the one with fewer letters of the first uneven group does
                step = inside[at] - visiting[who]
                first = step[np.arange(len(step)), (step != 0).argmax(axis=1)]
                uneven = (own[who] != spelt[at]).argmax(axis=1)
                rows = np.arange(len(who))
                keep = (first > 0) | ((first == 0) & (own[who][rows, uneven] < spelt[at][rows, uneven]))
                who, at = who[keep], at[keep]
            seen = some.take(pa.array(who)), words.take(pa.array(at))
            for one, other in (seen, seen[::-1]):
                found.append(pa.table({"word": one["word"], "n": other["n"], "form": other["word"]}))

        for pair in walk(inside, visiting, np.full(len(some), longer)):
            pairs.append(pair)
            held += len(pair[0])
            if held >= VERIFIED_AT_ONCE:
                verify()
                held, pairs = 0, []
        if pairs:
            verify()
    if not found:
        return empty
    near = pa.concat_tables(found).sort_by([("word", "ascending"), ("n", "descending"), ("form", "ascending")])
    best = near.group_by("word", use_threads=False).aggregate([("form", "count"), ("n", "first"), ("form", "first")])
    return best.rename_columns(["word", "n_near", "n", "form"])


def near_words(words: DataFrame, most: int = SUBTREE_WORDS) -> DataFrame:
    """Words that have near ones: word, n_near, and n and form of the near word written most often, ties by code points."""
    placed = with_paths(words)
    depth = top_levels(placed, most)
    subtree = F.shiftright("path", 4 * (len(GROUPS) - depth)).alias("subtree")
    homes = placed.select("length", subtree, "word", "n", "path").groupBy("length", "subtree")
    found = homes.cogroup(visits(placed, depth).groupBy("length", "subtree")).applyInArrow(
        search_subtree, "word string, n_near long, n long, form string"
    )
    best = F.min(F.struct((-F.col("n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.less")).alias("n"), "best.form")


def spelling_variants(docs: DataFrame, folder: str, more_often: int = MORE_OFTEN) -> DataFrame:
    """Words of all texts with the form each one probably stands for: word, form, root, n, n_near, form_n.

    The form is the near word written most often, if it is written at least `more_often` times as often as the word;
    the root is where the forms of forms lead to, the word itself if it has none.
    """
    spark = docs.sparkSession
    word_counts(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words).select("word", "n_near", F.col("n").alias("form_n"), "form")
    judged = words.join(near, "word", "left")
    known = F.col("form_n") >= F.col("n") * more_often
    judged = judged.withColumns({"form": F.when(known, F.col("form")), "form_n": F.when(known, F.col("form_n")), "n_near": F.coalesce("n_near", F.lit(0))})
    judged.write.parquet(f"{folder}/forms")
    judged = spark.read.parquet(f"{folder}/forms")

    links = judged.where("form is not null").select("word", "form")
    onward = links.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = links.withColumnRenamed("form", "root")
    left = judged.agg(F.max("n")).first()[0] or 0
    while left >= more_often:  # each form is written that much more often, so no chain is longer
        left //= more_often
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
