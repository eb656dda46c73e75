"""Links between similar items, from keys that similar items tend to share.

Both similarity joins hand over (item, key) rows and a way to compare items. Items that share a key form a
group; groups with the same members are one. Large groups are cut into blocks of bounded size and compared
block against block, so no task holds a whole group and no row stands for a pair. A pair in several groups
is counted in one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 256
BLOCK_VALUES = 2_000_000

Similar = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shared_groups(keys: DataFrame) -> DataFrame:
    """Distinct groups of two or more items with a common key: item, group.

    `keys` has item and key. A group is named by the number and the hashes of its members.
    """
    members = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("item")), F.sum(F.hash("item").cast("long")))
    named = keys.groupBy("key").agg(F.count("*").alias("members"), members.alias("group")).where("members > 1").select("key", "group")
    return keys.join(named, "key").select("item", "group").distinct()


def count_links(items: DataFrame, groups: DataFrame, similar: Similar) -> DataFrame:
    """Compare all items of each group: item, links, root.

    `items` has item, weight (how many rows it stands for) and values (an array). `similar` gets the
    values of some items on end and their offsets, and returns a matrix of which are similar. `links` sums
    the weights of an item's partners; `root` is the smallest item it is linked with in some comparison.
    Items without links have no row.
    """
    loaded = items.join(groups.groupBy("item").agg(F.collect_set("group").alias("groups")), "item")
    members = loaded.withColumn("group", F.explode("groups"))
    sizes = members.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ITEMS, F.sum(F.size("values")) / BLOCK_VALUES)).cast("int").alias("blocks")
    )
    own, other = F.col("block"), F.col("other")
    placed = (
        members.join(sizes, "group")
        .withColumn("block", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "block", "item", "weight", "groups", "values")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # rows of the last pair of blocks, which the next batch may go on with
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])]).combine_chunks()
            keys = np.stack([table[name].to_numpy() for name in ("group", "low", "high")])
            cuts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
            if len(cuts) > 1:
                yield from _linked(table, cuts, similar)
            rest = table.slice(cuts[-1])
        if rest is not None and len(rest):
            yield from _linked(rest, np.array([0, len(rest)]), similar)

    blocks = placed.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    return blocks.mapInArrow(compare, "item long, links long, root long")


def _linked(table: pa.Table, cuts: np.ndarray, similar: Similar) -> Iterator[pa.RecordBatch]:
    """Compare the rows between two cuts with each other: item, links, root."""
    item, weight, block, group = (table[name].to_numpy() for name in ("item", "weight", "block", "group"))
    values, groups = ((column.offsets.to_numpy(), column) for column in (table[name].combine_chunks() for name in ("values", "groups")))
    flat_values, flat_groups = (column.flatten().to_numpy(zero_copy_only=False) for _, column in (values, groups))
    value_offsets, group_offsets = values[0] - values[0][0], groups[0] - groups[0][0]
    found: tuple[list, list, list] = [], [], []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        offsets = value_offsets[a : b + 1]
        linked = similar(flat_values[offsets[0] : offsets[-1]], offsets - offsets[0])
        np.fill_diagonal(linked, False)
        if (other := block[a:b, None] != block[None, a:b]).any():  # two blocks; each is compared with itself elsewhere
            linked &= other
        some = linked.any(axis=1)
        if not some.any():
            continue
        names = group_offsets[a : b + 1]
        counted = linked & ~_share_smaller(flat_groups[names[0] : names[-1]], np.diff(names), group[a])
        root, before = item[a:b], None
        while before is None or (root != before).any():
            before, root = root, np.minimum(root, np.where(linked, root[None, :], root[:, None]).min(axis=1))
        for column, part in zip(found, (item[a:b], counted @ weight[a:b], root)):
            column.append(part[some])
    if found[0]:
        yield pa.record_batch([pa.array(np.concatenate(column)) for column in found], names=["item", "links", "root"])


def _share_smaller(names: np.ndarray, counts: np.ndarray, group: int) -> np.ndarray:
    """Which items have a group in common whose name comes before this one."""
    before = names < group
    owner = np.repeat(np.arange(len(counts)), counts)[before]
    seen, column = np.unique(names[before], return_inverse=True)
    table = np.zeros((len(counts), len(seen)), np.float32)
    table[owner, column] = 1
    return table @ table.T > 0


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest item reachable from each linked item: item, component.

    `edges` has item and root. Two steps take turns until nothing changes: every item's larger neighbours
    are linked with its smallest one, then every item's smaller neighbours and itself are. Each round is
    written to `folder`, which cuts the lineage and survives lost executors.
    """
    session, number, before = edges.sparkSession, 0, None
    current = edges.where("item != root").select(F.greatest("item", "root").alias("a"), F.least("item", "root").alias("b")).distinct()
    while True:
        current.write.parquet(f"{folder}/{number}")
        current = session.read.parquet(f"{folder}/{number}")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            return current.select(F.col("a").alias("item"), F.col("b").alias("component"))
        before, number = state, number + 1
        both = current.unionAll(current.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a")
        current = smaller.select("a", F.col("m").alias("b")).unionAll(smaller.where("b != m").select("b", "m")).distinct()
