"""Token ids of a corpus in wavelet-matrix shards.

Every document is encoded with a `tokenizers` vocabulary and closed with an end id. Runs of
documents in ascending doc_id order make up shards. A shard is one `payload`, a self-contained file
image: a wavelet matrix keeps one bit-plane per bit of the ids with a count of ones per block, so a
reader can fetch a token, count an id in a range or find its k-th place from the compressed bytes.
Shards are rows of a Parquet table, so Spark's commit protocol makes their writing safe to retry.

Null texts count as empty and hold the end id alone. An empty table gives no shards. Documents that
share a doc_id stay in one partition and follow each other in the order of their texts. Columns other
than doc_id and text are ignored, whatever their names.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.words import text_slices
from aurum.session import work_folder
from aurum.sources.tables import read_table

END_ID = 2
SHARD_TOKENS = 1 << 21
PARTITION_BYTES = 32 << 20
CACHED_PIECES = 600_000
_BLOCK = 512  # bits between two stored counts of ones
_HEAD = struct.Struct("<4sIQQ")  # magic, number of planes, tokens, documents

SHARD_SCHEMA = "part int, first_doc long, part_start long, n_tokens long, payload binary"
TOKEN_SCHEMA = "doc_id long, part_start long, part int, n_tokens long, ids_crc32 long"


class WaveletMatrix:
    """A sequence of ids as bit-planes, highest bit first; each plane is in the order the one above leaves."""

    def __init__(self, length: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.length, self.planes, self.ones = length, planes, ones
        self.zeros = [length - int(counts[-1]) for counts in ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, ones = [], []
        for level in reversed(range(width)):
            bits = (ids >> ids.dtype.type(level)) & ids.dtype.type(1) != 0
            planes.append(np.packbits(bits, bitorder="little"))
            ones.append(cls._block_counts(planes[-1]))
            ids = ids[np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])]
        return cls(len(ids), planes, ones)

    @staticmethod
    def _block_counts(plane: np.ndarray) -> np.ndarray:
        """Ones before each block, and the total at the end."""
        per_byte = np.bitwise_count(plane)
        starts = np.arange(0, len(plane), _BLOCK // 8)
        counts = np.add.reduceat(per_byte, starts, dtype=np.uint32) if len(plane) else np.zeros(0, np.uint32)
        return np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32)

    def _rank(self, level: int, end: int) -> int:
        """Ones among the first `end` bits of a plane."""
        block, plane = end // _BLOCK, self.planes[level]
        whole = plane[block * _BLOCK // 8 : end // 8]
        total = int(self.ones[level][block]) + int(np.bitwise_count(whole).sum())
        return total + (int(plane[end // 8]) & ((1 << end % 8) - 1)).bit_count() if end % 8 else total

    def _select(self, level: int, bit: int, k: int) -> int:
        """Place of the k-th (from 0) bit of that value in a plane."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) <= k:
                low = middle + 1
            else:
                high = middle
        return low

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at // 8]) >> at % 8 & 1

    def access(self, at: int) -> int:
        """The id at one place."""
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, at), self._rank(level, at)
            value = value << 1 | bit
            at = self.zeros[level] + ones if bit else at - ones
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id within start..end lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs in start..end."""
        first, last = self._range(value, start, self.length if end is None else end)
        return last - first

    def find(self, value: int, k: int = 0) -> int | None:
        """Place of the k-th (from 0) occurrence of an id."""
        first, last = self._range(value, 0, self.length)
        if k >= last - first:
            return None
        at = first + k
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def decode(self) -> np.ndarray:
        """All ids in order: undo each plane's split, lowest bit first."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~bits)] = ids[:zeros]
            above[np.flatnonzero(bits)] = ids[zeros:] | ids.dtype.type(1 << k)
            ids = above
        return ids


def pack_shard(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """File image: head, doc ids, token counts, then for each plane its block counts and its bits."""
    matrix = WaveletMatrix.build(ids)
    parts = [_HEAD.pack(b"WVM1", len(matrix.planes), len(ids), len(doc_ids)), doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes()]
    for ones, plane in zip(matrix.ones, matrix.planes):
        parts += [ones.astype("<u4").tobytes(), plane.tobytes()]
    return b"".join(parts)


def open_shard(payload: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Doc ids, their token counts and the wavelet matrix; the planes are views of the payload."""
    magic, planes, tokens, docs = _HEAD.unpack_from(payload)
    if magic != b"WVM1":
        raise ValueError("not a wavelet-matrix shard")
    at = _HEAD.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, count, at)
        at += out.nbytes
        return out

    doc_ids, lengths = take("<i8", docs), take("<i8", docs)
    blocks = -(-tokens // _BLOCK) + 1
    levels = [(take("<u4", blocks), take("u1", -(-tokens // 8))) for _ in range(planes)]
    return doc_ids, lengths, WaveletMatrix(tokens, [bits for _, bits in levels], [ones for ones, _ in levels])


class PieceCodes(dict):
    """Ids of each piece between splits, found by the library's merges when first asked for."""

    def __init__(self, library):
        super().__init__()
        self.merge = library.model.tokenize
        split = library.pre_tokenizer.pre_tokenize_str
        self.letters = {c: "".join(piece for piece, _ in split(chr(c))) for c in range(256)}

    def __missing__(self, piece: str) -> bytes:
        code = self[piece] = array("I", [token.id for token in self.merge(piece.translate(self.letters))]).tobytes()
        return code


class TextEncoder:
    """Encodes texts exactly as the library does, several times faster on Latin-1 texts.

    For those, lower-casing and splitting follow the vocabulary's rules with plain string methods,
    and pieces met lately (at most `cached`) are not merged again. Other texts go to the library whole.
    """

    # Contractions, runs of letters, single numbers, runs of other signs; white space is dropped.
    pieces = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^ \t-\r\x85\xa00-9a-zªµºß-öø-ÿ²³¹¼½¾]+")

    def __init__(self, vocabulary: str, cached: int = CACHED_PIECES):
        from tokenizers import Tokenizer

        self.library, self.cached = Tokenizer.from_file(vocabulary), cached
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.codes = PieceCodes(self.library)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            plain = False
        else:
            plain = not any(token in text for token in self.special)
        if not plain:
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.codes) > self.cached:
            self.codes.clear()
        return b"".join(map(self.codes.__getitem__, self.pieces.findall(text.lower())))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(vocabulary)


def token_shards(docs: DataFrame, vocabulary: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode whole documents in ascending doc_id order and pack them into shards.

    `part_start` is the number of tokens before a shard within its partition `part`; partitions
    hold ascending ranges of doc_id. A shard ends with the document that reaches `shard_tokens`.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(vocabulary), TaskContext.get().partitionId()
        doc_ids, codes, held, start = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            lengths = np.array([len(code) // 4 for code in codes])
            payload = pack_shard(np.array(doc_ids), lengths, np.frombuffer(b"".join(codes), "<u4"))
            columns = [[part], [doc_ids[0]], [start], [held], [payload]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "first_doc", "part_start", "n_tokens", "payload"])

        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(texts)).to_pylist()
                for doc_id, text in zip(ids, texts.to_pylist()):
                    code = encoder.encode(text or "")
                    doc_ids.append(doc_id)
                    codes.append(code + end)
                    held += len(code) // 4 + 1
                    if held >= shard_tokens:
                        yield flush()
                        start += held
                        doc_ids, codes, held = [], [], 0
        if doc_ids:
            yield flush()

    narrow = docs.select("doc_id", "text")
    size = narrow.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))
    ordered = narrow.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(pack, SHARD_SCHEMA)


def read_tokens(shards: DataFrame) -> DataFrame:
    """Per document of the shards: start among all tokens, token count and checksum of its ids."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, part_start, payload in zip(batch["part"].to_pylist(), batch["part_start"].to_pylist(), batch["payload"]):
                doc_ids, lengths, matrix = open_shard(payload.as_buffer())
                ids, ends = memoryview(matrix.decode().astype("<u4")).cast("B"), np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [doc_ids, starts + part_start, np.full(len(doc_ids), part, np.int32), lengths, np.array(sums, np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["doc_id", "part_start", "part", "n_tokens", "ids_crc32"])

    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"), F.min("first_doc").alias("first_doc"))
    earlier = F.transform(F.filter("parts", lambda p: p["first_doc"] < F.col("one.first_doc")), lambda p: p["n"])
    # One row per partition of the writing job: a bound the job itself sets.
    before = (
        totals.agg(F.collect_list(F.struct("part", "n", "first_doc")).alias("parts"))
        .select("parts", F.explode("parts").alias("one"))
        .select(F.col("one.part").alias("part"), F.aggregate(earlier, F.lit(0).cast("long"), lambda a, b: a + b).alias("before"))
    )
    found = shards.select("part", "part_start", "payload").mapInArrow(unpack, TOKEN_SCHEMA)
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def corpus_token_index(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token shards to the shared work folder and report each document from them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_folder(spark, "token-shards")
    token_shards(read_table(spark, sf_dir, "documents"), vocabulary).write.parquet(folder)
    return read_tokens(spark.read.parquet(folder))
