"""SentencePiece BPE encoding and decoding from a table of merge-type prefixes.

Encoding a text by merges leaves, for every prefix of it, one possible last piece. An automaton finds
the vocabulary pieces that end at each place; the last piece of a prefix is the one whose left
neighbour (the last piece of the prefix before it) stays apart from it when the two are merged alone.
One pass fills the table and the ids are read off it backwards, so time is linear in the text's length.

Null and empty texts have no ids and decode to an empty text. Columns other than doc_id and text are
ignored, whatever their names; repeated rows stay repeated.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.words import text_slices
from aurum.sources.tables import read_table

SPACE = "▁"
CACHED_CHUNKS = 400_000
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"


class WordCodes(dict):
    """Ids of each word between single spaces, found when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        code = self[word] = self.encode(" " + word)
        return code


class PieceCodec:
    """Encoder and decoder of one model without text normalisation.

    No piece goes on after a word with the next space or joins Latin letters to other signs, so texts
    are cut there; words and chunks met lately are remembered (at most `cached` of each).
    """

    chunks = re.compile(f" *[{LATIN}]+| *[^ {LATIN}]+| +")

    def __init__(self, model: str, cached: int = CACHED_CHUNKS):
        import ahocorasick
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=model)
        self.rank: dict[str, tuple[float, int]] = {}
        self.surface: list[bytes] = []
        self.byte_ids = [0] * 256
        self.cached, self.known, self.words = cached, {}, WordCodes(self._encode_run)
        self.apart: dict[int, bool] = {}
        for number in range(library.get_piece_size()):
            piece = library.id_to_piece(number)
            if library.is_byte(number):
                self.byte_ids[int(piece[1:-1], 16)] = number
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(number) or library.is_unknown(number):
                self.surface.append(b"")
            else:
                self.rank[piece] = (-library.get_score(number), number)
                self.surface.append(piece.replace(SPACE, " ").encode())
        if any(len(self.chunks.findall(piece.replace(SPACE, " "))) > 1 for piece in self.rank):
            raise ValueError("pieces of this model run across words or kinds of letters")
        self.names = {number: piece for piece, (_, number) in self.rank.items()}
        self.alphabet = {piece for piece in self.rank if len(piece) == 1}
        self.ends = ahocorasick.Automaton()
        for piece, (_, number) in self.rank.items():
            if self.merge(piece) == [piece]:  # others never come out of merging
                self.ends.add_word(piece, (len(piece) - 1, number))
        self.ends.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by the definition: best score first, leftmost among equals."""
        parts, after = list(text), list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        queue = [(self.rank[pair][0], i, pair) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.rank]
        heapify(queue)
        while queue:
            _, i, pair = heappop(queue)
            j = after[i]
            if j >= len(parts) or not parts[i] or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j], after[i] = pair, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and (longer := parts[left] + parts[right]) in self.rank:
                    heappush(queue, (self.rank[longer][0], left, longer))
        return [part for part in parts if part]

    def _stay_apart(self, left: int, right: int) -> bool:
        return self.merge(self.names[left] + self.names[right]) == [self.names[left], self.names[right]]

    def _prefix_table(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        last, starts = [-1] * len(text), [0] * len(text)  # of the prefix that ends with each character
        apart = self.apart
        for end, (reach, piece) in self.ends.iter(text):
            if last[end] < 0:
                start = end - reach
                if start:
                    left = last[start - 1]
                    key = left << 32 | piece
                    if key not in apart:
                        apart[key] = self._stay_apart(left, piece)
                    if not apart[key]:
                        continue
                last[end], starts[end] = piece, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at - 1])
            at = starts[at - 1]
        return ids[::-1]

    def _by_definition(self, text: str) -> list[int]:
        return [self.rank[piece][1] for piece in self.merge(text)]

    def _encode_chunk(self, chunk: str) -> bytes:
        pieces = self._by_definition if chunk.startswith("  ") else self._prefix_table  # runs of spaces tie in score
        chunk = chunk.replace(" ", SPACE)
        if self.alphabet.issuperset(chunk):
            return array("I", pieces(chunk)).tobytes()
        ids, at = array("I"), 0
        for i in [i for i, c in enumerate(chunk) if c not in self.alphabet] + [len(chunk)]:
            if i > at:
                ids.extend(pieces(chunk[at:i]))
            if i < len(chunk):
                ids.extend(self.byte_ids[b] for b in chunk[i].encode())
            at = i + 1
        return ids.tobytes()

    def _encode_run(self, run: str) -> bytes:
        """Ids of a text that begins with a space, chunk by chunk."""
        codes = []
        for chunk in self.chunks.findall(run):
            code = self.known.get(chunk)
            if code is None:
                code = self.known[chunk] = self._encode_chunk(chunk)
            codes.append(code)
        return b"".join(codes)

    def encode(self, text: str) -> array:
        """Ids of a whole text."""
        if not text:
            return array("I")
        for cache in (self.words, self.known, self.apart):
            if len(cache) > self.cached:
                cache.clear()
        text = text.replace(SPACE, " ")
        if text[0] == " " or text[-1] == " " or "  " in text:
            return array("I", self._encode_run(" " + text))
        return array("I", b"".join(map(self.words.__getitem__, text.split(" "))))

    def decode(self, ids: array) -> str:
        """The text of a list of ids; the space set before the first word goes."""
        text = b"".join(map(self.surface.__getitem__, ids))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(model: str) -> PieceCodec:
    """One codec per Python worker, kept between tasks."""
    return PieceCodec(model)


def _lists(codes: list[array]) -> pa.ListArray:
    ends = array("i", [0])
    for code in codes:
        ends.append(ends[-1] + len(code))
    flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(codes))])
    return pa.ListArray.from_arrays(pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)]), flat)


def encode_documents(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """Ids of every document: doc_id, ids; with `decode` also `decoded`, the text read back from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                codes = [codec.encode(text or "") for text in texts.to_pylist()]
                columns = {"doc_id": batch.column("doc_id").slice(at, len(texts)), "ids": _lists(codes)}
                if decode:
                    columns["decoded"] = pa.array([codec.decode(code) for code in codes], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>" + ", decoded string" * decode)


def piece_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_documents(read_table(spark, sf_dir, "documents"), model, decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
