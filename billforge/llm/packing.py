"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billforge.llm import arrays, blocks
from billforge.llm.bpe import byte_symbols, has_late_letters

VOCABULARY = "byte_bpe_50k.json"
SEPARATOR = 2
CAPACITY = 1024
GROUP_DOCS = 4096  # documents packed together
#: How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Ids of the tokenizers library. Texts without special tokens and young letters take a faster library."""

    def __init__(self, path: str):
        self.library = tokenizers.Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        to_byte = {s: i for i, s in enumerate(byte_symbols())}
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in self.library.get_vocab(with_added_tokens=False).items()}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        plain = not any(map(text.__contains__, self.special)) and not has_late_letters(text)
        return np.array(self.fast.encode_ordinary(text) if plain else self.library.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def cut_to_pieces(docs: DataFrame, capacity: int = CAPACITY, path: str | None = None, text: str = "text", with_tokens: bool = False) -> DataFrame:
    """Tokenise documents, end each with SEPARATOR, and cut those longer than ``capacity``.

    A cut document gives pieces of exactly ``capacity`` tokens; only its first
    may be shorter. ``path`` is a byte-level vocabulary file, by default
    VOCABULARY in the folder that TOKENIZER_DIR names.

    Returns, per piece, the columns of ``docs`` without ``text``, and piece
    (from 0), start (tokens of the document before it), length, ids_crc32 and,
    if asked for, tokens (little-endian unsigned 32-bit ids). A null or empty
    text is one piece that holds the separator only.
    """
    parts = blocks.packed(docs, text).withColumn("row", F.monotonically_increasing_id())
    results = "piece int, start long, length long, ids_crc32 long" + ", tokens binary" * with_tokens
    schema = blocks.schema_of(parts, "row long, " + results)
    last = np.array([SEPARATOR], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            for part in arrays.slices(batch.column("text")):
                at, rows, data = [], [], part.data.tobytes()
                for i, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:]), part.first):
                    ids = known.encode(data[a:b].decode("utf-8", "replace")).tobytes() + last
                    size = len(ids) // 4
                    edges = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                    for k, (x, y) in enumerate(zip(edges, edges[1:])):
                        at.append(i)
                        rows.append((k, x, y - x, zlib.crc32(ids[4 * x:4 * y]), ids[4 * x:4 * y]))
                own = batch.take(pa.array(at, pa.int64()))
                columns = [pa.array(c, f) for c, f in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([own.column("doc"), own.column("row"), *columns[:4 + with_tokens]], names=schema.names)

    return parts.mapInArrow(run, schema)


class Bins:
    """A packing that local search improves.

    Moves shift length from an underfull bin to a fuller one: one item moves
    over, or one or two items change places with a shorter one. Each makes the
    sum of squared fills larger, so the search ends, and bins run empty.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bin = np.empty(len(lengths), np.int64)
        free: list[tuple[int, int]] = []  # (room, bin), the tightest fit first
        count = 0
        for item in np.argsort(-lengths, kind="stable").tolist():
            size = int(lengths[item])
            at = bisect_left(free, (size, -1))
            if at < len(free):
                room, number = free.pop(at)
            else:
                room, number, count = capacity, count, count + 1
            self.bin[item] = number
            if room > size:
                insort(free, (room - size, number))
        self.fill = np.bincount(self.bin, weights=lengths, minlength=count).astype(np.int64)

    def search(self) -> None:
        least = -(-int(self.lengths.sum()) // self.capacity)
        stuck = np.zeros(len(self.fill), bool)
        while np.count_nonzero(self.fill) > least:
            fills = np.where(stuck | (self.fill == 0), self.capacity, self.fill)
            source = int(fills.argmin())
            if fills[source] == self.capacity:
                break
            while self.fill[source] and self._improve(source):
                stuck[:] = False
            stuck[source] = self.fill[source] > 0

    def _improve(self, source: int) -> bool:
        """Make the move from ``source`` that fills another bin most; false if there is none."""
        own = np.flatnonzero(self.bin == source)
        room = self.capacity - self.fill
        able = (room > 0) & (self.fill >= self.fill[source])
        able[source] = False
        others, targets = np.flatnonzero(able[self.bin]), np.flatnonzero(able)
        if not len(others):
            return False
        shorter, space = self.lengths[others], room[self.bin[others]]
        given = [(i,) for i in own.tolist()] + [(a, b) for k, a in enumerate(own.tolist()) for b in own[k + 1:].tolist()]
        best, move = 0, None
        for items in given:
            size = int(self.lengths[list(items)].sum())
            if len(items) == 1 and best < size <= space.max():
                fits = targets[room[targets] >= size]
                best, move = size, (items, None, fits[room[fits].argmin()])
            gain = size - shorter
            gain[gain > space] = 0
            if gain.max(initial=0) > best:
                other = others[gain.argmax()]
                best, move = int(gain.max()), (items, other, self.bin[other])
        if move is None:
            return False
        items, other, target = move
        self.bin[list(items)] = target
        if other is not None:
            self.bin[other] = source
        self.fill[target] += best
        self.fill[source] -= best
        return True


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Assign pieces with a ``length`` of at most ``capacity`` to sequences, without gaps.

    Pieces are dealt evenly to ``groups``; each group is packed by itself, which
    costs less than one sequence per group. Returns the columns of ``pieces``
    and sequence_id and offset (its place in the sequence).
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("group", T.LongType()), *T.StructType.fromDDL("sequence_id long, offset long").fields])

    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        number = np.empty(len(lengths), np.int64)
        full = lengths == capacity
        bins = Bins(lengths[~full], capacity)
        bins.search()
        number[~full] = bins.bin
        number[full] = len(bins.fill) + np.arange(full.sum())
        order = np.argsort(number, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.append(True, number[order][1:] != number[order][:-1])
        offset = np.empty(len(lengths), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        return table.append_column("sequence_id", pa.array((table["group"][0].as_py() << 32) + number)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, path: str | None = None, text: str = "text", with_tokens: bool = False) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    See :func:`cut_to_pieces` for the pieces; each row also gets sequence_id and
    offset. Every document row is packed, repeated rows and null texts included.
    An empty table gives an empty result.
    """
    groups = docs.count() // GROUP_DOCS + 1
    packed = pack(cut_to_pieces(docs, capacity, path, text, with_tokens), groups, capacity)
    return blocks.unpacked(packed, ["piece", "start", "length", "ids_crc32", *["tokens"] * with_tokens, "sequence_id", "offset"])


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document of ``documents`` lies in the packed sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
