"""Remove byte strings that occur more than once in a corpus, found by suffix arrays.

Suffix arrays of single shards miss repeats across shards, and one array of
everything does not fit a task. So three passes share the work:

1. Each string of ``width`` bytes is known by its anchor, the smallest hash of
   the grams inside it. Consecutive strings with one anchor form a segment,
   about one per 150 bytes. Spark compares anchors and segments: an anchor with
   a single segment in the whole corpus settles all its strings at once.
2. Segments that share an anchor but differ are contested. Each block builds
   the suffix array of its contested segments by induced sorting; common
   prefixes of ``width`` bytes or more give its classes of equal strings. One
   digest per class goes out, and Spark finds the classes of several blocks.
3. Each block removes what is covered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import arrays, blocks
from billforge.llm.arrays import U64
from billforge.llm.suffix_arrays import common_prefixes, suffix_array

WIDTH_BYTES = 400
PAIRS = "bucket int, block int, anchors binary, segments binary, more binary"
REPEATED, CONTESTED, STRINGS = 1, 2, 3


class Segments:
    """Segments of some texts: strings start at [start, stop), share ``anchor``, and ``key`` is the hash of all their bytes."""

    def __init__(self, texts: arrays.Texts, width: int):
        gram = max(1, width // 4)
        self.hashes = arrays.Stretches(arrays.SYMBOLS[texts.data])
        grams = self.hashes.fixed(gram)
        least = (grams & U64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)  # hash first, then place
        span, reach = width - gram + 1, 1
        while reach < span:
            step = min(reach, span - reach)
            least, reach = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0], reach + step
        begin, end = texts.offsets[:-1], texts.offsets[1:] - width + 1
        inside = np.zeros(len(least) + 1, np.int64)
        usable = end > begin
        np.add.at(inside, begin[usable], 1)
        np.add.at(inside, end[usable], -1)
        starts = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
        anchors = (least[starts] & U64(0xFFFFFFFF)).astype(np.int64)
        text = np.searchsorted(texts.offsets, starts, side="right")
        new = np.ones(len(starts), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        self.start, self.text = starts[at], text[at]
        self.stop = self.start + np.diff(np.append(at, len(starts)))
        self.anchor = grams[anchors[at]]
        self.key = self.hashes.hashes(self.start, self.stop + width - 1)


def places(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, stop), one range after the other."""
    size = stop - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _pairs(table: pa.Table, width: int, n: int) -> pa.Table:
    """Each distinct pair of anchor and segment of a block, and whether the block has it more than once."""
    found = [(s.anchor, s.key) for s in (Segments(t, width) for t in arrays.slices(table["text"]))]
    anchor, key = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.uint64) for i in (0, 1))
    order = np.lexsort((key, anchor))
    anchor, key = anchor[order], key[order]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1]))[:len(anchor)])
    more = np.diff(np.append(first, len(anchor))) > 1
    anchor, key = anchor[first], key[first]
    cuts = np.searchsorted(anchor, np.array([(b << 64) // n for b in range(1, n)], dtype=np.uint64))
    parts = [(b, *p) for b, p in enumerate(zip(*(np.split(x, cuts) for x in (anchor, key, more)))) if len(p[0])]
    columns = {name: pa.array([p[i].tobytes() for p in parts], pa.binary()) for i, name in ((1, "anchors"), (2, "segments"), (3, "more"))}
    return pa.table({"bucket": pa.array([p[0] for p in parts], pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int32()), **columns})


def _judge(table: pa.Table) -> pa.Table:
    """Tell each block which of its segments occur elsewhere, and which share an anchor with a different one."""
    anchors, keys = blocks.arrays(table["anchors"]), blocks.arrays(table["segments"])
    more = np.concatenate([np.frombuffer(v.as_buffer(), bool) for c in table["more"].chunks for v in c])
    anchor, key = np.concatenate(anchors), np.concatenate(keys)
    order = np.lexsort((key, anchor))
    new_anchor = np.append(True, anchor[order][1:] != anchor[order][:-1])
    new_pair = new_anchor | np.append(True, key[order][1:] != key[order][:-1])
    pair, group = np.cumsum(new_pair) - 1, np.cumsum(new_anchor) - 1
    often = (np.bincount(pair) > 1) | (np.bincount(pair, weights=more[order]) > 0)
    mixed = np.bincount(group, weights=new_pair) > 1
    state = np.empty((2, len(order)), bool)
    state[0, order], state[1, order] = often[pair], mixed[group]
    rows, at = [], 0
    for block, own in zip(table["block"].to_pylist(), keys):
        for kind, flags in zip((REPEATED, CONTESTED), state[:, at:at + len(own)]):
            if flags.any():
                rows.append((block, kind, own[flags].tobytes()))
        at += len(own)
    return pa.table({"block": pa.array([r[0] for r in rows], pa.int32()), "kind": pa.array([r[1] for r in rows], pa.int32()), "hashes": pa.array([r[2] for r in rows], pa.binary())})


def _contested(table: pa.Table, replies: pa.Table, width: int, n: int) -> pa.Table:
    """One digest for each class of equal strings in the contested segments of a block."""
    repeated, contested = blocks.answers(replies, REPEATED), blocks.answers(replies, CONTESTED)
    text, sure, digests, seen = [], [], [], np.zeros(0, np.uint64)
    for part in arrays.slices(table["text"]) if len(contested) else ():
        s = Segments(part, width)
        keys, first = np.unique(s.key, return_index=True)
        pick = np.sort(first[arrays.within(keys, contested) & ~arrays.within(keys, seen)])
        seen = np.union1d(seen, s.key[pick])
        if not len(pick):
            continue
        start, stop, often = s.start[pick], s.stop[pick], arrays.within(s.key[pick], repeated)
        joined = np.append((start[1:] == stop[:-1]) & (s.text[pick][1:] == s.text[pick][:-1]), False)
        tail = np.where(joined, 0, width)  # after its last string a region has width - 1 bytes more, and a mark
        at = places(start, stop + tail)
        symbols = part.data[np.minimum(at, len(part.data) - 1)].astype(np.int16) + np.int16(2)
        ends = np.cumsum(stop - start + tail)
        symbols[ends[~joined] - 1] = 1
        begins = np.repeat(np.tile([True, False], len(pick)), np.stack([stop - start, tail], axis=1).ravel())
        text.append(symbols)
        sure.append(np.where(begins, np.repeat(often, stop - start + tail), False))
        digest = np.zeros(len(at), np.uint64)
        digest[begins] = s.hashes.fixed(width)[at[begins]]
        digests.append((digest, begins))
    if not text:
        return blocks.by_bucket(seen, seen, 0, n)
    symbols = np.append(np.concatenate(text), np.int16(0))
    sure, digest, begins = np.concatenate(sure), *(np.concatenate([d[i] for d in digests]) for i in (0, 1))
    array = suffix_array(symbols)
    kind = np.cumsum(common_prefixes(symbols, array)[array] < width) - 1
    real = np.append(begins, False)[array]
    array, kind = array[real], kind[real]
    _, first, kind, count = np.unique(kind, return_index=True, return_inverse=True, return_counts=True)
    often = (count > 1) | (np.bincount(kind, weights=sure[array]) > 0)
    digest = digest[array[first]]
    return blocks.by_bucket(np.sort(digest[~often]), np.sort(digest[often]), table["block"][0].as_py(), n)


def _remove(table: pa.Table, replies: pa.Table, width: int, as_bytes: bool) -> pa.Table:
    repeated, contested, strings = (blocks.answers(replies, kind) for kind in (REPEATED, CONTESTED, STRINGS))
    kept, counts = [], []
    for part in arrays.slices(table["text"]):
        s = Segments(part, width)
        whole = arrays.within(s.key, repeated)
        open_ = arrays.within(s.key, contested) & ~whole
        single = places(s.start[open_], s.stop[open_])
        single = single[arrays.within(s.hashes.fixed(width)[single], strings)] if len(single) else single
        gone = arrays.covered(len(part.data), np.append(s.start[whole], single), np.append((s.stop - s.start)[whole] + width - 1, np.full(len(single), width)))
        start, end = arrays.runs(gone, part.offsets)
        total = np.append(0, np.cumsum(gone))[part.offsets]
        bounds = np.searchsorted(start, part.offsets)
        counts.append(np.stack([np.diff(part.offsets), np.diff(total), np.diff(bounds)]))
        left = part.data[~gone].tobytes()
        edges = part.offsets - total
        kept += [left[a:b] for a, b in zip(edges[:-1], edges[1:])]
    n_bytes, n_removed, n_spans = np.concatenate(counts, axis=1) if counts else np.zeros((3, 0), np.int64)
    text = pa.array(kept, pa.binary()) if as_bytes else pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())
    return pa.table({"doc": table["doc"], "text": text, "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans})


def remove_repeated_strings(docs: DataFrame, width: int = WIDTH_BYTES, text: str = "text", as_bytes: bool = False) -> DataFrame:
    """Drop each byte that lies in a string of ``width`` bytes occurring elsewhere.

    Texts are UTF-8 bytes, matches stay within one text, all copies go (the
    first included), and strings are judged on the texts as given.

    Returns the columns of ``docs`` with ``text`` replaced by what is left, and
    n_bytes, n_removed and n_spans (maximal removed runs). Characters cut in
    two are dropped from the text; ``as_bytes`` returns the exact bytes
    instead. A null text counts as empty. Repeated rows count as repeated
    texts. An empty table gives an empty result.
    """
    parts, n = blocks.in_blocks(blocks.packed(docs, text))
    pairs = parts.groupBy("block").applyInArrow(lambda t: _pairs(t, width, n), PAIRS)
    judged = pairs.groupBy("bucket").applyInArrow(_judge, blocks.ANSWERED)
    sent = blocks.with_answers(parts, judged, lambda t, r: _contested(t, r, width, n) if len(t) else blocks.by_bucket(*(np.zeros(0, np.uint64),) * 2, 0, n), blocks.SENT)
    replies = judged.unionByName(blocks.repeated(sent, STRINGS))
    out = blocks.with_answers(parts, replies, lambda t, r: _remove(t, r, width, as_bytes), blocks.schema_of(parts, f"text {'binary' if as_bytes else 'string'}, n_bytes long, n_removed long, n_spans long"))
    return blocks.unpacked(out, ["text", "n_bytes", "n_removed", "n_spans"])


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What string removal does to each document of ``documents``, with a digest of the bytes it keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs, as_bytes=True).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
