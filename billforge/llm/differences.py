"""Find the similar texts in large groups whose members are all somewhat alike.

In such a group any two texts share most shingles, so comparing all that share one
takes work with the square of the group. What tells them apart is how each differs
from the usual: shingles it has more, and usual ones it lacks. Two texts that are
similar, but not both close to the usual, must have differences in common, and the
first of them in a fixed order, rare ones first, stands early in both lists. So only
texts that meet there are compared. Nothing is lost by this; see ``meeting_pairs``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.llm import arrays
from billforge.llm.arrays import U64

#: Of texts sharing 80 % of their shingles, at most this part of both lies in one only.
UNSHARED = 1 / 9
#: The most differences of a similar text that can come before the first common one, as a part of its shingles.
EARLY = 1 / 4
POSTINGS_EACH = 1 << 16  # about as many in each bucket
PAIRS_AT_ONCE = 1 << 20
POSTING = np.dtype([("key", "<u8"), ("id", "<i8"), ("least", "<i8"), ("at", "<i4"), ("d", "<i4"), ("n", "<i4")])
USUAL = "sketch long, sampled int, shingles binary, counts binary"


def usual(sketch: int, lists: list[np.ndarray]) -> pa.Table:
    """Shingles that several of some sampled texts have, and how many have each."""
    found, counts = np.unique(np.concatenate(lists), return_counts=True)
    some = counts > 1
    return pa.table({"sketch": pa.array([sketch], pa.int64()), "sampled": pa.array([len(lists)], pa.int32()),
                     "shingles": pa.array([found[some].tobytes()], pa.binary()), "counts": pa.array([counts[some].astype(np.int32).tobytes()], pa.binary())})


def differences(own: np.ndarray, shingles: np.ndarray, counts: np.ndarray, sampled: int) -> np.ndarray:
    """What a text has more or less than the usual, rare differences first; the order of any two is the same for all texts."""
    expected = counts * 2 > sampled
    own = np.sort(own)
    at = np.minimum(np.searchsorted(shingles, own), max(len(shingles) - 1, 0))
    known = shingles[at] == own if len(shingles) else np.zeros(len(own), bool)
    more = ~known
    more[known] = ~expected[at[known]]
    lacks = expected & ~arrays.within(shingles, own)
    seen = np.zeros(len(own), np.int64)
    seen[known] = counts[at[known]]
    found = np.concatenate((own[more], shingles[lacks]))
    return found[np.lexsort((found, np.concatenate((seen[more], sampled - counts[lacks]))))]


def meeting_pairs(postings: np.ndarray) -> np.ndarray:
    """Pairs of texts of different components that may be similar, by the differences they share.

    Let x and y have dx and dy differences, c of them in common. Then dx + dy - 2c
    shingles are in one text only, which must be UNSHARED of both at most. If the
    first common difference is at place i of x and j of y, c is at most dx - i and dy - j.
    """
    _, rank = np.unique(postings["key"], return_inverse=True)
    place = rank.astype(np.int64) << 32 | postings["d"]
    order = np.argsort(place, kind="stable")
    p, place = postings[order], place[order]
    # The one with fewer differences looks for those with more, but not too many.
    most = np.maximum(p["d"] - 2 * p["at"].astype(np.int64) + (p["n"] * EARLY).astype(np.int64) + 1, -1)
    stop = np.searchsorted(place, (place >> 32 << 32) + np.minimum(most, 2**31), side="right")
    size = np.maximum(stop - np.arange(len(p)) - 1, 0)
    total, found, first = np.append(0, np.cumsum(size)), [np.zeros((0, 2), np.int64)], 0
    while first < len(p):
        last = max(first + 1, int(np.searchsorted(total, total[first] + PAIRS_AT_ONCE, side="right")) - 1)
        few = size[first:last]
        i = np.repeat(np.arange(first, last), few)
        j = i + 1 + np.arange(len(i)) - np.repeat(total[first:last] - total[first], few)
        x, y = p[i], p[j]
        unshared = (x["n"] + y["n"].astype(np.int64)) * UNSHARED + 1e-6
        may = (x["least"] != y["least"]) & (x["d"] + y["d"] - 2 * np.minimum(x["d"] - x["at"], y["d"] - y["at"]) <= unshared)
        found.append(np.unique(np.sort(np.stack((x["id"][may], y["id"][may]), axis=1), axis=1), axis=0))
        first = last
    return np.unique(np.concatenate(found), axis=0)


def differing(members: DataFrame, samples: DataFrame, salted: Callable[[DataFrame], DataFrame], texts: DataFrame,
              shingles: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """The differences of each text in its groups: ``members`` with ``d``, how many, and ``early``, those that count.

    ``members`` has sketch, salt, b and n, the number of its shingles; ``samples`` the sketch and id of some texts of each group.
    """
    bases = samples.join(texts.hint("merge"), "id").select("sketch", "text").groupBy("sketch").applyInArrow(
        lambda t: usual(t["sketch"][0].as_py(), list(shingles(t["text"]))), USUAL)
    own = members.join(salted(bases).hint("merge"), ["sketch", "salt"]).join(texts.withColumnRenamed("id", "b").hint("merge"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usuals = zip(*(batch.column(c) for c in ("shingles", "counts", "sampled")))
            found = [differences(mine, np.frombuffer(s.as_buffer(), np.uint64), np.frombuffer(c.as_buffer(), np.int32), k.as_py())
                     for mine, (s, c, k) in zip(shingles(batch.column("text")), usuals)]
            early = [f[:int(n * EARLY) + 2].tobytes() for f, n in zip(found, batch.column("n").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("sketch", "b", "least", "n")), pa.array([len(f) for f in found], pa.int32()), pa.array(early, pa.binary())],
                                             names=["sketch", "b", "least", "n", "d", "early"])

    return own.select("sketch", "b", "least", "n", "text", "sampled", "shingles", "counts").mapInArrow(
        compare, "sketch long, b long, least long, n long, d int, early binary")


def pairs(differing: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of texts of one group that meet by their differences.

    Differences are dealt out by their hash, packed into one row for each bucket, so a large group is spread over all tasks.
    """
    buckets = int((differing.agg(F.sum(F.octet_length("early"))).first()[0] or 0) // 8 // POSTINGS_EACH) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column("early")]
            sizes = np.array([len(x) for x in lists], np.int64)
            if not sizes.sum():
                continue
            out = np.zeros(sizes.sum(), POSTING)
            groups = np.repeat(arrays.mix(batch.column("sketch").to_numpy().view(np.uint64)), sizes)
            out["key"] = arrays.mix(np.concatenate(lists) ^ groups)
            out["at"] = np.arange(len(out)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            for field, column in (("id", "b"), ("least", "least"), ("d", "d"), ("n", "n")):
                out[field] = np.repeat(batch.column(column).to_numpy(), sizes)
            bucket = (out["key"] % U64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            at, first = np.unique(bucket[order], return_index=True)
            parts = np.split(out[order], first[1:])
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["bucket", "postings"])

    def meet(table: pa.Table) -> pa.Table:
        found = meeting_pairs(np.concatenate([np.frombuffer(v.as_buffer(), POSTING) for v in table["postings"]]))
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return differing.select("sketch", "b", "least", "n", "d", "early").mapInArrow(deal, "bucket long, postings binary").groupBy("bucket").applyInArrow(meet, "a long, b long").distinct()
