"""Group documents that are copies of each other up to small edits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import arrays, blocks, differences
from billforge.llm.arrays import U64

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches of a text, and shingles in each.
SKETCHES, SAMPLED = 16, 3
#: Texts meet where two sketches of the same set of four agree. A single one is too
#: little: three shingles of one frequent passage make it equal in all its texts.
#: Texts of just the least similarity miss each other in 8 of 1,000 cases, those of
#: a similarity of 0.85 in less than 1.
MEETINGS = [(i, j) for first in range(0, SKETCHES, 4) for i, j in combinations(range(first, first + 4), 2)]
#: Texts of the least similarity have fewer than this many sketches in common in
#: about 2 of 1,000 cases. Only pairs with as many are compared in full.
IN_COMMON = 3
#: Bits of a text's outline, and how many of them are equal in texts of the least
#: similarity, but for 2 of 1,000 cases. Texts like two copies that each differ from
#: their original by just too much have as many in 2 of 100 cases.
OUTLINE_BITS, OUTLINE_EQUAL = 512, 441
OUTLINE = [f"part{i}" for i in range(OUTLINE_BITS // 64)]
#: Bits of a text that tell whether the number of its shingles in each of as many bins is odd.
ODD_BITS = 1024
SALTS = 8
SHARED_BY = 64  # pairs that use one copy of a text
PAIRS_AT_ONCE = 64  # whose shingles are in memory together
OFTEN = 16  # places of a shingle in one text from which they are kept as one number
LARGE = 64  # texts of a sketch from which they are compared by their differences from the usual text
SAMPLE = 32  # texts of a sketch that tell what is usual
MORE_HEADS = 32  # times as many texts of a sketch are compared with the others in each further round


def _labelled(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of some texts, made different where one repeats in a text, and the bounds of each text."""
    found = arrays.words(texts)
    at, hashes = arrays.windows(found, SHINGLE_WORDS)
    bounds = np.searchsorted(at, found.bounds)
    keys = arrays.mix(hashes ^ arrays.mix(np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))))
    ordered = np.sort(keys)
    again = np.flatnonzero(arrays.within(keys, ordered[1:][ordered[1:] == ordered[:-1]]))
    order = again[np.argsort(keys[again], kind="stable")]
    first = np.append(True, keys[order][1:] != keys[order][:-1])[:len(order)]
    hashes[order] += U64(0x9E3779B97F4A7C15) * (np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))).astype(np.uint64)
    return hashes, bounds


def outlines(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """OUTLINE_BITS bits of each text, a row of 64-bit numbers each, that tell how many shingles two texts share.

    Shingles are dealt to as many bins as there are bits. Each bin gives one bit of
    the smallest shingle in it, 0 if it is empty.
    """
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    drawn = np.sort(owner << U64(43) | arrays.mix(hashes, SKETCHES + 1) >> U64(21))  # text, bin (9 bits), the rest
    bins = drawn >> U64(34)
    least = np.flatnonzero(np.append(True, bins[1:] != bins[:-1])[:len(bins)])
    ones = bins[least[arrays.mix(drawn[least] & U64(2**43 - 1)) & U64(1) == 1]]
    at, first = np.unique(ones >> U64(6), return_index=True)
    out = np.zeros((len(bounds) - 1) * len(OUTLINE), np.uint64)
    if len(at):
        out[at.astype(np.int64)] = np.add.reduceat(U64(1) << (ones & U64(63)), first)
    return out.reshape(-1, len(OUTLINE))


def odd_bins(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """ODD_BITS bits of each text, a row of 64-bit numbers each: at least as many shingles are in only one of two texts as bits differ."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    bins, count = np.unique(owner * U64(ODD_BITS) + arrays.mix(hashes, SKETCHES + 2) % U64(ODD_BITS), return_counts=True)
    ones = bins[count % 2 == 1]
    at, first = np.unique(ones >> U64(6), return_index=True)
    out = np.zeros((len(bounds) - 1) * (ODD_BITS // 64), np.uint64)
    if len(at):
        out[at.astype(np.int64)] = np.add.reduceat(U64(1) << (ones & U64(63)), first)
    return out.reshape(-1, ODD_BITS // 64)


def sketches(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order MinHash of some texts, a row of SKETCHES numbers each, which texts have one, how many shingles, their outlines and odd bins.

    For each random order of all shingles, the smallest SAMPLED ones of a text
    are taken and hashed in the order in which the text has them.
    """
    hashes, bounds = _labelled(texts)
    sizes = np.diff(bounds)
    some = np.flatnonzero(sizes)
    starts, sizes = bounds[:-1][some], sizes[some]
    out = np.zeros((len(some), SKETCHES), np.uint64)
    for k in range(SKETCHES if len(some) else 0):
        order = arrays.mix(hashes, k + 1)
        places = np.full((len(some), SAMPLED), len(hashes), np.int64)
        for i in range(SAMPLED):
            least = np.minimum.reduceat(order, starts)
            hit = np.flatnonzero(order == np.repeat(least, sizes))
            owner = np.searchsorted(starts, hit, side="right") - 1
            more = least[owner] != U64(2**64 - 1)  # a short text runs out of shingles
            places[owner[more], i] = hit[more]
            order[hit] = U64(2**64 - 1)
        places.sort(axis=1)
        for i in range(SAMPLED):
            out[:, k] = arrays.mix(out[:, k] * U64(31) + np.append(hashes, U64(0))[places[:, i]], k)
    return out, some, sizes, outlines(hashes, bounds)[some], odd_bins(hashes, bounds)[some]


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles of two texts in an order-keeping alignment, over all their shingles; 0 if under ``least``.

    An alignment good enough cannot stray further from the diagonal than its
    unmatched shingles allow, which gives the band. Bits of one number stand for
    the places of ``a`` inside the band; each shingle of ``b`` updates them all at
    once, and the number moves along with it. Equal beginnings and ends are
    matched beforehand.
    """
    total, need = len(a) + len(b), least / (1 + least) * (len(a) + len(b)) - 1e-9
    band, most = max(len(a), len(b)) - int(need) + 1, min(len(a), len(b))
    if most < need:
        return 0.0
    differ = np.flatnonzero(a[:most] != b[:most])
    head = int(differ[0]) if len(differ) else most
    differ = np.flatnonzero(a[len(a) - most + head:][::-1] != b[len(b) - most + head:][::-1])
    tail = int(differ[0]) if len(differ) else most - head
    a, b = (x[head:len(x) - tail].tolist() for x in (a, b))
    common = head + tail
    if common + sum((Counter(a) & Counter(b)).values()) < need:
        return 0.0
    places: dict[int, list[int]] = {}
    for i, shingle in enumerate(a):
        places.setdefault(shingle, []).append(i)
    often = {shingle: sum(1 << i for i in at) for shingle, at in places.items() if len(at) > OFTEN}
    low, state, width = 0, (1 << band) - 1, 2 * band + 1
    for j, shingle in enumerate(b):
        if j > band:  # the lowest place leaves the band for good
            common += 1 - (state & 1)
            state, low = state >> 1, low + 1
        state |= 1 << j + band - low
        if shingle in often:
            match = often[shingle] >> low & (1 << j + band - low + 1) - 1
        else:
            match = sum(1 << i - low for i in places.get(shingle, ()) if low <= i <= j + band)
        if match:
            kept = state & match
            state = (state + kept | state - kept) & (1 << width) - 1
    inside = max(0, min(len(a) - low, width))
    common += inside - (state & (1 << inside) - 1).bit_count()
    found = common / (total - common)
    return found if found >= least - 1e-9 else 0.0


def _alike(x: Column, y: Column) -> Column:
    """Whether two texts may be similar, by their ``mark``: a byte of each sketch and the number of shingles."""
    common = F.lit(SKETCHES)
    for half in ("left", "right"):
        bits = x[half].bitwiseXOR(y[half])
        for shift in (4, 2, 1):  # the lowest bit of each byte tells whether any was set
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        common = common - F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return (common >= F.lit(IN_COMMON)) & (F.least(x["n"], y["n"]) >= F.greatest(x["n"], y["n"]) * F.lit(SIMILARITY - 1e-9))


def _outlined_alike(x: Column, y: Column) -> Column:
    """Whether two texts may be similar, by their outlines."""
    return sum((F.bit_count(x[part].bitwiseXOR(y[part])) for part in OUTLINE), F.lit(0)) <= F.lit(OUTLINE_BITS - OUTLINE_EQUAL)


def _near_enough(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The pairs without those whose texts differ in too many odd bins to be similar."""
    for side in ("a", "b"):
        pairs = pairs.join(sketched.select(F.col("b").alias(side), F.col("odd").alias(f"odd_{side}"), F.col("mark.n").alias(f"n_{side}")).hint("merge"), side)
    apart = F.aggregate(F.zip_with("odd_a", "odd_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    return pairs.filter(apart <= (F.col("n_a") + F.col("n_b")) * F.lit(differences.UNSHARED) + F.lit(1e-6)).select("a", "b")


def _both_close(x: Column, y: Column) -> Column:
    """Whether two texts may be similar without a common difference from the usual text. True if those are not known."""
    return F.coalesce(x["d"] + y["d"] <= (x["mark"]["n"] + y["mark"]["n"]) * F.lit(differences.UNSHARED) + F.lit(1e-6), F.lit(True))


def _differing(known: DataFrame, texts: DataFrame) -> DataFrame | None:
    """How the texts of large groups in several components differ from the usual; None if there is no such group."""
    parts = known.groupBy("sketch", F.pmod(F.xxhash64("b"), F.lit(SAMPLE)).alias("part")).agg(
        F.max(F.struct("degree", "b")).alias("head"), F.min("least").alias("low"), F.max("least").alias("high"), F.count("*").alias("n"))
    samples = parts.groupBy("sketch").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"), F.collect_list("head.b").alias("ids")).filter(
        F.expr("low < high") & (F.col("n") > LARGE)).select("sketch", F.explode("ids").alias("id")).checkpoint()
    if samples.isEmpty():
        return None

    def shingles(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        for part in arrays.slices(column):
            hashes, bounds = _labelled(part)
            yield from np.split(hashes, bounds[1:-1])

    members = known.select("sketch", "salt", "b", "least", F.col("mark.n").alias("n"))
    return differences.differing(members, samples, _salted, texts, shingles).checkpoint()


def _ends(members: DataFrame) -> DataFrame:
    """The smallest and the largest text (``low``, ``high``) of each sketch that several texts share, once for each salt."""
    text = F.struct("b", "mark")
    ends = members.groupBy("sketch").agg(F.min(text).alias("low"), F.max(text).alias("high"), F.count("*").alias("n")).filter("low.b < high.b")
    return _salted(ends)


def _salted(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("salt", F.explode(F.array(*[F.lit(i).cast("long") for i in range(SALTS)])))


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of the texts a and b."""
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar enough. A text of many pairs is copied, so that no task gets them all.

    Joins here and in the rounds below are merge joins, which take no memory of the driver.
    """
    uses = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    copies = uses.groupBy("id").agg((F.count("*") / SHARED_BY).cast("int").alias("last")).checkpoint()
    shared = texts.join(copies, "id").select("id", F.explode(F.sequence(F.lit(0), "last")).alias("copy"), "text")
    numbers = copies.filter("last > 0")
    dealt = pairs
    for side in ("a", "b"):
        other = "b" if side == "a" else "a"
        own = numbers.select(F.col("id").alias(side), F.col("last").alias(f"last_{side}"))
        dealt = dealt.join(own.hint("merge"), side, "left").withColumn(f"copy_{side}", F.pmod(F.xxhash64(other), F.coalesce(f"last_{side}", F.lit(0)) + 1).cast("int")).drop(f"last_{side}")
    for side in ("a", "b"):
        dealt = dealt.join(shared.select(F.col("id").alias(side), F.col("copy").alias(f"copy_{side}"), F.col("text").alias(f"text_{side}")).hint("merge"), [side, f"copy_{side}"])

    def shingles(column: pa.Array) -> Iterator[np.ndarray]:
        for part in arrays.slices(column):
            found = arrays.words(part)
            at, hashes = arrays.windows(found, SHINGLE_WORDS)
            yield from np.split(hashes, np.searchsorted(at, found.bounds[1:-1]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PAIRS_AT_ONCE):
                few = batch.slice(first, PAIRS_AT_ONCE)
                near = [similarity(x, y) > 0 for x, y in zip(shingles(few.column("text_a")), shingles(few.column("text_b")))]
                yield few.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return dealt.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest member (``least``) of the component of each ``id`` that has links (a, b), and how many it has (``degree``).

    Each round every member takes the least label of its neighbours, until none
    changes. Rounds are checkpointed, so the plan stays short.
    """
    both = links.union(links.select("b", "a")).toDF("id", "neighbour").checkpoint()
    labels = both.groupBy("id").agg(F.min("neighbour").alias("least"), F.count("*").alias("degree")).select("id", "degree", F.least("id", "least").alias("least"), F.lit(True).alias("changed")).checkpoint()
    while not labels.filter("changed").isEmpty():
        near = both.join(labels.select(F.col("id").alias("neighbour"), "least").hint("merge"), "neighbour").groupBy("id").agg(F.min("least").alias("near"))
        labels = labels.join(near.hint("merge"), "id").select("id", "degree", F.least("least", "near").alias("least"), (F.col("near") < F.col("least")).alias("changed")).checkpoint()
    return labels.select("id", "least", "degree")


def _linked(sketched: DataFrame, texts: DataFrame) -> DataFrame:
    """The components of all similar texts that meet (``sketch`` below stands for two that agree, see MEETINGS).

    Texts are compared in full only if they have more sketches in common and are
    about as long; see ``_alike``. Pairs that fail this are not even listed.

    First all texts with one sketch are compared with the smallest and the
    largest of them. Then, as long as the others lie in several components, some
    of them are compared with all that lie in another component than their own,
    and are done. Those with the most links go first: the original of many
    copies links them all, though the copies may differ too much from each
    other. Each round takes more of them, until every two texts with a common
    sketch have been compared or are in one component. Components are found anew
    only after a round with many links; older ones just cause more comparisons.
    In these rounds outlines tell apart texts that are not quite similar.

    In a large group of copies that all differ too much from each other this would
    still compare every two. There, after the first such round, only texts that
    differ from the usual text in the same way are compared (see ``differences``),
    and the rounds go on with texts that are both so close to it that they need not.
    """
    members = sketched.select("b", "mark", F.explode("meetings").alias("sketch")).withColumn("salt", F.pmod("b", F.lit(SALTS)))
    met = members.join(_ends(members), ["sketch", "salt"])
    likely = F.filter(F.array("low", "high"), lambda end: (end["b"] != F.col("b")) & _alike(end["mark"], F.col("mark")))
    tested = _near_enough(_pairs(met.select("b", F.explode(likely).alias("end")).select(F.col("end.b").alias("a"), "b")), sketched).checkpoint()
    links = blocks.checkpointed(_verified(tested, texts))
    kept = ["sketch", "salt", "b", "mark", "outline", "d"]
    left = blocks.checkpointed(met.filter("n > 3 and b <> low.b and b <> high.b").join(sketched.select("b", "outline", F.lit(None).cast("int").alias("d")).hint("merge"), "b").select(*kept))
    labels, heads_each, late = components(links), 1, False

    def labelled() -> DataFrame:
        return left.join(labels.withColumnRenamed("id", "b").hint("merge"), "b", "left").select(*kept, F.coalesce("least", "b").alias("least"), F.coalesce("degree", F.lit(0)).alias("degree"))

    while True:
        if heads_each == MORE_HEADS and (differing := _differing(labelled(), texts)) is not None:
            pairs = _near_enough(differences.pairs(differing), sketched).join(tested.hint("merge"), ["a", "b"], "left_anti").checkpoint()
            links, tested = links.union(blocks.checkpointed(_verified(pairs, texts))), tested.union(pairs)
            labels, late = components(links), False
            close = differing.select("sketch", "b", F.col("d").alias("found"))
            left = blocks.checkpointed(left.join(close.hint("merge"), ["sketch", "b"], "left").withColumn("d", F.col("found")).filter(
                F.col("d").isNull() | (F.col("d") <= F.col("mark.n") * F.lit(differences.EARLY))).select(*kept))
        known = labelled()
        heads = known.groupBy("sketch", F.pmod(F.xxhash64("b"), F.lit(heads_each)).alias("part")).agg(
            F.max(F.struct("degree", "b", "least", "mark", "outline", "d")).alias("head"), F.min("least").alias("low"), F.max("least").alias("high"))
        heads = heads.groupBy("sketch").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.collect_list("head").alias("heads")).filter("low < high").select("sketch", "heads").checkpoint()
        if heads.isEmpty():
            return components(links) if late else labels
        met = known.join(_salted(heads).hint("merge"), ["sketch", "salt"])
        if heads_each == 1:  # only texts that are left can be compared from here on
            texts = texts.join(met.select(F.col("b").alias("id")).distinct(), "id", "left_semi").checkpoint()
        likely = F.filter("heads", lambda head: (head["least"] != F.col("least")) & _alike(head["mark"], F.col("mark")) & _outlined_alike(head["outline"], F.col("outline")) & _both_close(head, F.struct("mark", "d")))
        across = met.select("b", F.explode(likely).alias("head")).select(F.col("head.b").alias("a"), "b")
        pairs = _near_enough(_pairs(across), sketched).join(tested.hint("merge"), ["a", "b"], "left_anti").checkpoint()
        left = blocks.checkpointed(met.filter(~F.exists("heads", lambda h: h["b"] == F.col("b"))).select(*kept))
        new = blocks.checkpointed(_verified(pairs, texts))
        tested = tested.union(pairs)
        if found := new.count():
            links, late = links.union(new), True
            if found * 20 >= pairs.count():
                labels, late = components(links), False
        heads_each *= MORE_HEADS


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the group of near copies that each document belongs to.

    Two texts are linked if an alignment shows that, of all their five-word
    shingles, they share 80 % or more in the same order; equal texts are linked
    too. Groups are the connected components. Candidates come from Order
    MinHash, so nothing compares all texts.

    Returns the columns of ``docs`` and class_id, the smallest ``key`` of the
    group, and is_first, true for exactly one row of each group. A text that is
    null or without words is alone in its group. Texts under five words are
    linked only if equal. Repeated rows are copies of each other.
    """
    blocks.allow_checkpoints(docs.sparkSession)
    numbered = blocks.packed(docs, text).withColumn("row", F.monotonically_increasing_id())
    numbered = numbered.withColumn("id", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("text")))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch.column("text")):
                found, some, sizes, bits, odd = sketches(part)
                marks = np.ascontiguousarray(found.astype(np.uint8)).view(np.int64)
                ids = batch.column("id").slice(part.first, len(part.offsets) - 1).take(pa.array(some, pa.int64()))
                keys = np.ascontiguousarray(np.stack([arrays.mix(found[:, i] * U64(31) + found[:, j], k) for k, (i, j) in enumerate(MEETINGS)], axis=1))
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * len(MEETINGS)), pa.array(keys.ravel().view(np.int64)))
                mark = pa.StructArray.from_arrays([pa.array(marks[:, 0]), pa.array(marks[:, 1]), pa.array(sizes.astype(np.int64))], names=["left", "right", "n"])
                outline = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column).view(np.int64)) for column in bits.T], names=OUTLINE)
                odds = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * odd.shape[1]), pa.array(odd.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, values, mark, outline, odds], names=["b", "meetings", "mark", "outline", "odd"])

    fields = ", ".join(f"{part}: long" for part in OUTLINE)
    sketched = numbered.filter("id is not null").select("id", "text").mapInArrow(sketch, f"b long, meetings array<long>, mark struct<left: long, right: long, n: long>, outline struct<{fields}>, odd array<long>").dropDuplicates(["b"]).checkpoint()
    texts = numbered.filter("id is not null").groupBy("id").agg(F.first("text").alias("text"))
    labels = _linked(sketched, texts).select("id", "least")
    first = F.min(F.struct(F.col("doc").getField(key).alias("key"), "row")).alias("first")
    copies = numbered.filter("id is not null").groupBy("id").agg(first, F.count("*").alias("n")).join(labels, "id", "left").withColumn("least", F.coalesce("least", "id")).checkpoint()
    classes = copies.groupBy("least").agg(F.min("first").alias("top"), F.sum("n").alias("size")).filter("size > 1").checkpoint()
    known = copies.select("id", "least").join(classes, "least").select("id", "top").checkpoint()
    out = numbered.join(known, "id", "left")
    alone = F.col("top").isNull()
    return blocks.unpacked(out.withColumn("class_id", F.when(alone, F.col("doc").getField(key)).otherwise(F.col("top.key"))).withColumn(
        "is_first", alone | (F.col("row") == F.col("top.row"))), ["text", "class_id", "is_first"])


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of each document of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return group_near_copies(docs).select("doc_id", "class_id", "is_first")
