"""Corpus-wide counting of hashes without a row for each hash.

Documents are dealt out to numbered blocks of about equal size. A block sends
each of its distinct hashes once, packed into one array per bucket of the hash
range; a bucket learns which hashes occur twice or more in the corpus and
answers each block with those it holds. However often a hash occurs, a bucket
gets it at most once from each block, so frequent text makes no task larger.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billforge.session import checkpoint_dir

BLOCK_BYTES = 8 << 20
SENT = "bucket int, block int, once binary, many binary"
ANSWERED = "block int, kind int, hashes binary"


def allow_checkpoints(spark: SparkSession) -> None:
    """Use the shared folder that the session names; only a local session without one gets a folder of its own."""
    if spark.sparkContext.getCheckpointDir() is None:
        local = spark.sparkContext.master.split("[")[0] == "local"
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark, tempfile.mkdtemp(prefix="billforge-") if local and not spark.conf.get("spark.checkpoint.dir", None) else None))


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` from a checkpoint, without the size that Spark estimated for it.

    Spark takes the size of a join for the product of its sides' sizes, and a
    checkpoint keeps that. Where rounds join what earlier rounds made, the number
    gets many times as long each round, until it fills the driver's memory.
    """
    spark, kept = frame.sparkSession, frame.checkpoint()._jdf
    return DataFrame(spark._jsparkSession.createDataFrame(kept.toJavaRDD(), kept.schema()), spark)


def column(name: str):
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as (doc, text), all other columns inside ``doc``: no name can clash with working columns."""
    return docs.select(F.struct(*[column(c) for c in docs.columns if c != text]).alias("doc"), column(text).alias("text"))


def unpacked(frame: DataFrame, results: Iterable[str]) -> DataFrame:
    """The columns of ``doc`` and then ``results``, which replace columns of the same name."""
    results = list(results)
    taken = {r.lower() for r in results}
    names = [c for c in frame.schema["doc"].dataType.names if c.lower() not in taken]
    return frame.select(*[F.col("doc").getField(c).alias(c) for c in names], *results)


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Packed documents with the number of their block, and how many blocks there are."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // block_bytes) + 1
    return docs.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)).cast("int")), n


def schema_of(docs: DataFrame, results: str) -> T.StructType:
    """The type of ``doc`` followed by ``results``, given as DDL."""
    return T.StructType([docs.schema["doc"], *T.StructType.fromDDL(results).fields])


def arrays(col: pa.ChunkedArray) -> list[np.ndarray]:
    """Each binary value as an array of 64-bit hashes."""
    return [np.frombuffer(v.as_buffer(), np.uint64) if v.is_valid else np.zeros(0, np.uint64) for chunk in col.chunks for v in chunk]


def by_bucket(once: np.ndarray, many: np.ndarray, block: int, buckets: int) -> pa.Table:
    """Rows of SENT for two sorted arrays of hashes."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
    rows = [(b, x, y) for b, (x, y) in enumerate(zip(np.split(once, np.searchsorted(once, edges)), np.split(many, np.searchsorted(many, edges)))) if len(x) or len(y)]
    return pa.table({
        "bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block] * len(rows), pa.int32()),
        "once": pa.array([r[1].tobytes() for r in rows], pa.binary()), "many": pa.array([r[2].tobytes() for r in rows], pa.binary())})


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes that occur once, and those that occur more often."""
    hashes = np.sort(hashes)
    if not len(hashes):
        return hashes, hashes
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    alone = np.diff(np.append(first, len(hashes))) == 1
    return hashes[first[alone]], hashes[first[~alone]]


def repeated(sent: DataFrame, kind: int) -> DataFrame:
    """Rows of ANSWERED: for each block, its hashes that occur more than once in the corpus."""

    def answer(table: pa.Table) -> pa.Table:
        once, many = arrays(table["once"]), arrays(table["many"])
        common = np.union1d(distinct(np.concatenate(once + many))[1], np.concatenate(many))
        replies = [np.concatenate((x[np.isin(x, common, assume_unique=True)], y)) for x, y in zip(once, many)]
        at = [i for i, r in enumerate(replies) if len(r)]
        return pa.table({
            "block": table["block"].combine_chunks().take(pa.array(at, pa.int64())).cast(pa.int32()), "kind": pa.array([kind] * len(at), pa.int32()),
            "hashes": pa.array([replies[i].tobytes() for i in at], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(answer, ANSWERED)


def answers(table: pa.Table, kind: int) -> np.ndarray:
    """The sorted hashes of one kind that a block was answered with."""
    found = [h for h, k in zip(arrays(table["hashes"]), table["kind"].to_pylist()) if k == kind]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def with_answers(docs: DataFrame, replies: DataFrame, apply: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """Each block of documents together with what it was answered."""
    return docs.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(apply, schema)
