"""Exactly-once micro-batch outputs on plain files.

Each micro-batch writes all its output tables under ``<out>/batch=<id>/`` and
then a ``_PUBLISHED`` marker. Readers take only published batches, and a batch
reads state only from batches before it, so a batch replayed after a restart
rewrites exactly what it wrote the first time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from billforge.session import checkpoint_dir
from billforge.sources.sinks import MARKER, _hadoop_fs


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a streaming job, under the session's shared
    checkpoint folder (``spark.checkpoint.dir``)."""
    master = spark.sparkContext.master
    fallback = None
    if master.startswith("local"):
        import tempfile
        fallback = tempfile.mkdtemp(prefix="billforge-")
    base = checkpoint_dir(spark, fallback)
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def published_batches(spark: SparkSession, out_dir: str, before: int | None = None,
                      having: str | None = None) -> list[int]:
    fs, root = _hadoop_fs(spark, out_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            bid = int(name.split("=", 1)[1])
            folder = status.getPath().toString()
            if (before is None or bid < before) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKER}")) \
                    and (having is None or fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{having}"))):
                ids.append(bid)
    return sorted(ids)


def read_batches(spark: SparkSession, out_dir: str, table: str, schema, before: int | None = None,
                 last_only: bool = False) -> DataFrame:
    """The union of ``table`` over published batches (optionally only those
    before ``before``, or only the newest one)."""
    ids = published_batches(spark, out_dir, before, having=table if last_only else None)
    if last_only and ids:
        ids = ids[-1:]
    paths = [f"{out_dir}/batch={i}/{table}" for i in ids]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_batch(spark: SparkSession, out_dir: str, batch_id: int, outputs: dict[str, DataFrame]) -> None:
    folder = f"{out_dir}/batch={batch_id}"
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    fs, marker = _hadoop_fs(spark, f"{folder}/{MARKER}")
    fs.create(marker, True).close()


STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_available(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    State lies in RocksDB on the executors' disks and is saved with the
    checkpoint as changes, so it may outgrow memory. A stream takes the setting
    when it starts; the session keeps its own."""
    conf, own = stream.sparkSession.conf, stream.sparkSession.conf.get(STATE_STORE[0], None)
    conf.set(*STATE_STORE)
    try:
        q = (stream.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE[0], own) if own else conf.unset(STATE_STORE[0])
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
