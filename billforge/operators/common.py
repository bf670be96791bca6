"""Patterns shared by the operators.

- ``first_per_key``: the first row per key in a total order. Unlike
  ``dropDuplicates`` it keeps a defined row, and ``row_number() == 1`` lets
  Spark insert a partial group limit before the shuffle, so a hot key is cut
  down map-side.
- ``top_k``: the first ``k`` rows per group, with the same partial limit.
- ``running_total``: an inclusive running sum per key that never holds a whole
  key in one task (see its docstring).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Cols = Sequence[str | Column]


def distinct_rows(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Collapse export retries: rows equal in ``key`` are exact copies, keep one.

    Needed for the tables exported with retries (request log, purchases,
    entitlements, usage readings). Catalogue, feed, subscription, invoice,
    outbox and upstream-call ids are unique as the export guarantees, so the
    jobs do not pay a shuffle to deduplicate them; ``audit_keys`` reports any
    breach."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def first_per_key(df: DataFrame, keys: Cols, order: Cols) -> DataFrame:
    """The first row of each key group under ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def number_within(df: DataFrame, keys: Cols, order: Cols, out: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def top_k(df: DataFrame, keys: Cols, order: Cols, k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows per group; ``out`` numbers them from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def running_total(df: DataFrame, keys: Sequence[str], ts: str, value: str,
                  tiebreak: Sequence[str] = (), bucket: str = "HOUR",
                  out: str = "running", keep: Column | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` per ``keys`` in ``(ts, *tiebreak)`` order.

    A plain window over ``keys`` sends a whole key to one task, which fails
    when one key holds a large share of the rows. Here the window is split by
    time bucket: each (key, bucket) sums its own rows in order, and the total
    of all earlier buckets of the key is added as an offset. The rows are
    shuffled once, by (key, bucket); bucket totals come from that same
    partitioning, and the offsets from a window over one row per key and
    bucket. ``keep`` filters the rows that are returned.
    """
    bcol = "_bucket"
    df = df.withColumn(bcol, F.date_trunc(bucket, F.col(ts)))
    within = (Window.partitionBy(*keys, bcol).orderBy(ts, *tiebreak)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*keys, bcol)
    df = df.withColumn("_in_bucket", F.sum(value).over(within)).withColumn("_bucket_sum", F.sum(value).over(whole))
    per_bucket = df.groupBy(*keys, bcol).agg(F.first("_bucket_sum").alias("_bucket_sum"))
    # With no keys this window sees one row per time bucket, never the data rows.
    before = Window.partitionBy(*keys).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, bcol, F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_offset"))
    if keep is not None:
        df = df.where(keep)
    return (df.join(offsets, [*keys, bcol])
            .withColumn(out, F.col("_offset") + F.col("_in_bucket"))
            .drop(bcol, "_offset", "_in_bucket", "_bucket_sum"))


def lit_ts(value) -> Column:
    """A timestamp literal from a datetime or ISO text (read as UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value.replace("Z", "")))
    return F.lit(value).cast("timestamp")


def global_rank(df: DataFrame, order: Sequence[str], ts: str, out: str = "rank",
                bucket: str = "HOUR") -> DataFrame:
    """Number all rows from 1 in ``order`` (whose first column is the instant
    ``ts``) without a single-partition window: a running count split by time
    bucket."""
    counted = running_total(df.withColumn("_one", F.lit(1)), [], ts, "_one",
                            tiebreak=[c for c in order if c != ts], bucket=bucket, out=out)
    return counted.drop("_one").withColumn(out, F.col(out).cast("bigint"))


def broadcast_if_small(df: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """Broadcast ``df`` if the optimizer puts its size at ``max_bytes`` or less;
    beyond that the join stays a shuffle join. The estimate comes from the
    present files, runs no job and is made anew for every plan."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if size <= max_bytes else df


def stable_id(*parts: Column | str, namespace: str = "") -> Column:
    """A UUID-shaped id derived from natural keys, so a retried task or a rerun
    produces the same id."""
    cols = [F.coalesce(p if isinstance(p, Column) else F.col(p), F.lit("\u0000")).cast("string")
            for p in parts]
    h = F.sha2(F.concat_ws("\u0001", F.lit(namespace), *cols), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a checkpoint folder configured (``spark.checkpoint.dir``, a shared
    folder on a cluster) the rows are written there and lineage is cut, so a
    lost executor does not recompute the whole chain. Without one, the rows
    are persisted in memory and on disk and lost partitions are recomputed.
    """
    from pyspark import StorageLevel
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
