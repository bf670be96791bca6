"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billforge.llm.blocks import allow_checkpoints

PIVOTS = 64
BLOCK_ROWS = 2048
SCALE = 1024


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Binary values as rows of a matrix of whole numbers, held as doubles."""
    return np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)])


def _cells(vectors: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Each vector with its nearest pivot and its distance to it, and the pivots.

    Pivots are PIVOTS vectors chosen by the hash of their id.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()
    pivots = np.floor(SCALE * np.array([r[0] for r in chosen], dtype=np.float64).reshape(len(chosen), size))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.floor(SCALE * batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size))
                apart = np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1), 0)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cell": apart.argmin(axis=1).astype(np.int32), "away": np.sqrt(apart.min(axis=1)),
                                                  "vector": pa.array([row.tobytes() for row in x], pa.binary())})

    return vectors.mapInArrow(assign, "vec_id long, cell int, away double, vector binary"), pivots


def _solve(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each block for every query sent to it."""

    def best(own: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        if len(own) and len(asked):
            ids, x = own["vec_id"].to_numpy(), _matrix(own["vector"])
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], x[order]
            for at in range(0, len(asked), 1024):
                part = asked.slice(at, 1024)
                query = part["query_id"].to_numpy()
                scores = np.where(query[:, None] == ids, -np.inf, _matrix(part["vector"]) @ x.T)
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, top, axis=1)
                real = found > -np.inf
                out.append(np.stack([np.repeat(query, real.sum(axis=1)), ids[top[real]], found[real].astype(np.int64)]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(out, axis=1))))

    return data.groupBy("cell", "part").cogroup(queries.groupBy("cell", "part")).applyInArrow(best, "query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, is_query, k: int = 10, vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner products.

    Components count as floor(1024 * x). Rows are grouped by their nearest
    pivot. Queries are answered within their own group first; that, with the
    radius of each group, bounds what any other group can offer, and only groups
    that may hold a better row get the query. Results are exact.

    Returns query_id, rank (from 1), vec_id and score; equal scores rank by the
    smaller vec_id. Rows whose id or vector is null, whose vector has a null or
    non-finite component, or whose vector has another length than most take no
    part. A repeated row is a candidate each time, but a query only once.
    """
    allow_checkpoints(vectors.sparkSession)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")).filter(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    usable = usable.filter(F.size("vector") == size)
    data, pivots = _cells(usable, size)
    data = data.checkpoint()
    groups = data.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()  # one row for each pivot at most
    parts = {g["cell"]: g["n"] // BLOCK_ROWS + 1 for g in groups}
    count = F.coalesce(*[F.when(F.col("cell") == c, F.lit(n)) for c, n in parts.items()], F.lit(1))
    dealt = data.withColumn("part", F.pmod(F.xxhash64("vec_id"), count).cast("int"))
    queries = _cells_of_queries(data, usable).withColumnRenamed("cell", "home")

    def sent(to: dict[int, list[int]]) -> DataFrame:
        """Queries of each group, once for every part of the groups in ``to``."""
        goals = F.coalesce(*[F.when(F.col("home") == h, F.array(*[F.struct(F.lit(c).alias("cell"), F.lit(parts[c]).alias("parts")) for c in cells])) for h, cells in to.items() if cells],
                           F.expr("cast(array() as array<struct<cell:int,parts:int>>)"))
        return queries.withColumn("goal", F.explode(goals)).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("goal.parts") - 1))).select(
            "query_id", "vector", F.col("goal.cell").alias("cell"), "part")

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = _solve(dealt, sent({c: [c] for c in parts}), k).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k).drop("rank").checkpoint()
    known = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    reached = queries.join(known, "query_id", "left").groupBy("home").agg(
        F.min(F.when(F.col("n") >= k, F.col("score")).otherwise(F.lit(-(2**62)))).alias("score"), F.max("away").alias("radius")).collect()
    radius = {g["cell"]: g["radius"] for g in groups}
    far: dict[int, list[int]] = {}
    for r in reached:
        p = pivots[r["home"]]
        bound = {c: p @ pivots[c] + np.linalg.norm(p) * radius[c] + r["radius"] * (np.linalg.norm(pivots[c]) + radius[c]) for c in parts}
        far[r["home"]] = [c for c in parts if c != r["home"] and bound[c] * (1 + 1e-9) + 1 >= r["score"]]
    found = near.unionByName(_solve(dealt, sent(far), k))
    return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _cells_of_queries(data: DataFrame, usable: DataFrame) -> DataFrame:
    """The rows of ``data`` that ask, each id once."""
    asking = usable.filter("asks").select("vec_id").distinct()
    return data.join(asking, "vec_id", "left_semi").dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id").checkpoint()


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector of ``embeddings`` among all others."""
    return top_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))
