"""Conversations that share their first turns, as a trie.

Identical conversations are collapsed into one weighted sequence first, and all
later steps handle distinct sequences only. A node of the trie is a sequence of
first turns; its counts are sums over the weighted sequences that start with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.llm import blocks

WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)   # the node without turns
PREFIX = "conv_id bigint, depth bigint, node binary, parent binary, words bigint, is_last boolean"
IDS_A_CHUNK = 10_000


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each turn's prefix by a hash of its parent's name and the turn. Turns come
    in order, conversation by conversation; nothing but the last name is kept."""
    node = ROOT
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        nodes, parents = [], []
        for depth, turn in zip(columns["depth"].to_pylist(), columns["digest"].to_pylist()):
            parents.append(ROOT if depth == 1 else node)
            node = hashlib.blake2b(parents[-1] + turn, digest_size=16).digest()
            nodes.append(node)
        yield pa.RecordBatch.from_arrays(
            [columns["conv_id"], columns["depth"], pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), columns["words"], columns["is_last"]],
            names=["conv_id", "depth", "node", "parent", "words", "is_last"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn, as PREFIX: the prefix that ends with it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    lean = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role"), digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    one = Window.partitionBy("conv_id")
    numbered = lean.withColumns({"depth": F.row_number().over(one.orderBy(*order)).cast("long"), "n": F.count("*").over(one)})
    ordered = numbered.select("conv_id", "depth", "digest", "words", (F.col("depth") == F.col("n")).alias("is_last"))
    return ordered.sortWithinPartitions("conv_id", "depth").mapInArrow(_chained, PREFIX)


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's chunks of ids, joined by commas. Chunks come in order, node by node."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                state.update(b",")
            else:
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256()
            state.update(ids.encode())
        yield _hashes(done)
    if state is not None:
        yield _hashes([(node, state.hexdigest())])


def _hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def _end_lists(ends: DataFrame) -> DataFrame:
    """The hash of the ids that end at each node. Ids are joined by ranges first, so that
    a list of any length passes through a task as a stream of short texts."""
    chunks = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_A_CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
            .mapInArrow(_hashed_lists, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversations, one row for each distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; other columns play no part.
    Turns are ordered by ``turn``, null first; equal ones by role and then by a
    hash, so repeated rows are repeated turns. Null role and text are empty; rows
    without conv_id are left out. ``conversations`` may name more conv_ids, which
    have no turns. Without any conversation there is no node, not even the root.

    conv_id: smallest member, which names the node together with ``depth``;
    parent_conv_id: the same of its parent; n_convs: members, that is
    conversations that start so; n_children; n_leaves: nodes below it, or itself,
    without children; saved_tokens: words that need not be computed again where
    members share this node or one below it; ends_sha256: hash of the ascending,
    comma-joined ids of conversations that end here.
    """
    blocks.allow_checkpoints(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    ends = prefixes.where("is_last").select("conv_id", "node")
    if conversations is not None:
        turnless = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where(F.col("conv_id").isNotNull()).distinct()
        ends = ends.unionByName(turnless.join(ends, "conv_id", "left_anti").withColumn("node", F.lit(ROOT)))

    # One weighted sequence, named by its smallest member, for all identical conversations.
    # Those that are no proper prefix of another are the leaves.
    weighted = ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    continued = prefixes.select(F.col("parent").alias("node")).distinct()
    leaves = weighted.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = weighted.join(leaves, "conv_id", "left").select("conv_id", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf")).checkpoint()
    steps = prefixes.drop("is_last").join(sequences, "conv_id")
    starts = sequences.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
                              F.lit(0).cast("long").alias("words"), "weight", "leaf")
    steps = steps.unionByName(starts).checkpoint()
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.max("words").alias("words")).checkpoint()

    # Each node's saving is booked once, on the sequence that names it. What a sequence
    # has booked from some depth on lies below every node that it passes up to there.
    booked = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    onwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = (steps.select("conv_id", "depth", "node").join(booked, ["conv_id", "depth"], "left")
             .withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(onwards)))
    saved = below.groupBy("node").agg(F.sum("saved").alias("saved_tokens"))
    children = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(saved, "node").join(children, "node", "left").join(_end_lists(ends), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
