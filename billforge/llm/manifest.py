"""Merkle manifest of a dataset: one digest for all of it, and a proof for each row.

Rows are leaves of one tree for each group, in key order. Up to ``FANOUT``
consecutive nodes are the children of one parent, whose digest is the SHA-256
of theirs; the roots of the groups are the leaves of a last tree, whose root
stands for the dataset. With a row's path, anyone who holds the root can tell
whether that row is as it was, without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.llm import blocks
from billforge.llm.numbering import number_rows

FANOUT = 8
SLOTS = [f"child{k}" for k in range(FANOUT)]


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value as text."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parents(nodes: DataFrame, *collected: Column) -> DataFrame:
    """Spread the children of each parent over ``SLOTS`` and hash them. ``nodes``
    has tree, position, group_size and digest. A tree of one node is complete
    and keeps its digest."""
    slot = F.col("position") % FANOUT
    spread = nodes.groupBy("tree", F.expr(f"position div {FANOUT}").alias("position")).agg(
        F.max("group_size").alias("n_nodes"), *collected,
        *[F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(SLOTS)])
    return spread.withColumns({
        "digest": F.when(F.col("n_nodes") == 1, F.col(SLOTS[0])).otherwise(F.sha2(F.concat_ws("", *SLOTS), 256)),
        "group_size": F.ceil(F.col("n_nodes") / FANOUT)}).checkpoint()


def _climb(leaves: DataFrame, *collected: Column) -> list[DataFrame]:
    """The parents of every level, the lowest first; the last has one row for each tree."""
    levels = [_parents(leaves, *collected)]
    while (levels[-1].agg(F.max("group_size")).first()[0] or 1) > 1:
        levels.append(_parents(levels[-1]))
    return levels


def _step(slot: Column) -> Column:
    """The path from a child to its parent: the digests before and after its own column."""
    def others(keep) -> Column:
        return F.concat_ws("", *[F.when(keep(F.lit(k), slot), F.col(name)) for k, name in enumerate(SLOTS)])
    step = F.array(F.struct(others(lambda k, own: k < own).alias("left"), others(lambda k, own: k > own).alias("right")))
    return F.when(F.col("n_nodes") == 1, F.slice(step, 1, 0)).otherwise(step)


def _descend(levels: list[DataFrame], tops: DataFrame, children: str) -> DataFrame:
    """Rows of ``children``, an array in the lowest level, each with its path to the
    root. ``tops`` has tree, path and ``above``, which all rows of the tree get."""
    paths = tops.withColumn("position", F.lit(0).cast("long"))
    for level in reversed(levels[1:]):
        slots = F.array(*[F.when(F.col(name).isNotNull(), F.lit(k)) for k, name in enumerate(SLOTS)])
        paths = (level.join(paths, ["tree", "position"]).withColumn("slot", F.explode(F.array_compact(slots)))
                 .select("tree", (F.col("position") * FANOUT + F.col("slot")).alias("position"),
                         F.concat(_step(F.col("slot")), F.col("path")).alias("path"), "above"))
    lowest = levels[0].join(paths, ["tree", "position"]).withColumn("child", F.explode(children))
    return lowest.select("tree", "child.*", F.concat(_step(F.col("child.slot")), F.col("path")).alias("path"), "above")


def build_manifest(rows: DataFrame, key: str, group: str) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` and ``path``.

    ``rows`` have a column ``leaf`` with their digest, see ``row_digest``. Leaves
    of a group follow ``key`` (null first), equal keys their digest; groups follow
    their name in bytes (null first). Repeated rows are leaves of their own. An
    empty table gives no rows. ``path`` holds the siblings level by level, as
    {left, right}; see ``folded_root``. Columns of these names are replaced. All
    columns are carried along, so leave out long texts.
    """
    blocks.allow_checkpoints(rows.sparkSession)
    name = blocks.column(group).cast("string")
    leaves = rows.select(
        F.struct(*[blocks.column(c) for c in rows.columns]).alias("doc"), F.col("leaf").alias("digest"), blocks.column(key).alias("key"),
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"), F.monotonically_increasing_id().alias("nth"))
    order = ["key", "digest", "nth"]   # equal rows may change places, so their number may split them
    leaves = number_rows(leaves.repartitionByRange("tree", *order), "tree", order)
    grouped = _climb(leaves, F.collect_list(F.struct((F.col("position") % FANOUT).alias("slot"), "doc")).alias("rows"))

    subroots = grouped[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = number_rows(subroots.repartitionByRange("name"), "tree", ["name"])
    total = _climb(subroots, F.collect_list(
        F.struct((F.col("position") % FANOUT).alias("slot"), F.col("digest").alias("subroot"), "name")).alias("groups"))
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    tops = _descend(total, total[-1].select("tree", no_steps.alias("path"), F.col("digest").alias("above")), "groups")
    tops = tops.select(F.col("name").alias("tree"), "path", F.struct("subroot", F.col("above").alias("root")).alias("above"))
    return blocks.unpacked(_descend(grouped, tops, "rows").select("doc", "above.*", "path"), ["subroot", "root", "path"])
