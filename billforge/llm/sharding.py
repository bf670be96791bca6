"""Shards for records, by weighted rendezvous hashing of their keys.

Every shard draws a number for every key; the highest wins the record. A draw
depends on the key, the shard and its weight only. So a new shard takes records
from all others in proportion to its weight, and no record moves between two
shards whose weights stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import blocks
from billforge.llm.numbering import number_rows

SHARDS = 40


def equal_weights(shards: int) -> dict[int, float]:
    return {shard: 1.0 for shard in range(shards)}


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record with this key, as an int.

    A shard gets records in proportion to its weight; weights are over 0. Keys
    of different types with equal text are the same key; null is a key too.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be a shard, and every weight must be over 0")
    hashed = F.xxhash64(key.cast("string"))

    def draw(shard: Column) -> Column:
        # 52 bits of the hash, strictly between 0 and 1
        uniform = (F.shiftrightunsigned(F.xxhash64(hashed, shard["id"]), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((-shard["weight"] / F.ln(uniform)).alias("score"), shard["id"].alias("id"))

    shards = F.array(*[F.struct(F.lit(int(i)).alias("id"), F.lit(float(w)).alias("weight")) for i, w in sorted(weights.items())])
    return F.array_max(F.transform(shards, draw))["id"]


def assign_shards(records: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the place within it, gapless from 0.

    The shard follows from the key and the weights alone; the slot also depends
    on how the table is split when it is read. Rows with equal or null keys are
    all kept and share a shard. An empty table gives none. Columns of these
    names are replaced. Shards of any size are numbered without moving records.
    """
    rows = records.select(F.struct(*[blocks.column(c) for c in records.columns]).alias("doc"),
                          shard_of(blocks.column(key), weights).alias("shard"))
    numbered = number_rows(rows, "shard").withColumnRenamed("position", "slot")
    return blocks.unpacked(numbered, ["shard", "slot"])


def document_shards(spark: SparkSession, sf_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document by its id, and where one shard more would put it."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    grown = shard_of(F.col("doc_id"), equal_weights(shards + 1))
    return assign_shards(docs, "doc_id", equal_weights(shards)).withColumn("grown_shard", grown)
