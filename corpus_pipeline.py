"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept. All but the last return the
columns of the documents table, with the text as the stage leaves it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import blocks, near_dedup, packing, personal_data, quality, suffix_dedup


def _like(docs: DataFrame, result: DataFrame) -> DataFrame:
    """``result`` with the columns of ``docs``, and n_chars counted anew."""
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*[blocks.column(c) for c in docs.columns])


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that do not mostly repeat themselves."""
    return quality.score_repetition(docs).filter("kept").select(*[blocks.column(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.group_near_copies(docs).filter("is_first").select(*[blocks.column(c) for c in docs.columns])


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long byte strings that several places of the corpus share."""
    return _like(docs, suffix_dedup.remove_repeated_strings(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put marks in place of personal data and secrets."""
    return _like(docs, personal_data.redact(personal_data.find_personal_data(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and lay them out in full sequences."""
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("quality_rules", drop_repetitive),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``. Results between stages go to the folder for checkpoints."""
    blocks.allow_checkpoints(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).checkpoint()
    return STAGES[-1][1](spark, docs, sf_dir)
