"""Remove passages that occur more than once in a corpus, word by word."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import arrays, blocks

WINDOW_WORDS = 35


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """Drop each word that lies in a window of ``window`` words occurring elsewhere.

    Every window gets a Rabin-Karp hash; Spark counts the hashes over all
    documents; repeated windows that overlap or touch merge into one removal
    interval. All copies go, the first included, and windows are judged on the
    texts as given. Words are runs of bytes other than ASCII white space.

    Returns the columns of ``docs`` with ``text`` replaced by the kept words
    joined by one space, and n_words, n_removed and n_passages (intervals).
    A null or empty text has no words and becomes empty. Repeated rows count
    as repeated texts. An empty table gives an empty result.
    """
    parts, n = blocks.in_blocks(blocks.packed(docs, text))

    def send(table: pa.Table) -> pa.Table:
        hashes = [arrays.windows(arrays.words(t), window)[1] for t in arrays.slices(table["text"])]
        once, many = blocks.distinct(np.concatenate(hashes)) if hashes else (np.zeros(0, np.uint64),) * 2
        return blocks.by_bucket(once, many, table["block"][0].as_py(), n)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        common, kept, counts = blocks.answers(replies, 0), [], []
        for part in arrays.slices(table["text"]):
            found = arrays.words(part)
            at, hashes = arrays.windows(found, window)
            gone = arrays.covered(len(found.hash), at[arrays.within(hashes, common)], window)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            firsts = found.bounds[:-1][np.diff(found.bounds) > 0]
            begins[firsts] = gone[firsts]
            sums = [np.concatenate(([0], np.cumsum(x)))[found.bounds] for x in (gone, begins)]
            counts.append(np.stack([np.diff(found.bounds), np.diff(sums[0]), np.diff(sums[1])]))
            data = part.data.tobytes()
            for i, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
                own = data[a:b].split()
                kept.append(b" ".join(compress(own, ~gone[found.bounds[i]:found.bounds[i + 1]]) if counts[-1][1, i] else own))
        n_words, n_removed, n_passages = np.concatenate(counts, axis=1) if counts else np.zeros((3, 0), np.int64)
        return pa.table({"doc": table["doc"], "text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": n_words, "n_removed": n_removed, "n_passages": n_passages})

    replies = blocks.repeated(parts.groupBy("block").applyInArrow(send, blocks.SENT), 0)
    out = blocks.with_answers(parts, replies, remove, blocks.schema_of(parts, "text string, n_words long, n_removed long, n_passages long"))
    return blocks.unpacked(out, ["text", "n_words", "n_removed", "n_passages"])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What passage removal does to each document of ``documents``, with a digest of the words it keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "n_passages")
