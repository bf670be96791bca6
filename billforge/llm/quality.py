"""Reject documents that mostly repeat themselves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from billforge.llm import arrays, blocks

#: Most characters, as a share of those in words, that may lie in repeated
#: n-grams of so many words. Longer n-grams are rarer by chance, so less is allowed.
NGRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 9: 0.24, 10: 0.22}
#: The same for lines that repeat an earlier line.
LINE_LIMIT = 0.30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULTS = ", ".join(f"{c} long" for c in COUNTS) + ", repeated_share double, line_share double, base_failed boolean, kept boolean"


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbours of ``bounds``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    return arrays.within(keys, ordered[1:][ordered[1:] == ordered[:-1]])


def measure(texts: arrays.Texts) -> dict[str, np.ndarray]:
    """The columns of RESULTS for some texts."""
    found = arrays.words(texts)
    first_bytes = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
    chars = first_bytes[found.end] - first_bytes[found.start]
    text_of = np.repeat(np.arange(len(texts.offsets) - 1, dtype=np.uint64), np.diff(found.bounds))
    out = {"n_words": np.diff(found.bounds), "word_chars": _totals(chars, found.bounds), "n_symbols": _totals(SYMBOLS[texts.data], texts.offsets)}
    size = np.maximum(out["word_chars"], 1)

    start, end = arrays.runs(texts.data != 0x0A, texts.offsets)
    first_word = np.searchsorted(found.start, start)
    wordy = first_word < np.searchsorted(found.start, end)
    start, end, first_word = start[wordy], end[wordy], first_word[wordy]
    line_text = np.searchsorted(texts.offsets, start, side="right").astype(np.uint64)
    keys = arrays.mix(arrays.Stretches(arrays.SYMBOLS[texts.data]).hashes(start, end) ^ arrays.mix(line_text)) if len(start) else np.zeros(0, np.uint64)
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    bounds = np.searchsorted(start, texts.offsets)
    word_sums = np.append(0, np.cumsum(chars))
    out["n_dup_lines"] = _totals(again, bounds)
    line_chars = (word_sums[np.searchsorted(found.start, end)] - word_sums[first_word]) * again
    out["line_share"] = _totals(line_chars, bounds) / size

    excess = np.zeros(len(size))
    for width in sorted({8, *NGRAM_LIMITS}):
        at, hashes = arrays.windows(found, width)
        inside = arrays.covered(len(chars), at[_repeats(arrays.mix(hashes ^ arrays.mix(text_of[at])))], width)
        if width == 8:
            out["n_repeat_words"] = _totals(inside, found.bounds)
        if width in NGRAM_LIMITS:
            share = _totals(chars * inside, found.bounds) / size
            excess = np.maximum(excess, share / NGRAM_LIMITS[width])
            if width == min(NGRAM_LIMITS):
                out["repeated_share"] = share
    out["base_failed"] = (out["n_words"] < 20) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
    out["kept"] = ~out["base_failed"] & (excess <= 1) & (out["line_share"] <= LINE_LIMIT)
    return out


def score_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure how much of each document repeats itself, and whether to keep it.

    Rolling hashes of several n-gram lengths find the words inside n-grams that
    occur twice or more in the same text; the measure is the share of word
    characters they cover. Lines that repeat an earlier line count likewise. A
    document also fails with under 20 words, or with over 30 % of its words in
    repeated windows of eight.

    Returns the columns of ``docs`` with n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, repeated_share (of 5-grams), line_share,
    base_failed and kept. A null or empty text has no words and fails. Each row
    is judged alone, so repeated rows get equal results.
    """
    parts = blocks.packed(docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch.column("text")):
                own = batch.slice(part.first, len(part.offsets) - 1)
                yield pa.RecordBatch.from_pydict({"doc": own.column("doc"), "text": own.column("text"), **{k: pa.array(v) for k, v in measure(part).items()}}).select(names)

    schema = blocks.schema_of(parts, f"text string, {RESULTS}")
    names = schema.names
    return blocks.unpacked(parts.mapInArrow(run, schema), names[1:])


def repetition_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures and verdict for each document of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_repetition(docs).drop("text")
