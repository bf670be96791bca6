"""Identify the languages of documents, also of texts that mix several."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import arrays, blocks
from billforge.llm.licenses import LOWER

BINS = 1 << 16
ROUNDS = 8  # of expectation-maximisation
PENALTY = 4.0  # times the logarithm of the number of words, for each language more
UNDETERMINED = "und"
IS_LETTER = ((np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A)) | (np.arange(256) >= 0x80)


class Profiles(NamedTuple):
    """Log-probability of each hashed trigram in each language."""

    languages: list[str]
    logs: np.ndarray


def _trigrams(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of the trigram that ends at each letter, and start and end of each word among these letters."""
    letters = LOWER[texts.data]
    inside = IS_LETTER[letters]
    start, end = arrays.runs(inside, texts.offsets)
    code = np.where(inside, letters, 0).astype(np.uint32)
    code[1:] |= code[:-1] << 8 & 0xFF00
    code[2:] |= (code[1:-1] & 0xFF00) << 8
    at = np.append(0, np.cumsum(inside))
    return ((code[inside] * np.uint32(0x9E3779B1)) >> 16).astype(np.int64), at[start], at[end]


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Trigram frequencies of each value of ``language``, counted over all of ``docs``.

    Rows with a null text or language teach nothing. What reaches the driver is
    at most BINS numbers for each language, however many documents there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column("language").to_pylist(), dtype=object)
            for part in arrays.slices(batch.column("text")):
                bins, start, _ = _trigrams(part)
                ends = np.append(0, np.cumsum(IS_LETTER[LOWER[part.data]]))[part.offsets]
                names, which = np.unique(labels[part.first:part.first + len(ends) - 1].astype(str), return_inverse=True)
                found = np.bincount(np.repeat(which, np.diff(ends)) * BINS + bins, minlength=len(names) * BINS).reshape(-1, BINS)
                for name, own in zip(names, found):
                    totals[name] = totals.get(name, 0) + own
        for name, own in totals.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"language": [str(name)] * len(some), "bin": some.astype(np.int32), "n": own[some]})

    labelled = docs.select(blocks.column(text).alias("text"), blocks.column(language).cast("string").alias("language")).dropna()
    rows = labelled.mapInArrow(count, "language string, bin int, n long").groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["language"].unique())
    counts = np.full((len(languages), BINS), 0.1)
    counts[np.searchsorted(languages, rows["language"].to_numpy(str)) if len(rows) else [], rows["bin"]] += rows["n"]
    return Profiles(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=float)))[bounds], axis=0)


def _mixture(logs: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text and the log-likelihood of each word, for the ``chosen`` languages of each text."""
    sizes = np.diff(bounds)
    shares = chosen / chosen.sum(axis=1, keepdims=True)
    top = logs.max(axis=1, keepdims=True)
    odds = np.exp(logs - top)
    for _ in range(ROUNDS if (chosen.sum(axis=1) > 1).any() else 0):
        weights = odds * np.repeat(shares, sizes, axis=0)
        shares = _sums(weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300), bounds) / np.maximum(sizes, 1)[:, None]
    return shares, np.log(np.maximum((odds * np.repeat(shares, sizes, axis=0)).sum(axis=1), 1e-300)) + top[:, 0]


def shares_of_languages(logs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The share of each language in each text, most of them 0.

    A text starts with its likeliest single language. The language that would
    explain its words better than the present ones is added, shares are fitted
    anew, and it stays if the likelihood grows by more than the penalty.
    """
    n, count = len(bounds) - 1, logs.shape[1]
    shares = np.zeros((n, count))
    shares[np.arange(n), _sums(logs, bounds).argmax(axis=1)] = 1
    live = np.flatnonzero(np.diff(bounds) > 0)
    for _ in range(count - 1):
        rows = np.repeat(bounds[live], np.diff(bounds)[live])
        sizes = np.diff(bounds)[live]
        own = np.append(0, np.cumsum(sizes))
        words = logs[rows + np.arange(len(rows)) - np.repeat(own[:-1], sizes)]
        chosen = shares[live] > 0
        now = np.log(np.maximum((np.exp(words - words.max(axis=1, keepdims=True)) * np.repeat(shares[live], sizes, axis=0)).sum(axis=1), 1e-300)) + words.max(axis=1)
        gain = np.where(chosen, -1, _sums(np.maximum(words - now[:, None], 0), own))
        penalty = PENALTY * np.log(sizes + 1)
        able = gain.max(axis=1) > penalty
        if not able.any():
            break
        chosen[np.arange(len(live)), gain.argmax(axis=1)] = True
        pick = np.repeat(able, sizes)
        fitted, after = _mixture(words[pick], np.append(0, np.cumsum(sizes[able])), chosen[able])
        grown = _sums(after - now[pick], np.append(0, np.cumsum(sizes[able]))) > penalty[able]
        live = live[able][grown]
        shares[live] = fitted[grown]
        if not len(live):
            break
    return shares


def identify(texts: arrays.Texts, profiles: Profiles) -> dict[str, list]:
    """Predicted language, its score and all languages found, for some texts."""
    n = len(texts.offsets) - 1
    bins, start, end = _trigrams(texts)
    letters = np.append(0, np.cumsum(IS_LETTER[LOWER[texts.data]]))[texts.offsets]
    bounds = np.searchsorted(start, letters)
    logs = np.stack([np.add.reduceat(own[bins], start) for own in profiles.logs], axis=1) if len(start) and profiles.languages else np.zeros((0, len(profiles.languages)))
    plain = np.diff(np.append(0, np.cumsum(IS_LETTER[LOWER[texts.data]] & (texts.data < 0x80)))[texts.offsets]) > 0
    lettered = [bool(p) or any(map(str.isalpha, texts.data[a:b].tobytes().decode("utf-8", "replace")))
                for p, a, b in zip(plain, texts.offsets[:-1], texts.offsets[1:])]
    if not profiles.languages:
        return {"lang_pred": [UNDETERMINED] * n, "score": [0.0] * n, "languages": [""] * n}
    shares = shares_of_languages(logs, bounds)
    best = shares.argmax(axis=1)
    total = _sums(logs, bounds)
    sure = 1 / np.exp(np.minimum(total - total[np.arange(n), total.argmax(axis=1)][:, None], 0)).sum(axis=1)
    score = shares[np.arange(n), best] * np.where((shares > 0).sum(axis=1) > 1, 1, sure)
    names = profiles.languages
    return {"lang_pred": [names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], "score": [min(1.0, float(s)) if ok else 0.0 for s, ok in zip(score, lettered)],
            "languages": [",".join(names[i] for i in np.flatnonzero(row)) if ok else "" for row, ok in zip(shares, lettered)]}


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Predict the main language of each document, and the set of languages it mixes.

    Each word has a likelihood in each language from its trigrams.
    Expectation-maximisation estimates what share of the words each language
    has; a penalised likelihood decides how many languages there are.

    Returns the columns of ``docs`` with lang_pred (the language of the largest
    share), score (that share, times the probability of the language where it is
    the only one) and languages (all found, comma-joined). A text that is null
    or has no letters gets ``und``, 0 and an empty list, and so do all texts if
    the profiles are empty.
    """
    parts = blocks.packed(docs, text)
    schema = blocks.schema_of(parts, "text string, lang_pred string, score double, languages string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch.column("text")):
                own = batch.slice(part.first, len(part.offsets) - 1)
                yield pa.RecordBatch.from_pydict({"doc": own.column("doc"), "text": own.column("text"), **identify(part, profiles)})

    return blocks.unpacked(parts.mapInArrow(run, schema), schema.names[1:])


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document; a fixed quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    rest = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    profiles = learn_profiles(docs.filter(rest != 2))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", F.coalesce(rest == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages")
