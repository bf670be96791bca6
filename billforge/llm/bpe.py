"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Works for vocabularies whose tokens end words with a suffix such as ``</w>``.
The encoding of a word's prefix ends with exactly one token, and that token is
the only one that both matches the end of the prefix and is compatible with the
last token of what comes before it. So one pass over the word finds the last
token of every prefix, and following these back from the end gives the ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import arrays, blocks

VOCABULARY = "word_bpe_49k.json"
END = "\uffff"  # stands for the end-of-word suffix as one symbol
MOST_CACHED = 500_000  # words a process keeps; when full it starts anew
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def _late_letters() -> np.ndarray:
    known = unicodedata.ucd_3_2_0.category
    young = "".join(c for c in map(chr, [*range(0xD800), *range(0xE000, 0x110000)]) if known(c) == "Cn")
    table = np.zeros(0x110000, bool)
    table[np.frombuffer("".join(regex.findall(r"[\p{L}\p{N}\p{M}\p{Cn}]+", young)).encode("utf-32-le"), np.uint32)] = True
    return table


def has_late_letters(text: str) -> bool:
    """Whether a text has letters or numbers younger than Unicode 3.2, which libraries may class differently."""
    if text.isascii() or (codes := np.frombuffer(text.encode("utf-32-le"), np.uint32)).max() < 0x200:
        return False
    return bool(_late_letters()[codes].any())


class Encoder:
    """Encodes words of one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.names = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern.replace(r"\s", SPACE)).findall
        self.merge, self.born, self.parts = {}, {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (self.ids[t] for t in (pair if isinstance(pair, list) else pair.split(" ")))
            made = self.ids[self.names[left] + self.names[right]]
            self.merge[left, right] = self.born[made] = rank
            self.parts[made] = left, right
        self.automaton = ahocorasick.Automaton()
        self.sizes = {}
        for token, i in self.ids.items():
            symbols = token[:-len(self.suffix)] + END if token.endswith(self.suffix) else token
            self.sizes[i] = len(symbols.rstrip(END))
            self.automaton.add_word(symbols, i)
        self.automaton.make_automaton()
        self.library = tokenizers.Tokenizer.from_file(path)
        self.from_symbol = {s: i for i, s in enumerate(byte_symbols())}
        self.bytes = str.maketrans({chr(i): s for i, s in enumerate(byte_symbols())})
        self.checked: dict[tuple[int, int], bool] = {}

    def _spine(self, token: int, side: int) -> list[tuple[int, float]]:
        """``token`` and the tokens that once stood at one of its ends, each with the rank of the merge that took it in."""
        out, until = [(token, float("inf"))], token
        while until in self.parts:
            out.append((self.parts[until][side], self.born[until]))
            until = self.parts[until][side]
        return out

    def compatible(self, left: int, right: int) -> bool:
        """Whether the text of both tokens is encoded as these two, with no merge across their border.

        A merge across comes first if its rank is below those that took in its
        two sides; of equal ranks, the merge further left comes first.
        """
        known = self.checked.get((left, right))
        if known is None:
            known = not any((rank := self.merge.get((a, b))) is not None and rank < a_until and rank <= b_until
                            for a, a_until in self._spine(left, 1) for b, b_until in self._spine(right, 0))
            if len(self.checked) > 2 * MOST_CACHED:
                self.checked.clear()
            self.checked[left, right] = known
        return known

    def word(self, word: str) -> list[int]:
        """Token ids of one word."""
        symbols = word.encode().decode("latin-1").translate(self.bytes)
        n = len(symbols)
        last = [-1] * (n + 1)
        for at, token in self.automaton.iter(symbols + END):
            if at == n - 1:
                continue  # the last symbol of a word carries the suffix
            end = min(at + 1, n)
            start = end - self.sizes[token]
            if last[end] < 0 and (start == 0 or last[start] >= 0 and self.compatible(last[start], token)):
                last[end] = token
        ids, end = [], n
        while end:
            ids.append(last[end])
            end -= self.sizes[last[end]]
        return ids[::-1]

    def words(self, text: str) -> Iterator[str | int]:
        """Words of a text after normalisation; a special token in it comes as its id."""
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                yield self.special[part]
            elif has_late_letters(part):
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)):
                    yield bytes(map(self.from_symbol.__getitem__, word)).decode()
            elif part:
                part = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                yield from self.split(part.lower())


class Cache(dict):
    """Ids as bytes and as text for each word seen."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str | int) -> tuple[bytes, str]:
        ids = [word] if isinstance(word, int) else self.encoder.word(word)
        found = np.array(ids, "<u4").tobytes(), decode(self.encoder, ids)
        if len(self) >= MOST_CACHED:
            self.clear()
        self[word] = found
        return found


def decode(encoder: Encoder, ids: list[int]) -> str:
    """The text of ids: without a decoder in the vocabulary file, the tokens parted by spaces."""
    return " ".join(map(encoder.names.__getitem__, ids))


@lru_cache(maxsize=1)
def cache(path: str) -> Cache:
    return Cache(Encoder(path))


def encode_documents(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """Encode each text to token ids, and decode the ids again.

    ``path`` is a BPE vocabulary file with a word-end suffix, by default
    VOCABULARY in the folder that TOKENIZER_DIR names. Ids equal those of the
    tokenizers library without added special tokens; special tokens written in
    a text keep their own id.

    Returns the columns of ``docs`` without ``text``, and n_tokens, ids
    (little-endian unsigned 32-bit integers) and decoded. A null text counts as
    empty and has no tokens. Each row is encoded alone.
    """
    parts = blocks.packed(docs, text)
    schema = blocks.schema_of(parts, "n_tokens long, ids binary, decoded string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cache(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            for part in arrays.slices(batch.column("text")):
                ids, decoded, data = [], [], part.data.tobytes()
                for a, b in zip(part.offsets[:-1], part.offsets[1:]):
                    found = [known[w] for w in known.encoder.words(data[a:b].decode("utf-8", "replace"))]
                    ids.append(b"".join([f[0] for f in found]))
                    decoded.append(" ".join([f[1] for f in found]))
                yield pa.RecordBatch.from_pydict({"doc": batch.column("doc").slice(part.first, len(ids)), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                                                  "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.string())})

    return blocks.unpacked(parts.mapInArrow(run, schema), schema.names[1:])


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of ``documents`` with digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
