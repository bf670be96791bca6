"""Find licence statements and licence texts in documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from billforge.llm import arrays, blocks

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Common statements and notices, by label.
TEMPLATES = {
    "mit": [
        "released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "apache": [
        "licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "gpl": [
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "lgpl": ["licensed under the GNU Lesser General Public License, version 3"],
    "bsd": [
        "licensed under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by": ["licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
MIN_MATCH = 4  # words
MAX_GAP = 12  # words of text between two chained matches
MIN_COVERED = 0.7

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
RESULTS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def words(texts: arrays.Texts) -> arrays.Words:
    """Words of digits, letters and all non-ASCII characters, A-Z in lower case."""
    lower = LOWER[texts.data]
    return arrays.words(texts, IN_WORD[lower], lower)


class SuffixAutomaton:
    """All substrings of several word sequences, with where each first ends in every sequence."""

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [list(s) for s in sequences]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.ends: list[dict[int, int]] = [{} for _ in self.next]
        for number, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence):
                state = self.next[state][word]
                self.ends[state].setdefault(number, at)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for number, at in self.ends[state].items():
                above[number] = min(at, above.get(number, at))

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the longest string of ``state`` followed by ``word``, made separate if it isn't yet."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, sequence: Iterable[int], least: int) -> Iterator[tuple[int, int, int]]:
        """Matches that cannot be made longer to the right, as (end, length, state)."""
        state = length = 0
        at = -1
        for at, word in enumerate(sequence):
            if word not in self.next[state]:
                if length >= least:
                    yield at, length, state
                while state and word not in self.next[state]:
                    state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length >= least:
            yield at + 1, length, state


class Library(NamedTuple):
    """Templates made ready for scanning."""

    labels: list[str]
    sizes: list[int]
    automaton: SuffixAutomaton
    pairs: np.ndarray
    phrases: list[tuple[str, np.ndarray]]


@lru_cache(maxsize=1)
def library() -> Library:
    named = [(label, text) for label, texts in TEMPLATES.items() for text in texts]
    found = words(next(arrays.slices(pa.array([t for _, t in named]))))
    sequences = [found.hash[a:b].tolist() for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    phrases = words(next(arrays.slices(pa.array(list(PHRASES)))))
    return Library([label for label, _ in named], [len(s) for s in sequences], SuffixAutomaton(sequences), np.unique(arrays.windows(found, 2)[1]),
                   [(label, phrases.hash[a:b]) for label, a, b in zip(PHRASES.values(), phrases.bounds[:-1], phrases.bounds[1:])])


class Chain:
    """Matches of one template that follow each other in the text as in the template."""

    def __init__(self, label: str, size: int, start: int):
        self.label, self.size, self.start, self.end, self.reached, self.covered = label, size, start, start, -1, 0

    def add(self, start: int, end: int, first: int, last: int) -> None:
        self.covered += last - max(first, self.reached + 1) + 1
        self.end, self.reached = max(self.end, end), last

    @property
    def score(self) -> float:
        return self.covered / max(self.size, self.end - self.start)


def template_spans(sequence: list[int], offset: int = 0) -> list[Chain]:
    """Covered spans of templates in a stretch of text; where spans overlap, the best covered one stands."""
    known, open_, done = library(), {}, []
    for end, length, state in known.automaton.matches(sequence, MIN_MATCH):
        for number, last in known.automaton.ends[state].items():
            start, first = offset + end - length, last - length + 1
            chain = open_.get(number)
            if chain is None or last <= chain.reached or start - chain.end > MAX_GAP:
                chain = open_[number] = Chain(known.labels[number], known.sizes[number], start)
                done.append(chain)
            chain.add(start, offset + end, first, last)
    spans: list[Chain] = []
    reached = -1
    for chain in sorted((c for c in done if c.score >= MIN_COVERED), key=lambda c: (c.start, -c.end, -c.score)):
        if chain.start < reached:  # overlaps the last one
            if (chain.score, chain.covered) > (spans[-1].score, spans[-1].covered):
                spans[-1] = chain
        else:
            spans.append(chain)
        reached = max(reached, spans[-1].end)
    return spans


def scan(texts: arrays.Texts) -> dict[str, list]:
    """The columns of RESULTS for some texts."""
    known, found = library(), words(texts)
    n = len(texts.offsets) - 1
    text_of = np.repeat(np.arange(n), np.diff(found.bounds))
    base: list[set[str]] = [set() for _ in range(n)]
    at = []
    for label, phrase in known.phrases:
        hit = np.flatnonzero(found.hash[:max(0, len(found.hash) - len(phrase) + 1)] == phrase[0])
        for i, word in enumerate(phrase):
            hit = hit[found.hash[hit + i] == word]
        hit = hit[text_of[hit] == text_of[hit + len(phrase) - 1]]
        at.append(hit)
        for i in np.unique(text_of[hit]):
            base[i].add(label)
    place = np.sort(np.concatenate(at))
    bounds = np.searchsorted(place, found.bounds)
    labels, score = [set(b) for b in base], [float(bool(b)) for b in base]
    pair_at, pairs = arrays.windows(found, 2)
    pair_at = pair_at[arrays.within(pairs, known.pairs)]  # a match has known pairs only
    cuts = np.flatnonzero((np.diff(pair_at) > MAX_GAP + MIN_MATCH) | (np.diff(text_of[pair_at]) != 0)) + 1
    for run in np.split(pair_at, cuts):
        if len(run) >= MIN_MATCH - 1:
            i = text_of[run[0]]
            for span in template_spans(found.hash[run[0]:run[-1] + 2].tolist(), int(run[0])):
                labels[i].add(span.label)
                score[i] = max(score[i], span.score)
    some = np.diff(bounds) > 0
    first, last = np.full(n, -1), np.full(n, -1)
    first[some] = place[bounds[:-1][some]] - found.bounds[:-1][some]
    last[some] = place[bounds[1:][some] - 1] - found.bounds[:-1][some]
    return {"n_words": np.diff(found.bounds), "n_base": np.diff(bounds), "first_word": pa.array(first, mask=~some), "last_word": pa.array(last, mask=~some),
            "base_labels": [",".join(sorted(b)) for b in base], "labels": [",".join(sorted(x)) for x in labels], "score": score}


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Name the licences that each document states or contains.

    Two things count: a phrase that names a licence (PHRASES), and a span that
    covers most of a known notice (TEMPLATES). For the spans, a generalised
    suffix automaton of all notices gives the longest match at each word, and
    matches in template order are chained over small gaps.

    Returns the columns of ``docs`` with n_words, n_base (places of phrases),
    first_word and last_word (their smallest and largest start, else null),
    base_labels and labels (sorted, comma-joined) and score (1 with a phrase,
    else the best covered share). A null or empty text has no words and no
    labels. Each row is judged alone.
    """
    parts = blocks.packed(docs, text)
    schema = blocks.schema_of(parts, f"text string, {RESULTS}")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch.column("text")):
                own = batch.slice(part.first, len(part.offsets) - 1)
                yield pa.RecordBatch.from_pydict({"doc": own.column("doc"), "text": own.column("text"), **scan(part)})

    return blocks.unpacked(parts.mapInArrow(run, schema), names[1:])


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of each document of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).drop("text")
