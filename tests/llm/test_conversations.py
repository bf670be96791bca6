"""The conversation trie against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from billforge.llm.conversations import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"   # a name that the operator uses itself


def brute_force(turns, others=()):
    talks = defaultdict(list, {c: [] for c in others if c is not None})
    for conv, _, role, text, _ in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] is not None, t[2] or "")):
        if conv is not None:
            talks[conv].append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
            if depth:
                children[tuple(talk[:depth - 1])].add(tuple(talk[:depth]))

    def below(node):
        return [node] + [n for child in children[node] for n in below(child)]

    rows = []
    for node, convs in list(members.items()):
        under = below(node)
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[n] for n in under),
                     sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, turns, others=()):
    named = spark.createDataFrame([(c,) for c in others], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(turns, SCHEMA), named).collect()), key=str)


def test_trie_of_copies_prefixes_and_odd_turns(spark):
    # Turns made up for this test.
    hello, more = ("user", "hello  there\n you"), ("assistant", "what can I do")
    talks = {c: [hello, more, ("user", "nothing")] for c in range(100, 160)}
    talks |= {20001: [hello, more], 3: [hello], 4: [hello, ("assistant", "")], 5: [(None, None)], 6: [("", "")], 7: [("user", "w " * 5000)],
              8: [hello, hello], 9: [("userh", "ello")], 10: [("user", "hello")], 11: [("user", f"{i}") for i in range(300)]}
    turns = [(c, i, role, text, "x") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    turns += [(12, None, "user", "first", None), (12, 0, "user", "second", None), (12, 0, "user", "second", None), (None, 0, "user", "lost", None)]
    others = [1, 2, 2, 100, None]
    assert found(spark, turns, others) == brute_force(turns, others)
    assert found(spark, turns) == brute_force(turns)


def test_trie_without_turns(spark):
    assert found(spark, []) == []
    empty = hashlib.sha256(b"4,9").hexdigest()
    assert found(spark, [], [9, 4]) == [(4, 0, None, 2, 0, 1, 0, empty)]


def test_long_lists_of_ends_are_whole(spark):
    turns = [(c * 700, 0, "user", "same", None) for c in range(2000)]
    assert found(spark, turns) == brute_force(turns)
