"""Shared openings of conversations, against trees built by hand from whole texts.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tripwright.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, product int"


def brute_force(rows: list[tuple], founder, shared) -> list[tuple]:
    """Nodes by their definition: rebuild all texts and look at every prefix."""
    own: dict[int, list[tuple]] = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    whole = {c: tuple(own.get(founder(c), [])[: shared(c)] + turns[shared(c) :]) for c, turns in own.items()}
    members: dict[tuple, list[int]] = {}
    for c in sorted(whole):
        for d in range(len(whole[c]) + 1):
            members.setdefault(whole[c][:d], []).append(c)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in convs if len(whole[c]) == len(node))
        found.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=lambda r: (r[1], r[0]))


def made_turns() -> list[tuple]:
    rng = random.Random(7)
    said = ["hello", "how are you 😀", "", None, "fine", "x" * 2000]
    rows = [(c, k, ("user", "assistant", None)[k % 2 + (rng.random() < 0.1)], rng.choice(said[: 2 + k]), "old", 1) for c in [*range(60), *range(130, 180)] for k in range(rng.randrange(1, 7))]
    rows += [(7, 0, "user", "again", "old", 1), (7, 0, "user", "again", "old", 1), (8, None, "user", "first", None, None), (None, 0, "user", "nobody's", None, None)]
    return rows + [(20_000 + c, k, "user", "copy", None, None) for c in range(40) for k in range(3)]


def test_openings_equal_brute_force(spark):
    rows = made_turns()
    turns = spark.createDataFrame(rows, SCHEMA)
    id = F.col("id")
    out = prefix_trie.shared_openings(turns, id - id % 100, F.crc32(id.cast("string").cast("binary")) % 6).collect()
    want = brute_force(rows, lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)
    assert sorted(map(tuple, out), key=lambda r: (r[1], r[0])) == want
    plain = prefix_trie.shared_openings(turns).collect()
    assert sorted(map(tuple, plain), key=lambda r: (r[1], r[0])) == brute_force(rows, lambda c: c, lambda c: 0)


def test_no_conversations_have_no_openings(spark):
    turns = spark.createDataFrame(made_turns(), SCHEMA)
    assert prefix_trie.shared_openings(turns.limit(0)).count() == 0
    assert prefix_trie.shared_openings(turns.where("conv_id is null")).count() == 0


def test_equal_products_of_different_openings_are_noticed(spark):
    with pytest.raises(Exception, match="different openings have equal products"):
        prefix_trie.shared_openings(spark.createDataFrame(made_turns(), SCHEMA), modulus=5).count()
