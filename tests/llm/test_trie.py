"""The conversation trie against a dictionary of all beginnings.  All turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from kassa.llm.trie import ABOVE, ZFastTrie, conversation_trie, fattest

SCHEMA = "conv_id long, turn long, role string, text string"


def listed(conversations):
    """Every beginning of ``{conv_id: turns}`` with its figures."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        has_child = {p[:-1] for p in below if len(p) > len(path)}
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        rows.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in has_child for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("piece, full", [(1000, 200_000), (3, 40)])
def test_equals_all_beginnings(spark, piece, full):
    draw = random.Random(11)
    conversations = {c: tuple((draw.choice(["user", "é"]), draw.choice(["a", "bé", ""])) for _ in range(draw.choice([0, 1, 2, 5, 9, 14]))) for c in range(120)}
    for c in range(120, 160):
        conversations[c] = conversations[draw.randrange(120)][: draw.randrange(12)] + (("user", f"only {c}"),) * draw.randrange(3)
    rows = [(c, n, r or None, t or None) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "of no conversation")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in conversation_trie(turns, ids, piece, full).collect()]
    assert len(found) == len(set(found)) and set(found) == listed(conversations)


def test_empty_and_single(spark):
    turns = spark.createDataFrame([(4, None, "user", "x" * 1_500_000)], SCHEMA)
    assert conversation_trie(turns.where("false")).count() == 0
    found = {r["depth"]: r for r in conversation_trie(turns.withColumn("names", turns.turn)).collect()}
    assert set(found) == {0, 1} and found[0]["n_leaves"] == 1 and found[1]["parent_conv_id"] == 4


def test_exit_edges():
    """A path leaves the trie where comparing it with every inserted path says so."""
    draw = random.Random(2)
    trie, inserted = ZFastTrie(), set()
    for _ in range(400):
        steps = [draw.choice("ab") for _ in range(draw.randrange(1, 14))]
        names = [ABOVE, *("".join(steps[: i + 1]).encode() for i in range(len(steps)))]
        edge = trie.exit(names)
        common = max((i for i in range(len(names)) if names[i] in inserted), default=0)
        assert edge.low <= common <= edge.high and edge.names[common] == names[common]
        trie.insert(names, [0] * len(names), 1, 0, 0)
        inserted.update(names[1:])
    assert len({n[0] for n in trie.nodes(0)}) == len(inserted)
    assert [fattest(0, 5), fattest(4, 7), fattest(5, 6), fattest(7, 9)] == [4, 6, 6, 8]
