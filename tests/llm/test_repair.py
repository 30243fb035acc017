"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from kassa.llm.auction import settle
from kassa.llm.repair import repair_report, repaired

SCHEMA = "conv_id long, turn long, role string, text string"
SPEAKER = {"u": "user", "a": "assistant"}


def allowed(said: str, who: str) -> bool:
    return who in {"": "su", "s": "u", "u": "a", "a": "u"}[said]


def cheapest(turns):
    """Least cost and first audit of a conversation, by trying every edit at every place."""
    seen, kinds, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        kind = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        kinds.append(kind)
        if kind:
            counts[kind] += 1

    @cache
    def best(at, said, inserted=0):
        ways = []
        if at == len(turns) and said in ("", "a"):
            ways.append((0, "", ()))
        if inserted < 3:
            ways += [(3 + c, "I" + a, (SPEAKER[w] + ":", *o)) for w in "ua" if allowed(said, w) for c, a, o in [best(at, w, inserted + 1)]]
        if at < len(turns):
            _, role, text = turns[at]
            ways += [(4 + c, "D" + a, o) for c, a, o in [best(at + 1, said)]]
            if kinds[at] in (None, "truncated"):
                more = 3 if kinds[at] else 0
                if role[:1] and allowed(said, role[:1]):
                    ways += [(more + c, "K" + a, (f"{role}:{text}", *o)) for c, a, o in [best(at + 1, role[:1])]]
                ways += [(3 + more + c, "R" + a, (f"{SPEAKER[w]}:{text}", *o)) for w in "ua" if allowed(said, w) for c, a, o in [best(at + 1, w)]]
        return min(ways) if ways else (10**6, "", ())

    cost, audit, lines = best(0, "")
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(), counts


def test_equals_a_plain_search(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(150):
        for turn in range(draw.randrange(1, 9)):
            number = draw.choice([turn, turn, turn, turn + 1, None])
            role = draw.choice(["user", "assistant", "user", "assistant", "system", " ", None])
            rows.append((conv, number, role, draw.choice(["Yes.", "No", "Why?", "", " \n", "Ça va !\t", "So. It", f"Turn {turn}.", f"Turn {turn}.", None])))
    found = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(found) == 150
    for conv in range(150):
        turns = [(t, r or "", x or "") for c, t, r, x in rows if c == conv]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, digest, counts = cheapest(tuple(turns))
        numbers = {t for t, _, _ in turns if t is not None}
        initials = [r[:1] for _, r, _ in turns]
        expected = {
            "cost": cost, "audit": audit, "repaired_sha256": digest, **counts, "conv_id": conv,
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        }
        assert found[conv].asDict() == expected, (turns, found[conv])


def test_long_conversations_and_texts(spark):
    """Turns keep their order over many batches; texts of a megabyte pass whole."""
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(25_001)]
    rows += [(2, 0, "user", "x" * 2_000_000 + "."), (2, 1, "assistant", "Fine.")]
    found = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1]["audit"] == "K" * 25_001 + "I" and found[1]["cost"] == 3
    assert found[2]["audit"] == "KK"


def test_edits(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello.", 5), (1, 1, "user", "Hi!", 5)], SCHEMA + ", place int")
    edits = [(r["edit"], r["was"], r["role"], r["text"]) for r in repaired(turns).orderBy("place").collect()]
    assert edits == [("I", None, "user", ""), ("K", "assistant", "assistant", "Hello."), ("K", "user", "user", "Hi!"), ("I", None, "assistant", "")]
    assert repair_report(turns.where("false")).count() == 0


def test_auction_finds_shortest_distances():
    draw = random.Random(8)
    for _ in range(50):
        arcs = {n: [(draw.randrange(1, 9), draw.randrange(12)) for _ in range(3)] + [(30, 12)] for n in range(12)}
        distance = {n: 10**6 for n in range(12)} | {12: 0}
        for _ in range(13):
            distance |= {n: min(c + distance[to] for c, to in arcs[n]) for n in arcs}
        price, settled = {12: 0}, {12}
        for n in range(12):
            assert settle(n, arcs.__getitem__, price, settled) == distance[n]
        assert price == distance
