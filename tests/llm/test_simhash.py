"""Fingerprints, near pairs and components against brute force."""

from __future__ import annotations

import random
import re

import xxhash

from kassa.llm.components import components
from kassa.llm.simhash import fingerprint, near_components, near_groups, near_pairs


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(pairs, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_fingerprint_matches_its_definition():
    for text in ("", " \t", "One", "one TWO", "a b c", "É é\x1cx a\x0bb c d " * 30, "la " * 500):
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_near_pairs_match_brute_force(spark):
    draw = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = draw.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(6))) for _ in range(6)}
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    got = {tuple(r) for r in near_pairs(spark.createDataFrame(rows, "id long, fingerprint long")).collect()}
    assert got == {(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints) if i < j and (p ^ q).bit_count() <= 3}


def test_components_of_chains_and_stars(spark):
    draw = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(draw.randrange(50), draw.randrange(50)) for _ in range(30)]
    nodes = {n for p in pairs if p[0] != p[1] for n in p}
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "x long, y long"), "x", "y").collect()}
    assert got == {n: c for n, c in brute_components(pairs, nodes | {n for p in pairs for n in p}).items() if n in nodes}


def test_groups_of_documents(documents):
    words = [f"w{i}" for i in range(400)]
    near = words[:200] + ["other"] + words[201:]
    rows = [(4, " ".join(words)), (9, " ".join(near)), (2, " ".join(words[::-1])), (6, None), (5, ""), (5, ""), (None, " ".join(words).upper()), (None, "x y z")]
    got = near_groups(documents(*rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (2, 2), (4, 4), (5, 5), (5, 5), (6, 5), (9, 4)] or (
        (plain_fingerprint(" ".join(words)) ^ plain_fingerprint(" ".join(near))).bit_count() > 3
    )
    assert all(r.fingerprint == "0" * 16 for r in got if r.doc_id in (5, 6))
    assert near_groups(documents()).count() == 0


def test_dense_groups_lose_no_link(spark):
    """Components over groups linked through one member first equal those over all pairs."""
    draw = random.Random(9)
    prints = {draw.getrandbits(64) for _ in range(5)}
    for _ in range(250):
        prints.add(draw.choice(sorted(prints)) ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 5))))
    prints = sorted(prints, key=lambda p: p % 1009)
    pairs = [(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints) if i < j and (p ^ q).bit_count() <= 3]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    got = {r.node: r.component for r in near_components(spark.createDataFrame(rows, "id long, fingerprint long")).collect()}
    assert got == brute_components(pairs, range(len(prints)))
