"""Removed passages against a brute-force search for repeated strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kassa.llm import repeats


def brute(texts: list[str | None]) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    kept = []
    for d in data:
        cover = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                cover[i : i + 400] = b"\1" * 400
        kept.append(bytes(b for b, c in zip(d, cover) if not c))
    return kept


def texts() -> list[str | None]:
    draw = random.Random(11)
    fresh = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    passage, short = fresh(450), fresh(330)
    edited = list(fresh(2500))
    other = edited[:]
    other[700], other[1500] = "X", "Y"
    out = [fresh(50) + passage[k : k + 405] + fresh(90) for k in range(0, 45, 3)]
    out += [fresh(80) + short + fresh(80) for _ in range(20)]
    out += ["".join(edited), "".join(other), "".join(edited), None, "", "a" * 399, "b" * 401, "la " * 400, "z" * 400, "z" * 400 + "!"]
    return out + [fresh(3000) + passage, passage + fresh(300) + passage]


@pytest.mark.parametrize("chunk", [1 << 20, 700])
def test_matches_brute_force(documents, chunk):
    rows = texts()
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(documents(*enumerate(rows)), chunk=chunk).collect()}
    expected = brute(rows)
    assert [i for i in got if got[i] != expected[i]] == [] and len(got) == len(rows)


def test_missing_ids_repeated_rows_and_empty_tables(documents):
    long, other = "".join(map(str, range(300))), "".join(map(str, range(1000, 1200)))
    got = repeats.without_repeats(documents((1, long), (1, long), (None, other), (None, None))).collect()
    assert sorted(len(r.kept) for r in got) == [0, 0, 0, 800]
    assert repeats.without_repeats(documents()).count() == 0
