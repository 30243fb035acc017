"""Shared passages against a plain search for every window of every item."""

from __future__ import annotations

import random
import re

from kassa.llm import decontamination
from kassa.llm.decontamination import PIECE, SPAN, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items):
    """Number of words, the words covered and the items found, window by window."""
    doc, covered, found = words(text), set(), set()
    for item, wanted in items:
        item_words = words(wanted)
        size = min(len(item_words), SPAN)
        for at in range(len(item_words) - size + 1 if size else 0):
            for start in range(len(doc) - size + 1):
                if doc[start : start + size] == item_words[at : at + size]:
                    covered.update(range(start, start + size))
                    found.add(str(item))
    return len(doc), covered, sorted(found)


def test_equals_a_plain_search(spark, documents):
    draw = random.Random(3)
    text = lambda n, of=9: " ".join(draw.choice(["ab", "c", "Été", "4", "É", "no", "on", "x", "yes"][:of]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 14, 10, 10, 12])]
    items += [(10, "Two words!"), (11, "one"), (12, ""), (13, None), (2, "an id twice"), (14, items[0][1])]
    rows = [(i, text(200, 2 + i % 8)) for i in range(30)]
    for i, (_, wanted) in enumerate(items[:5]):
        rows.append((100 + i, text(8) + " -- " + wanted.upper().replace("É", "É") + ", " + text(5)))
        rows.append((200 + i, wanted + " " + wanted[3:]))
    rows += [(300, None), (301, ""), (302, "..."), (303, "say two,\nWORDS"), (304, "one"), (305, "an id twice one"), (305, "an id twice one"), (306, "onetwo words")]
    rows += [(307, text(PIECE - 5) + " q " + items[1][1] + " q " + text(PIECE) + " " + items[2][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {}
    for r in contamination(documents(*rows), bench).collect():
        covered = {w for s in r["spans"] for w in range(s["start"], s["end"])}
        assert sum(s["end"] - s["start"] for s in r["spans"]) == len(covered)
        got.setdefault(r["doc_id"], []).append((r["n_words"], covered, r["items"]))
    for doc_id, body in rows:
        assert got[doc_id][0] == searched(body, items), doc_id
    assert len(got[305]) == 2 and got[305][0] == got[305][1]


def test_large_benchmarks_take_rounds(spark, documents, monkeypatch):
    items = spark.createDataFrame([(i, f"question {i} asks why") for i in range(20)], "item_id long, text string")
    docs = documents(*[(i, f"So question {i} asks why.") for i in range(25)])
    monkeypatch.setattr(decontamination, "MARKS", 4)
    got = {r["doc_id"]: r["items"] for r in contamination(docs, items).collect()}
    assert got == {i: [str(i)] if i < 20 else [] for i in range(25)}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents((1, "some words here"))
    assert [tuple(r) for r in contamination(docs, none).collect()] == [(1, 3, [], [])]
    assert contamination(docs.where("false"), none).count() == 0
    assert contamination(docs.where("false"), spark.createDataFrame([(1, "a b")], none.schema)).count() == 0


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "x")], "doc_id long, text string, key int, words string")
    items = spark.createDataFrame([(7, "two", "y")], "item_id long, text string, window string")
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 2, [(1, 2)], ["7"])]
