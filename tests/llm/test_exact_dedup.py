"""Exact-duplicate groups against a brute-force grouping."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from kassa.llm.exact_dedup import exact_groups

ROWS = [(5, "a b"), (3, "ab "), (9, "a\t\nb"), (4, None), (2, ""), (8, " \r\f\v"), (7, "A b"), (6, "é x"), (1, "é x"), (10, "ab" * 40_000)]


def test_groups_match_brute_force(documents):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, g in groups.items()
        for _, i in g
    }
    assert {tuple(r) for r in exact_groups(documents(*ROWS)).collect()} == expected


def test_repeated_rows_missing_ids_and_empty_tables(documents):
    got = exact_groups(documents((1, "x"), (1, "x"), (None, "x"), (None, "y"))).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_groups(documents()).count() == 0


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "x", "q", 2)], "doc_id long, text string, content string, keep_id long")
    assert exact_groups(docs).first().keep_id == 1
