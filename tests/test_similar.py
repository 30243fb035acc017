"""Similar texts against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from kassa.operators.similar import similar_texts, texts_to_compare


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_equals_all_pairs(spark, most):
    draw = random.Random(most)
    texts = lambda n: sorted({"".join(draw.choice("12é/") for _ in range(draw.randrange(9))) for _ in range(n)})
    left, right = texts(90), texts(120)
    frame = lambda t: spark.createDataFrame([(x,) for x in t], "t string")
    got = {tuple(r) for r in similar_texts(frame(left), frame(right), most).collect()}
    assert got == {(a, b, d) for a in left for b in right if (d := distance(a, b)) <= most}


def test_few_pairs_of_dense_numbers_are_compared(spark):
    numbers = spark.range(10000, 20000, 7).selectExpr("cast(id as string)")
    assert texts_to_compare(numbers, numbers).count() < numbers.count() ** 2 / 20


def test_empty_and_short_texts(spark):
    left, right = (spark.createDataFrame([(x,) for x in t], "t string") for t in (["", "1", "12"], ["", "2", "123"]))
    got = {tuple(r) for r in similar_texts(left, right).collect()}
    assert got == {("", "", 0), ("", "2", 1), ("1", "", 1), ("1", "2", 1), ("12", "2", 1), ("12", "123", 1)}
