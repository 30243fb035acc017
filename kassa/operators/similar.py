"""Pairs of texts within a few typing slips, without comparing all pairs.

A text is cut into two parts more than the slips allowed.  Each slip can spoil one
part only, so a similar text holds at least two parts unchanged and in order, at
most that many places to the side.  Only texts that share two parts are compared:
a single one is so short that ever more texts share it as their number grows.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts that have to be unchanged.
KEPT = 2


def _part(length: Column, part: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of ``parts`` nearly equal parts."""
    start = F.floor(length * part / parts).cast("int")
    return start, F.floor(length * (part + 1) / parts).cast("int") - start


def _ways(most: int) -> list[tuple[int, tuple[int, ...], tuple[int, ...]]]:
    """What ``most`` slips can do to a text: characters gained, the parts kept, and the places each of these has moved."""
    parts, ways = range(KEPT + most), set()
    for spoilt in combinations(parts, most):
        kept = tuple(p for p in parts if p not in spoilt)
        for gained in product(range(-most, most + 1), repeat=most):
            if sum(map(abs, gained)) <= most:
                moved = tuple(sum(g for s, g in zip(spoilt, gained) if s < p) for p in kept)
                ways.add((sum(gained), kept, moved))
    return sorted(ways)


def _entry(text: str, size: Column, kept: tuple[int, ...], moved: tuple[int, ...], parts: int) -> Column:
    """The kept parts of a text of length ``size`` as they stand in column ``text``; null where they cannot."""
    places = [_part(size, p, parts) for p in kept]
    found = [F.substring(F.col(text), start + aside + 1, n) for (start, n), aside in zip(places, moved)]
    (first, _), (last, n) = places[0], places[-1]
    inside = (size >= 0) & (first + moved[0] >= 0) & (last + n + moved[-1] <= F.length(text))
    return F.when(inside, F.struct(size.alias("size"), F.lit("-".join(map(str, kept))).alias("kept"), F.concat(*found).alias("text")))


def texts_to_compare(left: DataFrame, right: DataFrame, most: int = 1) -> DataFrame:
    """Pairs ``a``, ``b`` that share enough unchanged parts; all similar ones are among them, some more than once."""
    a, b, parts = left.toDF("a"), right.toDF("b"), KEPT + most
    held = [_entry("b", F.length("b"), kept, (0,) * KEPT, parts) for kept in combinations(range(parts), KEPT)]
    sought = [_entry("a", F.length("a") - gained, kept, moved, parts) for gained, kept, moved in _ways(most)]
    probes = a.select("a", F.explode(F.array_distinct(F.array_compact(F.array(*sought)))).alias("entry")).select("a", "entry.*")
    index = b.select("b", F.explode(F.array(*held)).alias("entry")).select("b", "entry.*")
    return probes.join(index, ["size", "kept", "text"]).select("a", "b")


def similar_texts(left: DataFrame, right: DataFrame, most: int = 1) -> DataFrame:
    """Pairs ``a``, ``b`` with their ``distance``, the fewest characters to insert, delete or replace, up to ``most``.

    ``left`` and ``right`` have one column each, of distinct texts without nulls.
    """
    pairs = texts_to_compare(left, right, most).select("a", "b", F.levenshtein("a", "b", most).alias("distance"))
    return pairs.where("distance >= 0").distinct()
