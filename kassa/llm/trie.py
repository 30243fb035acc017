"""What conversations share from their start, as a trie with a node for every common beginning.

A beginning is named by a digest that chains its turns, so equal beginnings have
equal names in every task.  Each task inserts its conversations in batches into
a z-fast trie: nodes with one child are joined to edges, and a hash table holds
every edge under its handle, the depth on it that is divisible by the highest
power of two.  A binary search over such depths finds the edge on which a
conversation leaves the trie.  When a trie is full, its edges are expanded to
nodes again, and Spark adds up the nodes of all tries by name.

So a beginning that a third of all conversations share is one row from each
trie.  A long conversation is inserted in pieces of ``PIECE`` turns.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.staging import staged

PIECE = 1000
FULL = 200_000
ABOVE, ROOT = b"", bytes(16)

PIECES = "conv_id long, base long, names array<binary>, sizes array<long>, last boolean"
NODES = "name binary, above binary, depth long, before long, n_convs long, conv_id long, own long, shared long, leaves long"


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Edge:
    """Nodes with one child each, from depth ``low + 1`` to ``high`` of a path of names."""

    __slots__ = ("low", "high", "names", "sizes", "parent", "count", "least", "shared", "leaves")

    def __init__(self, low: int, high: int, names: list[bytes], sizes: list[int], parent: Edge | None):
        self.low, self.high, self.names, self.sizes, self.parent = low, high, names, sizes, parent
        self.count = self.shared = self.leaves = 0
        self.least: tuple[int, int] | None = None

    def add(self, count: int, least: tuple[int, int], shared: int, leaves: int) -> None:
        self.count += count
        self.least = least if self.least is None else min(self.least, least)
        self.shared += shared
        self.leaves += leaves


class ZFastTrie:
    """Paths of names, where an equal name means an equal path up to it.  ``names[0]`` stands above the trie."""

    def __init__(self) -> None:
        self.root = Edge(0, 0, [ABOVE], [0], None)
        self.handles: dict[bytes, Edge] = {}
        self.tops: dict[bytes, Edge] = {}
        self.edges: list[Edge] = []

    def exit(self, names: list[bytes]) -> Edge:
        """The edge on which a path leaves the trie, or at whose lower end it stops or branches off."""
        edge, low, high = self.root, 0, len(names) - 1
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(names[at])
            if found is None:
                high = at - 1
            elif found.high < len(names) and names[found.high] == found.names[found.high]:
                edge, low = found, found.high
            else:
                return found
        # The path may still end before the handle of the next edge.
        return self.tops.get(names[edge.high + 1], edge) if edge.high + 1 < len(names) else edge

    def insert(self, names: list[bytes], sizes: list[int], conv: int, own: int, leaf: int) -> None:
        edge = self.exit(names)
        shared = range(edge.low + 1, min(edge.high, len(names) - 1) + 1)
        common = edge.low + bisect_left(shared, True, key=lambda i: names[i] != edge.names[i])
        if common < edge.high:
            edge = self._split(edge, common)
        if common < len(names) - 1:
            edge = self._link(Edge(common, len(names) - 1, names, sizes, edge))
            self.edges.append(edge)
        edge.add(1, (conv, own), own, leaf)

    def _link(self, edge: Edge) -> Edge:
        self.tops[edge.names[edge.low + 1]] = edge
        self.handles[edge.names[fattest(edge.low, edge.high)]] = edge
        return edge

    def _split(self, edge: Edge, at: int) -> Edge:
        """Cut an edge below depth ``at`` and return its upper part."""
        del self.handles[edge.names[fattest(edge.low, edge.high)]]
        upper = Edge(edge.low, at, edge.names, edge.sizes, edge.parent)
        edge.low, edge.parent = at, upper
        self.edges.append(upper)
        self._link(edge)
        return self._link(upper)

    def nodes(self, base: int) -> Iterator[tuple]:
        """Expand the edges: every node with the figures of the paths through it; columns as in ``NODES``."""
        for edge in sorted(self.edges, key=lambda e: -e.high):
            edge.parent.add(edge.count, edge.least, edge.shared, edge.leaves)
            figures = (edge.count, *edge.least, edge.shared, edge.leaves)
            for d in range(edge.low + 1, edge.high + 1):
                yield edge.names[d], edge.names[d - 1], base + d - 1, edge.sizes[d - 1], *figures


def _chain(piece: int):
    """Name every beginning of the conversations, which arrive in order, each after a row that opens it."""
    schema = pa.schema([("conv_id", pa.int64()), ("base", pa.int64()), ("names", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("last", pa.bool_())])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, base, names, sizes = None, 0, [], []
        for batch in batches:
            done = []
            for conv, opens, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "opens", "role", "text"))):
                if opens:
                    if names:
                        done.append((current, base, names, sizes, True))
                    current, base, names, sizes = conv, 0, [ABOVE, ROOT], [0, 0]
                    continue
                if len(names) > piece:
                    done.append((current, base, names, sizes, False))
                    base, names, sizes = base + len(names) - 1, names[-1:], sizes[-1:]
                body = text.encode()
                names.append(blake2b(names[-1] + f"{len(role)}:{role}".encode() + body, digest_size=16).digest())
                sizes.append(sizes[-1] + len(body))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if names:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (current, base, names, sizes, True)))], schema)

    return chain


def _grow(full: int):
    """Insert pieces into tries, one for each depth at which pieces begin, and expand them when they are full."""
    types = {"binary": pa.binary(), "long": pa.int64()}
    schema = pa.schema([(c, types[t]) for c, t in (column.split() for column in NODES.split(", "))])

    def expanded(tries: dict[int, ZFastTrie]) -> Iterator[pa.RecordBatch]:
        rows = [node for base, trie in tries.items() for node in trie.nodes(base)]
        tries.clear()
        for at in range(0, len(rows), 10_000):
            columns = zip(*rows[at : at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, held = defaultdict(ZFastTrie), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for piece in batch.slice(at, 500).to_pylist():
                    tries[piece["base"]].insert(piece["names"], piece["sizes"], piece["conv_id"], piece["own"], piece["leaf"])
                    held += len(piece["names"])
                    if held > full:
                        yield from expanded(tries)
                        held = 0
        yield from expanded(tries)

    return grow


def _nodes(pieces: DataFrame, full: int) -> DataFrame:
    """All nodes of the trie, with the figures of all conversations through them."""
    least = F.min(F.struct("conv_id", "own"))
    same = [F.first(c).alias(c) for c in ("above", "depth", "before")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "shared", "leaves")]
    grown = pieces.select("conv_id", "base", "names", "sizes", "own", "leaf").mapInArrow(_grow(full), NODES)
    return grown.groupBy("name").agg(least.alias("least"), *same, *sums).select("name", "above", "depth", "before", "n_convs", "least.*", "shared", "leaves")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids that arrive for each name, in order, as one text per batch."""
    for batch in batches:
        joined: dict[bytes, list[int]] = defaultdict(list)
        for name, conv in zip(batch.column("ending").to_pylist(), batch.column("conv_id").to_pylist()):
            joined[name].append(conv)
        columns = [pa.array([*joined], pa.binary()), pa.array([c[0] for c in joined.values()], pa.int64()), pa.array([",".join(map(str, c)) for c in joined.values()], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["ending", "first", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of all texts of a name, joined by commas as they arrive."""
    names, current, digest = ["ending", "ends_sha256"], None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("ending").to_pylist(), batch.column("ids").to_pylist()):
            if name == current:
                digest.update(f",{ids}".encode())
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = name, sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, piece: int = PIECE, full: int = FULL) -> DataFrame:
    """A row for every beginning that some conversation has, down from the empty one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; order and nulls are
    as for ``repair.repaired``, and rows without ``conv_id`` are left out.
    ``conversations`` may name all ids, so that those without turns count too.

    Returns ``conv_id`` (smallest with this beginning), ``depth`` (its number of
    turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    below, or this one, without children), ``saved_tokens`` (bytes of text that
    need no second processing at or below this node) and ``ends_sha256`` (digest
    of the ids that end here).
    """
    turn, role, text = F.col("turn").cast("long"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("opens"), turn.alias("turn"), role.alias("role"), text.alias("text"))
    ids = (turns if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))).select(F.col("conv_id").cast("long")).distinct()
    openings = ids.select("conv_id", F.lit(True).alias("opens"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    ordered = rows.unionByName(openings).where("conv_id is not null").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("opens").desc(), "turn", "role", "text")
    pieces = staged(ordered.mapInArrow(_chain(piece), PIECES), "beginnings")

    # The smallest conversation with a beginning owns it.  What the others have above their first own node is shared.
    first = staged(_nodes(pieces.withColumns({"own": F.lit(0).cast("long"), "leaf": F.lit(0).cast("long")}), full), "trie")
    children = first.groupBy(F.col("above").alias("name")).agg(F.count("name").alias("n_children"))
    ends = pieces.where("last").select("conv_id", F.element_at("names", -1).alias("ending"), F.element_at("sizes", -1).alias("size"))
    owned = first.groupBy("conv_id").agg(F.min_by("before", "depth").alias("before"), F.max_by("name", "depth").alias("deepest"))
    childless = first.join(children, "name", "left_anti").select(F.col("name").alias("deepest"), F.lit(1).cast("long").alias("leaf"))
    weights = ends.join(owned.join(childless, "deepest", "left"), "conv_id", "left").select(
        "conv_id", F.coalesce("before", "size").alias("own"), F.coalesce("leaf", F.lit(0).cast("long")).alias("leaf")
    )
    nodes = _nodes(pieces.join(weights, "conv_id"), full)

    # Ranges spread an ending that many conversations share; only its joined ids meet in one task.
    ranges = ends.select("ending", "conv_id").repartitionByRange("ending", "conv_id").sortWithinPartitions("ending", "conv_id")
    joined = ranges.mapInArrow(_join_ids, "ending binary, first long, ids string")
    ending = joined.repartition("ending").sortWithinPartitions("ending", "first").mapInArrow(_digest, "ending binary, ends_sha256 string")
    parents = first.select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(children, "name", "left")
        .join(parents, "above", "left")
        .join(ending.withColumnRenamed("ending", "name"), "name", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            (F.col("shared") - F.col("own") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
