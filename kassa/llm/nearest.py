"""Approximate nearest neighbours by cosine, from balanced posting lists.

Every vector is listed under its nearest centroid, and a vector near a boundary
under up to four.  A query reads the lists whose centroids are not much farther
from it than the nearest one, and further lists while these hold too few vectors.
Vectors find their lists in a graph of the centroids that fits in memory; the
far fewer queries are compared with every centroid, so that they miss none.  The centroids are fitted to a bounded sample, every vector is indexed.

Memory bounds the number of lists, so those of a large table are crowded.  A
crowded list is divided by centroids of its own, in the same way, which keeps
what a query reads at one size while the table grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from kassa.llm.centroids import CentroidGraph, balanced_centroids
from kassa.llm.staging import staged
from kassa.session import read_table

SAMPLE = 20_000
ROWS_PER_LIST = 500
MOST_LISTS = 4096
CROWDED = 4000
COPIES = 4
COPY_REACH = 1.15
QUERY_REACH = 1.22
CELL_ROWS = 20_000
CELL_QUERIES = 2_000
NAMES = ["list", "part", "home", "distance", "id", "vector"]
Lists = tuple[np.ndarray, np.ndarray, np.ndarray]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of an array column of one length, in double precision."""
    flat = np.asarray(column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten(), float)
    return flat.reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Left out are rows without an id, and vectors that are null, zero, hold a
    null or a number that is not finite, or have another length than most.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def fit(rows: DataFrame, sample: int = SAMPLE) -> CentroidGraph | None:
    """Centroids of a sample of at most ``sample`` vectors, picked by a hash of their ids."""
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    if not len(picked):
        return None
    distinct = np.unique(_unit(_matrix(picked.column("vector"))), axis=0)
    count = min(MOST_LISTS, -(-rows.count() // ROWS_PER_LIST), -(-len(distinct) // 4))
    return CentroidGraph(balanced_centroids(distinct, count))


def _schema(rows: DataFrame) -> str:
    return f"list int, part int, home boolean, distance double, id long, vector {rows.schema['vector'].dataType.simpleString()}"


def _near(graph: CentroidGraph, vectors: np.ndarray) -> Lists:
    """For unit vectors to index: lists, nearest first, their distances, and which to take, ``COPIES`` at most."""
    found, distance = graph.search(vectors, 32, COPY_REACH)
    return found, distance, (distance <= COPY_REACH * distance[:, :1] + 1e-9) & (np.arange(found.shape[1]) < COPIES)


def _readable(graph: CentroidGraph, homes: np.ndarray, k: int, vectors: np.ndarray) -> Lists:
    """For unit queries: lists, their distances, and which to read: those within reach, and more until they hold ``k`` other vectors."""
    found, distance = graph.ranked(vectors)
    # Every vector has one home, so homes count no vector twice; one of them is the query's own.
    nearer = np.cumsum(homes[found], 1) - homes[found]
    return found, distance, (distance <= QUERY_REACH * distance[:, :1] + 1e-9) | (nearer < k + 1)


def _under(rows: pa.RecordBatch, lists: Lists) -> tuple[pa.RecordBatch, pa.Array, np.ndarray, pa.Array]:
    """A row for each list taken, with the list, whether it is the nearest, and its distance."""
    found, distance, taken = lists
    row, at = np.nonzero(taken)
    return rows.take(pa.array(row)), pa.array(found[row, at].astype(np.int32)), at == 0, pa.array(distance[row, at])


def _listed(rows: DataFrame, lists: Callable[[np.ndarray], Lists]) -> DataFrame:
    """Each vector with all its lists, of which the nearest is marked ``home``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                kept, found, nearest, distance = _under(some, lists(_unit(_matrix(some.column("vector")))))
                whole = pa.array(np.zeros(len(found), np.int32))
                yield pa.RecordBatch.from_arrays([found, whole, pa.array(nearest), distance, kept.column("id"), kept.column("vector")], NAMES)

    return rows.mapInArrow(assign, _schema(rows))


def _part_centers(index: DataFrame, crowded: DataFrame) -> DataFrame:
    """Centroids of the parts of each crowded list, fitted to a sample of it: ``list``, ``part`` and ``center``."""
    count = F.least(F.lit(MOST_LISTS), F.ceil(F.col("homes") / ROWS_PER_LIST)).cast("int")
    rows = index.where("home").join(F.broadcast(crowded.withColumn("parts", count)), "list")
    # About 16 vectors for each part, at least 32 in all or the whole list.
    sample = rows.where(F.pmod(F.xxhash64("id"), "homes") < F.least(F.lit(SAMPLE), 16 * F.col("parts")))

    def centers(table: pa.Table) -> pa.Table:
        distinct = np.unique(_unit(_matrix(table.column("vector"))), axis=0)
        found = balanced_centroids(distinct, min(table.column("parts")[0].as_py(), -(-len(distinct) // 4)))
        numbers = np.arange(len(found), dtype=np.int32)
        return pa.table({"list": pa.array([table.column("list")[0].as_py()] * len(found), pa.int32()), "part": numbers, "center": found.tolist()})

    return sample.select("list", "parts", "vector").groupBy("list").applyInArrow(centers, "list int, part int, center array<double>")


def _divided(rows: DataFrame, centers: DataFrame, lists: Callable[[CentroidGraph, np.ndarray, np.ndarray, np.ndarray], Lists]) -> DataFrame:
    """Rows of crowded lists under the parts of their list.

    ``centers`` has ``list``, ``part``, ``center`` and ``homes``.  ``lists`` gets
    the parts' graph and homes, and the rows' ``home`` and unit vectors.  A list
    is dealt into blocks of bounded size, and each gets all centroids of the parts.
    """
    # One row per crowded list.
    blocks = F.broadcast(staged(rows.groupBy("list").agg(F.ceil(F.count("id") / CELL_ROWS).cast("int").alias("blocks")), "blocks"))
    left = rows.join(blocks, "list").select(*NAMES, F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    right = centers.join(blocks, "list").select("list", "part", "center", "homes", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def assign(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("part")
        graph, homes = CentroidGraph(_matrix(known.column("center"))), np.asarray(known.column("homes"))
        out = []
        for start in range(0, len(rows), 500):
            some = rows.slice(start, 500)
            home = np.asarray(some.column("home"))
            kept, found, nearest, distance = _under(some, lists(graph, homes, home, _unit(_matrix(some.column("vector")))))
            still = pa.array(np.asarray(kept.column("home")) & nearest)
            out.append(pa.table([kept.column("list"), found, still, distance, kept.column("id"), kept.column("vector")], NAMES))
        return pa.concat_tables(out)

    return left.groupBy("list", "block").cogroup(right.groupBy("list", "block")).applyInArrow(assign, _schema(rows))


def _parted(index: DataFrame, queries: DataFrame, crowded: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Postings and queries with the rows of crowded lists moved to the parts of these."""

    def near(graph: CentroidGraph, homes: np.ndarray, home: np.ndarray, vectors: np.ndarray) -> Lists:
        found, distance, taken = _near(graph, vectors)
        # What is a copy already gets no further copies.
        return found, distance, taken & (home[:, None] | (np.arange(found.shape[1]) == 0))

    def readable(graph: CentroidGraph, homes: np.ndarray, home: np.ndarray, vectors: np.ndarray) -> Lists:
        return _readable(graph, homes, k, vectors)

    # One row per list, of which there are at most MOST_LISTS.
    crowded = F.broadcast(crowded)
    whole = lambda table: table.join(crowded, "list", "left_anti").select(NAMES)
    inside = lambda table: table.join(crowded, "list", "left_semi").select(NAMES)
    centers = staged(_part_centers(index, crowded).withColumn("homes", F.lit(0).cast("long")), "part-centers")
    index = staged(whole(index).unionByName(_divided(inside(index), centers, near)), "part-postings")
    homes = index.where("home").groupBy("list", "part").agg(F.count("id").alias("homes"))
    counted = centers.drop("homes").join(homes, ["list", "part"], "left").fillna(0, ["homes"])
    read = whole(queries).unionByName(_divided(inside(queries), counted, readable))
    # Parts were chosen within each list; of all of a query's, the far ones are not read.
    by_distance = W.partitionBy("id").orderBy("distance", "list", "part")
    read = read.join(homes, ["list", "part"], "left").fillna(0, ["homes"])
    nearer = F.sum("homes").over(by_distance) - F.col("homes")
    read = read.withColumn("nearer", nearer).withColumn("least", F.min("distance").over(W.partitionBy("id")))
    return index, staged(read.where((F.col("distance") <= QUERY_REACH * F.col("least") + 1e-9) | (F.col("nearer") < k + 1)).select(NAMES), "part-queries")


def _best(k: int):
    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The ``k`` nearest rows of one cell for each of its queries."""
        out: list[tuple[int, int, float]] = []
        if len(queries) and len(rows):
            asked, ids = queries.column("id").to_pylist(), np.asarray(rows.column("id"))
            q, x = _matrix(queries.column("vector")), _matrix(rows.column("vector"))
            lengths = np.sqrt((x * x).sum(1))
            for query, vector, near in zip(asked, q, (q @ x.T) / lengths / np.sqrt((q * q).sum(1))[:, None]):
                near[ids == query] = -2
                least = np.partition(near, -k)[-k] if len(near) > k else -1.5
                at = np.flatnonzero((near >= least - 1e-9) & (near > -1.5))
                # Summed row by row, so that equal vectors have equal scores and ties go by id.
                exact = (x[at] * vector).sum(1) / (lengths[at] * np.sqrt((vector * vector).sum()))
                for i in np.lexsort((ids[at], -exact))[:k]:
                    out.append((query, int(ids[at[i]]), float(exact[i])))
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    return best


def nearest(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for every row that meets ``is_query`` (a condition on ``id``).

    A list is compared in cells of bounded size: its vectors and its queries
    are each dealt into as many parts as their counts ask for, so a vector
    shared by a third of the rows fills many cells.  Returns ``query_id``,
    ``rank`` from 1, ``id_col`` and ``score``, the cosine of the original
    vectors; equal scores are ranked by id.  Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    # Of rows that repeat an id, the one with the lowest vector stands for all.
    rows = staged(usable(vectors, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    graph = spark.sparkContext.broadcast(fit(rows))
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    if graph.value is None:
        return empty
    index = staged(_listed(rows, lambda vectors: _near(graph.value, vectors)), "postings")
    sizes = staged(index.where("home").groupBy("list").agg(F.count("id").alias("homes")), "sizes")
    homes = np.zeros(len(graph.value.centers), int)
    for row in sizes.collect():
        homes[row["list"]] = row["homes"]
    queries = staged(_listed(rows.where(is_query), lambda vectors: _readable(graph.value, homes, k, vectors)), "queries")
    if (homes > CROWDED).any():
        index, queries = _parted(index, queries, sizes.where(F.col("homes") > CROWDED), k)

    def parts(table: DataFrame, name: str, most: int) -> DataFrame:
        return table.groupBy("list", "part").agg(F.ceil(F.count("id") / most).cast("int").alias(name))

    # Only a few numbers per list.  Spark broadcasts them if they are small.
    grid = staged(parts(index, "row_parts", CELL_ROWS).join(parts(queries, "query_parts", CELL_QUERIES), ["list", "part"]), "grid")
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cell = ["list", "part", "q", "r"]
    left = queries.join(grid, ["list", "part"]).select("list", "part", dealt("query_parts").alias("q"), every("row_parts").alias("r"), "id", "vector")
    right = index.join(grid, ["list", "part"]).select("list", "part", every("query_parts").alias("q"), dealt("row_parts").alias("r"), "id", "vector")
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_best(k), "query_id long, id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.dropDuplicates(["query_id", "id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest(read_table(spark, root, "embeddings"), "id % 50 = 0")
