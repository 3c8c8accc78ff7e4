"""Nearest neighbours by inner product, with a vantage-point tree for each shard.

The largest inner product becomes the smallest distance once every vector gets
one more component that brings all of them to the same norm. Each shard of the
vectors is a tree: a node splits its vectors by their distance to a vantage
point, and the triangle inequality tells which half can't hold a near one.

Trees are planted where the vectors lie, so vectors are never shuffled. Queries
visit them in blocks. A block first searches one tree in 64, which tells how near
a vector must be to count. Of the other trees, only such vectors come back.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.sinks.storage import materialize


class _Nearest:
    """The best ``k`` candidates of each query so far that reach ``least``; ties go to the smaller id."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least
        self.scores = np.full((len(least), k), -np.inf)
        self.ids = np.full((len(least), k), np.iinfo(np.int64).max)

    def border(self, rows: np.ndarray) -> np.ndarray:
        """The score that a further candidate must reach."""
        return np.maximum(self.scores[rows, -1], self.least[rows])

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        near, column = np.nonzero((scores >= self.border(rows)[:, None]) & (scores > -np.inf))
        if not len(near):
            return
        touched = np.unique(near)
        row = np.concatenate([near, np.repeat(touched, self.k)])
        score = np.concatenate([scores[near, column], self.scores[rows[touched]].ravel()])
        found = np.concatenate([ids[column], self.ids[rows[touched]].ravel()])
        order = np.lexsort((found, -score, row))
        row, first = row[order], np.searchsorted(row[order], touched)
        best = order[(first[:, None] + np.arange(self.k)).ravel()]
        self.scores[rows[touched]] = score[best].reshape(-1, self.k)
        self.ids[rows[touched]] = found[best].reshape(-1, self.k)


class VantagePointTree:
    """``vectors`` in ball order; every query batch walks the tree together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm: float, leaf: int = 256):
        self.ids, self.vectors, self.norm = ids, vectors, norm
        missing = np.sqrt(np.maximum(0, norm**2 - (vectors**2).sum(axis=1)))
        self.root = self._build(np.column_stack([vectors, missing]), np.arange(len(ids)), leaf, np.random.default_rng(3))

    def _build(self, lifted: np.ndarray, members: np.ndarray, leaf: int, rng: np.random.Generator) -> tuple:
        if len(members) <= leaf:
            return (members,)
        vantage = lifted[rng.choice(members)]
        distance = np.sqrt(((lifted[members] - vantage) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        half = len(members) // 2
        halves = (self._build(lifted, part, leaf, rng) for part in (members[order[:half]], members[order[half:]]))
        return vantage, distance[order[half]], *halves

    def search(self, ids: np.ndarray, queries: np.ndarray, best: _Nearest, relax: float) -> None:
        """Improve ``best`` by this tree's vectors."""
        length = np.sqrt((queries**2).sum(axis=1))
        lifted = np.column_stack([queries * (self.norm / length)[:, None], np.zeros(len(ids))])

        def radius(rows: np.ndarray) -> np.ndarray:
            """Distance within which a vector can reach the border.

            The square of a distance is exact to about 1e-14 of the squared norm, so
            among nearly equal vectors the distance itself is much less so.
            """
            square = 2 * self.norm**2 - 2 * best.border(rows) * self.norm / length[rows]
            return np.sqrt(np.maximum(0, square) + 1e-12 * self.norm**2)

        def visit(node: tuple, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if len(node) == 1:
                scores = np.einsum("qd,nd->qn", queries[rows], self.vectors[node[0]])
                scores[ids[rows][:, None] == self.ids[node[0]]] = -np.inf
                best.add(rows, scores, self.ids[node[0]])
                return
            vantage, border, inner, outer = node
            beyond = np.sqrt(((lifted[rows] - vantage) ** 2).sum(axis=1)) - border
            inside = beyond < 0
            visit(inner, rows[inside])
            visit(outer, rows[~inside])
            open_ = np.abs(beyond) * relax <= radius(rows)
            visit(outer, rows[inside & open_])
            visit(inner, rows[~inside & open_])

        visit(self.root, np.arange(len(ids)))


def _matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def nearest(
    vectors: DataFrame,
    queries,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    relax: float = 1.0,
    shard_rows: int = 8192,
    query_rows: int = 16384,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that the column ``queries`` selects.

    Returns ``query_id, rank, <key>, score``. A row never finds itself or another
    row of its key; each row of a repeated key has neighbours of its own. With
    ``relax`` 1 the search is exact; larger values skip a half of a tree already
    when it is that many times too close to matter. Vectors that are null or
    zero, hold null or non-finite components, or have another length than most
    take no part. Queries are broadcast, ``query_rows`` at a time; every such block is
    one pass over the trees.
    """
    spark = vectors.sparkSession
    values = F.col(vector).cast("array<double>")
    size = F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x)
    clean = vectors.select(F.col(key).cast("long").alias("id"), queries.alias("query"), values.alias("vector"), size.alias("size"))
    clean = clean.where(F.col("size").between(5e-324, 1.7e308))  # null, NaN and infinite sums fail
    shape = (
        clean.groupBy(F.size("vector").alias("dimension"))
        .agg(F.count("*").alias("rows"), F.count_if("query").alias("queries"), F.max("size").alias("size"))
        .orderBy(F.desc("rows"), "dimension")
        .first()
    )
    kind = vectors.schema[key].dataType.simpleString()
    if shape is None or not shape["queries"]:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{key}` {kind}, score double")
    dimension, norm = shape["dimension"], float(np.sqrt(shape["size"]))
    clean = clean.where(F.size("vector") == dimension)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tree(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            planted = VantagePointTree(table["id"].to_numpy(), _matrix(table["vector"].combine_chunks(), dimension), norm)
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(planted)], pa.binary())], ["tree"])

        waiting, size = [], 0
        for batch in batches:
            while len(batch):
                waiting.append(batch.slice(0, shard_rows - size))
                batch, size = batch.slice(shard_rows - size), size + len(waiting[-1])
                if size == shard_rows:
                    yield tree(waiting)
                    waiting, size = [], 0
        if size:
            yield tree(waiting)

    trees = materialize(clean.select("id", "vector").mapInArrow(plant, "tree binary"))
    trees = trees.withColumn("first", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(64)) == 0)
    many = trees.count() > 64
    blocks = -(-shape["queries"] // query_rows)
    asked = materialize(clean.where("query").select("id", "vector", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias("block")))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "id")

    def search(block: int) -> DataFrame:
        table = asked.where(F.col("block") == block).select("id", "vector").toArrow()
        ids, matrix = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks(), dimension)

        def found(part: DataFrame, least: np.ndarray) -> DataFrame:
            shared = spark.sparkContext.broadcast((ids, matrix, least))

            def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                own, vectors, least = shared.value
                best = _Nearest(least, k)
                for batch in batches:
                    for planted in batch.column(0):
                        pickle.loads(planted.as_py()).search(own, vectors, best, relax)
                query, place = np.nonzero(np.isfinite(best.scores))
                columns = [np.full(len(query), block), query, own[query], best.ids[query, place], best.scores[query, place]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "query", "query_id", "id", "score"])

            return part.select("tree").mapInArrow(visit, "block long, query long, query_id long, id long, score double")

        least = np.full(len(ids), -np.inf)
        if many:
            sample = found(trees.where("first"), least).withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
            sample = sample.select("query", "score").toArrow()
            least[sample["query"].to_numpy()] = sample["score"].to_numpy()
        return found(trees, least)

    return (
        reduce(DataFrame.unionByName, map(search, range(blocks)))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("query_id").cast(kind).alias("query_id"), "rank", F.col("id").cast(kind).alias(key), "score")
    )
