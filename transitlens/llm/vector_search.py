"""Exact search for the vectors with the largest integer inner products.

Every task cuts its vectors into shards and builds a KD-tree over each: the rows are halved
at the median of the dimension in which they spread most, down to leaves of a few hundred,
and every node keeps its tight bounding box. The inner product of a query with any vector in
a box is at most that with the box's best corner. A query therefore goes down the tree in the
order of these bounds, best first, and stops at the first that can't reach the k-th best
score it has.

That k-th score is carried from shard to shard. One shard is searched ahead of all others,
and what it finds goes out with the queries, so that no task starts from nothing. Queries
go through a shard together, which makes opening a node one matrix product.

Queries come in blocks of fixed size; each block meets all vectors in one Spark job, and what
it finds is written before the next block comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.plans.workspace import run_dir

#: Integer steps per unit of a component.
SCALE = 256
#: Vectors under one tree, and at most in a leaf.
SHARD_ROWS = 8192
LEAF_ROWS = 256
#: Queries that are sent to all tasks at once.
QUERY_BLOCK = 50_000
#: Queries that go through a tree together.
_TOGETHER = 1024


class KDTree:
    """A KD-tree with the tight bounding box of every node; the rows of a leaf are ordered by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        #: Ids and vectors of each leaf, and the first of the two children of each other node.
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.children: dict[int, int] = {}
        low, high = [], []
        nodes = [np.argsort(ids, kind="stable")]
        while len(low) < len(nodes):
            node = len(low)
            rows = nodes[node]
            part = vectors[rows]
            low.append(part.min(0))
            high.append(part.max(0))
            if len(rows) <= LEAF_ROWS:
                self.leaves[node] = ids[rows], part
                continue
            order = np.argsort(part[:, np.argmax(high[node] - low[node])], kind="stable")
            middle = len(rows) // 2
            self.children[node] = len(nodes)
            nodes += [rows[np.sort(half)] for half in (order[:middle], order[middle:])]
        self.low, self.high = np.stack(low), np.stack(high)

    def bounds(self, queries: np.ndarray, nodes: slice) -> np.ndarray:
        """The largest inner product that each query can have in the box of each of ``nodes``."""
        return np.maximum(queries, 0) @ self.high[nodes].T + np.minimum(queries, 0) @ self.low[nodes].T


class Best:
    """The ``k`` best scores of each query so far, ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int, floor: np.ndarray):
        self.query_ids, self.floor = query_ids, floor
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def reach(self, queries: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The score that a vector needs to be among a query's best."""
        return np.maximum(self.scores[queries, -1], self.floor[queries])

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take up ``scores[i, j]`` of query ``queries[i]`` with ``ids[j]``, which ascend."""
        k = self.scores.shape[1]
        scores = np.where(ids == self.query_ids[queries, None], -np.inf, scores)
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores = np.concatenate([self.scores[queries], np.take_along_axis(scores, top, 1)], 1)
        ids = np.concatenate([self.ids[queries], ids[top]], 1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[queries], self.ids[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(tree: KDTree, queries: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with the vectors of ``tree``.

    Each query opens the node with the highest bound of those it has met, and is done when
    that bound can't reach its k-th best score. Bounds of nodes not met or done are -inf.
    """
    for start in range(0, len(queries), _TOGETHER):
        rows = np.arange(start, min(start + _TOGETHER, len(queries)))
        bounds = np.full((len(rows), len(tree.low)), -np.inf)
        bounds[:, :1] = tree.bounds(queries[rows], slice(1))
        while len(rows):
            node = np.argmax(bounds, axis=1)
            highest = bounds[np.arange(len(rows)), node]
            going = (highest > -np.inf) & (highest >= best.reach(rows))
            rows, bounds, node = rows[going], bounds[going], node[going]
            bounds[np.arange(len(rows)), node] = -np.inf
            for i in np.unique(node).tolist():
                here = np.flatnonzero(node == i)
                asking = queries[rows[here]]
                if i in tree.leaves:
                    ids, vectors = tree.leaves[i]
                    best.add(rows[here], ids, asking @ vectors.T)
                else:
                    both = slice(tree.children[i], tree.children[i] + 2)
                    bounds[here, both] = tree.bounds(asking, both)


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, exact in float64; short ones are filled with 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy().astype(float))
    return rows


def _shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[KDTree]:
    """Trees over at most ``SHARD_ROWS`` rows each."""
    for batch in batches:
        for at in range(0, len(batch), SHARD_ROWS):
            shard = pa.concat_arrays([batch["vector"].slice(at, SHARD_ROWS)])
            yield KDTree(batch["vec_id"].slice(at, SHARD_ROWS).to_numpy(), _integers(shard, width))


def _usable(vector: Column) -> Column:
    """True for a vector without null and non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best matches of each query.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (an array of numbers); ``is_query``
    says which rows ask. Components become ``floor(256 * x)``; the score is the integer
    inner product, and equal scores rank by the smaller ``vec_id``. All rows are candidates
    but those with the query's own id. With fewer than ``k`` candidates, all are returned.

    Rows without an id, and vectors that are null or hold a null, NaN or infinite component,
    take no part; a vector shorter than others counts as filled with zeros. A repeated row
    is a candidate each time, and asks once. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("vector"))
    )
    asking = usable.where("asks").dropDuplicates(["vec_id"])
    width, = usable.agg(F.max(F.size("vector"))).first()
    blocks = asking.count() // QUERY_BLOCK + 1
    schema = "query_id long, vec_id long, score long"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    folder, found = run_dir(spark, "nearest_vectors"), []
    for block in range(blocks):
        # A block has about QUERY_BLOCK rows, however many queries there are.
        rows = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow()
        if not len(rows):
            continue
        ids = rows["vec_id"].to_numpy()
        queries = _integers(rows["vector"].combine_chunks(), width)
        ahead = Best(ids, k, np.full(len(ids), -np.inf))
        for tree in _shards(iter(usable.select("vec_id", "vector").limit(SHARD_ROWS).toArrow().to_batches()), width):
            search(tree, queries, ahead)
        sent = spark.sparkContext.broadcast((ids, queries, ahead.reach()))

        def look(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, queries, floor = sent.value
            best = Best(ids, k, floor)
            for tree in _shards(batches, width):
                search(tree, queries, best)
            some = best.scores > -np.inf
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, some.sum(1))), pa.array(best.ids[some]), pa.array(best.scores[some].astype(np.int64))],
                ["query_id", "vec_id", "score"],
            )

        every = usable.select("vec_id", "vector").mapInArrow(look, schema)
        ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(f"{folder}/{block}")
        ranked.select("query_id", "rank", "vec_id", "score").write.parquet(found[-1])
        sent.destroy()
    ranks = "query_id long, rank int, vec_id long, score long"
    return spark.read.schema(ranks).parquet(*found) if found else spark.createDataFrame([], ranks)
