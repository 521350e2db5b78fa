"""Approximate nearest neighbours by largest inner product.

A hierarchical k-means tree is fitted on a bounded sample and every vector goes
to one of its leaves. A query walks the tree best bin first: a priority queue
holds the branches seen so far, and the closest one is opened next. How many
leaves to visit is calibrated on sampled queries with known neighbours. Vectors
and queries then meet leaf by leaf in blocks, where scores are exact.

One extra coordinate gives all vectors the same length, so that the largest
inner product is the smallest distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import stored

SAMPLE = 16_384
BRANCHES = 16
LEAF_SAMPLE = 48
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.97
BLOCK_VECTORS = 4096
QUERIES_PER_BLOCK = 512
#: A task passes its results on once it holds those of so many blocks.
BLOCKS_HELD = 64
#: Neighbouring leaves that travel together: a query goes to each bundle once, whatever it visits there.
BUNDLE = 16
#: A bundle's vectors are packed by this many tasks, since one may hold most of them.
SPREAD = 8


class Tree:
    """Centres of all nodes, and each node's children; leaves are numbered."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 0):
        self.longest, self.rng = longest, np.random.default_rng(seed)
        points = self.lifted(vectors)
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.n_leaves = 0
        self._grow(points)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _grow(self, points: np.ndarray) -> int:
        node = len(self.children)
        self.children.append([])
        self.centres.append(np.zeros((0, points.shape[1])))
        self.leaf.append(-1)
        centres = self._k_means(points) if len(points) > LEAF_SAMPLE else points[:0]
        if len(centres) < 2:
            self.leaf[node] = self.n_leaves
            self.n_leaves += 1
            return node
        nearest = _nearest(points, centres)
        self.centres[node] = centres
        self.children[node] = [self._grow(points[nearest == k]) for k in range(len(centres))]
        return node

    def _k_means(self, points: np.ndarray, rounds: int = 8) -> np.ndarray:
        centres = np.unique(points[self.rng.choice(len(points), min(BRANCHES, len(points)), replace=False)], axis=0)
        for _ in range(rounds):
            nearest = _nearest(points, centres)
            centres = np.stack([points[nearest == k].mean(axis=0) for k in np.unique(nearest)])
        return centres[np.unique(_nearest(points, centres))]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        points, leaves, todo = self.lifted(vectors), np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                leaves[rows] = self.leaf[node]
            elif len(rows):
                nearest = _nearest(points[rows], self.centres[node])
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return leaves

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which the closest open branch leads to them."""
        point = np.append(query * (self.longest / np.linalg.norm(query)), 0.0)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
            else:
                distances = np.square(self.centres[node] - point).sum(axis=1)
                for entry in zip(distances.tolist(), self.children[node]):
                    heapq.heappush(queue, entry)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


def leaves_to_visit(tree: Tree, sample: np.ndarray, k: int, target: float = TARGET_RECALL) -> int:
    """The fewest leaves whose visit finds the target share of the ``k`` nearest
    sampled vectors, over sampled queries."""
    home, places = tree.assign(sample), []
    for row in range(0, len(sample), max(1, len(sample) // CALIBRATION_QUERIES)):
        scores = sample @ sample[row]
        scores[row] = -np.inf
        order = {leaf: place for place, leaf in enumerate(tree.best_first(sample[row]), 1)}
        places += [order[leaf] for leaf in home[np.argsort(-scores)[:min(k, len(sample) - 1)]]]
    return int(np.quantile(places, target, method="higher")) if places else 1


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    rows = len(column)
    return np.asarray(column.flatten(), np.float64).reshape(rows, -1) if rows else np.zeros((0, 0))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of each query row, nearest first.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; ``queries`` is a
    condition that picks the query rows. Vectors that are null, zero, not finite
    or of another length than most, and rows without an id, take no part. Ties
    go to the smaller id; a query with fewer than ``k`` candidates gets them all.
    """
    spark = vectors.sparkSession
    result = "query_id bigint, rank int, vec_id bigint, score double"
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", queries.alias("is_query"), F.col("embedding").cast("array<double>").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"), F.count(F.when(F.col("is_query"), 1)).alias("q"))
    most = sizes.orderBy(F.desc("n"), "d").first()
    if most is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == most["d"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = np.stack(sample.to_list())
    tree = Tree(sample, most["longest"])
    visits = leaves_to_visit(tree, sample, k)
    shared_tree = spark.sparkContext.broadcast(tree)  # its size is bounded by the sample

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = shared_tree.value.assign(_matrix(batch["vector"]))
            yield pa.RecordBatch.from_arrays([pa.array(leaves), batch["vec_id"], batch["vector"]], ["leaf", "vec_id", "vector"])

    assigned = rows.select("vec_id", "vector").mapInArrow(assign, "leaf bigint, vec_id bigint, vector array<double>")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # rows come ordered by leaf
            leaf = batch["leaf"].to_numpy()
            ids, matrix, bundle = batch["vec_id"].to_numpy(), _matrix(batch["vector"]), leaf // BUNDLE
            starts = np.flatnonzero(np.diff(bundle, prepend=-1))
            cuts = sorted({*starts.tolist(), *range(0, len(leaf), BLOCK_VECTORS), len(leaf)})
            blocks = [(int(bundle[a]), leaf[a:b].tolist(), ids[a:b].tobytes(), matrix[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), kinds)], ["bundle", "leaves", "ids", "matrix"])

    spread = F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD))
    blocks = stored(assigned.repartition(F.floor(F.col("leaf") / BUNDLE), spread).sortWithinPartitions("leaf").mapInArrow(
        pack, "bundle bigint, leaves array<bigint>, ids binary, matrix binary"), "vector-blocks")
    in_leaf = blocks.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
    filled = {r["leaf"]: r["n"] for r in in_leaf.collect()}  # a row per leaf

    def visit(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, matrix = table["vec_id"].to_numpy(), _matrix(table["vector"].chunk(0))
        visited = np.zeros((len(ids), -(-shared_tree.value.n_leaves // BUNDLE) * BUNDLE), bool)
        for row, query in enumerate(matrix):
            found = 0
            for place, leaf in enumerate(shared_tree.value.best_first(query)):
                if place >= visits and found > k:
                    break
                found += filled.get(leaf, 0)
                visited[row, leaf] = leaf in filled
        sent = []
        for bundle in range(visited.shape[1] // BUNDLE):
            open_leaves = visited[:, bundle * BUNDLE:(bundle + 1) * BUNDLE]
            rows = open_leaves.any(axis=1)
            if rows.any():
                sent.append((key[0].as_py(), bundle, ids[rows].tobytes(), matrix[rows].tobytes(), open_leaves[rows].tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*sent), kinds)], ["block", "bundle", "query_ids", "queries", "visited"])

    n_blocks = -(-max(most["q"], 1) // QUERIES_PER_BLOCK)
    asked = rows.where("is_query").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).select(
        "block", "vec_id", "vector").repartition(n_blocks, "block").groupBy("block").applyInArrow(
        visit, "block bigint, bundle bigint, query_ids binary, queries binary, visited binary")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}  # of each block of queries, over what this task has seen

        def done() -> Iterator[pa.RecordBatch]:
            for block, found in best.items():
                yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([x.tobytes()]) for x in found)],
                                                 ["block", "query_ids", "ids", "scores"])
            best.clear()

        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                scores = np.frombuffer(row["queries"]).reshape(len(query_ids), -1) @ np.frombuffer(row["matrix"]).reshape(len(ids), -1).T
                visited = np.frombuffer(row["visited"], bool).reshape(len(query_ids), BUNDLE)
                query, other = np.nonzero((query_ids[:, None] != ids) & visited[:, np.array(row["leaves"]) % BUNDLE])
                found = query_ids[query], ids[other], scores[query, other]
                if row["block"] in best:
                    found = tuple(map(np.concatenate, zip(best[row["block"]], found)))
                best[row["block"]] = _best(*found, k)
                if len(best) > BLOCKS_HELD:
                    yield from done()
        yield from done()

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("query_ids", np.int64), ("ids", np.int64), ("scores", np.float64))]
        query, ids, scores = _best(*columns, k)
        first = np.searchsorted(query, query)
        return pa.Table.from_arrays([pa.array(query), pa.array((np.arange(len(query)) - first + 1).astype(np.int32)), pa.array(ids), pa.array(scores)],
                                    ["query_id", "rank", "vec_id", "score"])

    # A query is sent to many bundles, which the planner can't foresee: both sides
    # are shuffled, or all these copies would pass through the driver.
    met = asked.join(blocks.hint("merge"), "bundle").select("block", "query_ids", "queries", "visited", "leaves", "ids", "matrix").mapInArrow(
        score, "block bigint, query_ids binary, ids binary, scores binary")
    return met.groupBy("block").applyInArrow(merge, result)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of each query, ordered by query, score and id."""
    order = np.lexsort((ids, -scores, query))
    in_order = query[order]
    top = order[np.arange(len(order)) - np.searchsorted(in_order, in_order) < k]
    return query[top], ids[top], scores[top]
