"""Approximate nearest neighbours with a hierarchical k-means tree.

A tree of centroids is fitted on a bounded sample and every vector is sent down to its leaf.
A query opens leaves best bin first: a priority queue holds the branches seen so far, the
closest centroid first.  How many leaves a query opens is calibrated: the true neighbours
of some queries are found among all vectors, and visits widen until the leaves opened hold
the wanted share of them.  A query whose leaves hold too few vectors opens more.

Leaves are kept together in shards that fill one task.  A query is first compared with the
leaves it opens in the shard of its closest one.  The tenth-best distance found there bounds the
rest: leaves that lie farther away are skipped, and other shards return only closer vectors.

Equal vectors are searched once: of each distinct vector only the ids that can appear in a
result are kept, so a vector that fills much of the table costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import bounded_sample, read_table, staged

# Vectors that fit the tree.
SAMPLE_VECTORS = 50_000
BRANCHES = 8
# Distinct vectors a leaf should hold; the sample bounds the number of leaves.
LEAF_VECTORS = 200
LEAST_SAMPLE_PER_LEAF = 8
# Queries whose true neighbours calibrate the number of leaves to open.
CALIBRATION_QUERIES = 128
TARGET_RECALL = 0.97
# Vectors that one task holds; a larger leaf is searched in several tasks.
SHARD_VECTORS = 100_000
# Queries that one task compares with them.
QUERY_BLOCK = 200_000


@dataclass(frozen=True)
class CentroidTree:
    """Nodes in breadth-first order; a node without children is a leaf."""

    centroids: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: int, seed: int = 7) -> "CentroidTree":
        rng = np.random.default_rng(seed)
        centroids, children, waiting = [sample.mean(axis=0)], [[]], [(0, sample)]
        for node, rows in waiting:
            if len(rows) <= leaf_size:
                continue
            parts = _split(rows, min(BRANCHES, -(-len(rows) // leaf_size)), rng)
            if len(parts) < 2:
                continue
            for centre, part in parts:
                children[node].append(len(centroids))
                waiting.append((len(centroids), part))
                centroids.append(centre)
                children.append([])
        return cls(np.array(centroids), children)

    @property
    def leaves(self) -> list[int]:
        return [node for node, below in enumerate(self.children) if not below]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by the closest centroid at every level."""
        at = np.zeros(len(vectors), np.int64)
        moving = [0] if self.children[0] else []
        for node in moving:
            rows = np.flatnonzero(at == node)
            if len(rows):
                below = np.array(self.children[node])
                at[rows] = below[_squares(vectors[rows], self.centroids[below]).argmin(axis=1)]
            moving.extend(child for child in self.children[node] if self.children[child])
        return at

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which the search opens them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not below:
                yield node
                continue
            squares = ((self.centroids[below] - query) ** 2).sum(axis=1)
            for square, child in zip(squares.tolist(), below, strict=True):
                heapq.heappush(queue, (square, child))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant per row of ``x``."""
    return (y**2).sum(axis=1) - 2 * x @ y.T


def _split(rows: np.ndarray, parts: int, rng: np.random.Generator) -> list[tuple]:
    centres = rows[rng.choice(len(rows), parts, replace=False)]
    for _ in range(12):
        nearest = _squares(rows, centres).argmin(axis=1)
        used = np.unique(nearest)
        centres = np.array([rows[nearest == k].mean(axis=0) for k in used])
    nearest = _squares(rows, centres).argmin(axis=1)
    return [(centres[k], rows[nearest == k]) for k in np.unique(nearest)]


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    if not len(column):
        return np.zeros((0, 0))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of vectors that are finite, not zero and of the usual length."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        finite & F.exists(vector, lambda x: x != 0)
    )
    usual = rows.groupBy(F.size("vector")).count().orderBy(F.desc("count"), F.desc("size(vector)"))
    length = usual.first()
    return rows.where(F.size("vector") == (length[0] if length else 0))


def search_neighbours(
    vectors: DataFrame,
    is_query,
    neighbours: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """The nearest other vectors of each row for which ``is_query(F.col("id"))`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``distance`` (Euclidean, in double
    precision), the nearest first and equal distances by id.  Vectors that are null, zero
    or hold null or non-finite parts take no part, nor do those whose length is not the
    most frequent one.  With fewer other vectors than ``neighbours`` all are returned.
    """
    spark = vectors.sparkSession
    rows = staged(usable(vectors, id_col, vector_col), "nearest")
    first = Window.partitionBy("vector").orderBy("id")
    distinct = (
        rows.withColumn("copy", F.row_number().over(first))
        .where(F.col("copy") <= neighbours + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    distinct = staged(distinct, "nearest")
    total = distinct.count()
    sample = bounded_sample(
        distinct.withColumn("first", F.element_at("ids", 1)), "first", SAMPLE_VECTORS
    )
    sample = sample.select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    share = len(sample) / total
    leaf_size = max(LEAST_SAMPLE_PER_LEAF, round(LEAF_VECTORS * share))
    tree = CentroidTree.fit(_matrix(sample), leaf_size)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["vector"])
            leaves = tree.leaf_of(matrix)
            away = np.sqrt(((matrix - tree.centroids[leaves]) ** 2).sum(axis=1)) if len(matrix) else leaves
            yield batch.append_column("leaf", pa.array(leaves, pa.int64())).append_column(
                "away", pa.array(away, pa.float64())
            )

    schema = "vector array<double>, ids array<long>, leaf long, away double"
    placed = staged(distinct.mapInArrow(place, schema), "nearest")
    queries = rows.where(is_query(F.col("id")))
    visits = _calibrated_visits(queries, placed, tree, neighbours, target_recall)
    shards = _Shards(tree, placed, visits, neighbours)

    # As many rows as there are leaves, which the sample bounds.
    layout = spark.createDataFrame(shards.layout(), "leaf long, first_shard long, parts long")
    spread = F.col("first_shard") + F.pmod(F.xxhash64("ids"), F.col("parts"))
    points = placed.join(F.broadcast(layout), "leaf").select("vector", "ids", "leaf", spread.alias("shard"))
    blocks = 1 + queries.count() // QUERY_BLOCK
    points = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def compared(opened: DataFrame) -> DataFrame:
        dealt = opened.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        return (
            dealt.groupBy("shard", "block")
            .cogroup(points.groupBy("shard", "block"))
            .applyInArrow(_compare(neighbours), "query_id long, id long, distance double")
        )

    asked = "id long, vector array<double>, bound double, shard long, leaves array<long>"
    unbounded = queries.select("id", "vector", F.lit(float("inf")).alias("bound"))
    near = staged(compared(unbounded.mapInArrow(shards.opened(home=True), asked)), "nearest")
    bounds = near.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= neighbours, F.max("distance")).otherwise(float("inf")).alias("bound")
    )
    bounded = queries.join(bounds, "id", "left").select(
        "id", "vector", F.coalesce("bound", F.lit(float("inf"))).alias("bound")
    )
    further = compared(bounded.mapInArrow(shards.opened(home=False), asked))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    ranked = near.unionByName(further).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "id", "distance")


class _Shards:
    """Which leaves a query opens, and the shards that hold them."""

    def __init__(self, tree: CentroidTree, placed: DataFrame, visits: int, neighbours: int):
        self.tree, self.visits, self.neighbours = tree, visits, neighbours
        found = placed.groupBy("leaf").agg(F.count("*"), F.sum(F.size("ids")), F.max("away")).collect()
        sizes = {leaf: size for leaf, size, _, _ in found}
        self.held = {leaf: ids for leaf, _, ids, _ in found}
        self.radius = {leaf: away for leaf, _, _, away in found}
        # Leaf to its first shard and the number of shards it is spread over.
        self.places: dict[int, tuple[int, int]] = {}
        shard, filled = 0, 0
        for leaf in sorted(sizes):
            parts = -(-sizes[leaf] // SHARD_VECTORS)
            if filled and (parts > 1 or filled + sizes[leaf] > SHARD_VECTORS):
                shard, filled = shard + 1, 0
            self.places[leaf] = (shard, parts)
            if parts > 1:
                shard += parts
            else:
                filled += sizes[leaf]

    def layout(self) -> list[tuple[int, int, int]]:
        return [(leaf, *place) for leaf, place in self.places.items()]

    def leaves_for(self, query: np.ndarray) -> list[int]:
        """The leaves to search, the closest first."""
        leaves, opened, ids = [], 0, 0
        for leaf in self.tree.best_bins(query):
            # One of the ids is the query's own.
            if opened >= self.visits and ids > self.neighbours:
                break
            opened += 1
            ids += self.held.get(leaf, 0)
            if leaf in self.places:
                leaves.append(leaf)
        return leaves

    def opened(self, home: bool):
        """Each query once per shard, with the leaves to search there.

        With ``home`` only the shards of its closest leaf, otherwise all the others; leaves
        that lie wholly beyond the query's bound are skipped.
        """

        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, shards, wanted = [], [], []
                bounds = batch["bound"].to_numpy()
                for row, query in enumerate(_matrix(batch["vector"])):
                    leaves = self.leaves_for(query)
                    first = self.places[leaves[0]] if leaves else (0, 0)
                    at_home = range(first[0], first[0] + max(first[1], 1))
                    away = np.sqrt(((self.tree.centroids[leaves] - query) ** 2).sum(axis=1)) if leaves else []
                    by_shard: dict[int, list[int]] = {}
                    for leaf, distance in zip(leaves, away, strict=True):
                        # A little more than the bound, as distances are rounded.
                        if distance - self.radius[leaf] <= bounds[row] * (1 + 1e-9):
                            start, parts = self.places[leaf]
                            for shard in range(start, start + parts):
                                if (shard in at_home) == home:
                                    by_shard.setdefault(shard, []).append(leaf)
                    at += [row] * len(by_shard)
                    shards += by_shard.keys()
                    wanted += by_shard.values()
                same = pa.array(at, pa.int64())
                columns = [batch[name].take(same) for name in ("id", "vector", "bound")]
                columns += [pa.array(shards, pa.int64()), pa.array(wanted, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "bound", "shard", "leaves"])

        return rows


def _compare(neighbours: int):
    """Compares the queries of a shard with the vectors of the leaves that each one opens."""

    def compare(opened: pa.Table, points: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if opened.num_rows and points.num_rows:
            points = points.sort_by("leaf")
            matrix = _matrix(points["vector"].combine_chunks())
            ids, leaf = points["ids"].combine_chunks(), points["leaf"].to_numpy()
            targets = _matrix(opened["vector"].combine_chunks())
            asked = zip(opened["id"].to_pylist(), targets, opened["bound"].to_pylist(), opened["leaves"], strict=True)
            for query_id, query, bound, leaves in asked:
                ranges = zip(*(np.searchsorted(leaf, leaves.values.to_numpy(), side) for side in ("left", "right")))
                rows = np.concatenate([np.arange(low, high) for low, high in ranges])
                if len(rows):
                    found.extend(_closest(query_id, query, matrix, rows, ids, neighbours, bound))
        columns = zip(*found, strict=True) if found else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["query_id", "id", "distance"],
        )

    return compare


def _closest(
    query_id: int,
    query: np.ndarray,
    matrix: np.ndarray,
    rows: np.ndarray,
    ids: pa.Array,
    neighbours: int,
    bound: float,
) -> list[tuple[int, int, float]]:
    """The nearest ids among some rows, up to ``bound``; all that tie with the last are looked at."""
    distance = _distances(query, matrix[rows])
    most = min(neighbours + 1, len(distance))
    limit = min(bound, np.partition(distance, most - 1)[most - 1])
    near = [
        (float(distance[k]), one)
        for k in np.flatnonzero(distance <= limit).tolist()
        for one in ids[int(rows[k])].as_py()
        if one != query_id
    ]
    return [(query_id, one, d) for d, one in heapq.nsmallest(neighbours, near)]


def _calibrated_visits(
    queries: DataFrame, placed: DataFrame, tree: CentroidTree, neighbours: int, target: float
) -> int:
    """Leaves to open so that ``target`` of the true neighbours lie in them."""
    chosen = bounded_sample(queries, "id", CALIBRATION_QUERIES).toArrow()
    if not chosen.num_rows:
        return 1
    ids = chosen["id"].to_pylist()
    matrix = _matrix(chosen["vector"].combine_chunks())

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, leaves = _matrix(batch["vector"]), batch["leaf"].to_numpy()
            for query, vector in enumerate(matrix):
                distance = _distances(vector, points)
                near = np.argsort(distance, kind="stable")[: neighbours + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(near), query)),
                        pa.array(leaves[near]),
                        pa.array(distance[near]),
                    ],
                    ["query", "leaf", "distance"],
                )

    order = Window.partitionBy("query").orderBy("distance", "leaf")
    truth = (
        placed.mapInArrow(nearest, "query long, leaf long, distance double")
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("rank") <= neighbours + 1) & (F.col("distance") > 0))
        .select("query", "leaf")
        .collect()
    )
    orders = [{leaf: k for k, leaf in enumerate(tree.best_bins(vector), 1)} for vector in matrix]
    needed = sorted(orders[query][leaf] for query, leaf in truth)
    return needed[min(len(needed) - 1, int(target * len(needed)))] if needed else 1


def run_nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    found = search_neighbours(read_table(spark, source_dir, "embeddings"), lambda id: id % 100 == 0)
    return found.select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score")
    )
