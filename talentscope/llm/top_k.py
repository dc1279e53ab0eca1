"""Exact search for the largest inner products, by branch and bound over ball trees."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.llm.storage import materialise

#: Vectors of one tree, about.
SHARD = 16_384
LEAF = 128


class BallTree:
    """Vectors in nested balls. A node is (centre, radius, from, to, left, right); leaves have no children."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.arange(len(ids))
        self.root = self._node(0, len(ids)) if len(ids) else None
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _node(self, start: int, stop: int) -> tuple:
        rows = self.order[start:stop]
        points = self.vectors[rows]
        centre = points.mean(0)
        apart = np.linalg.norm(points - centre, axis=1)
        radius = float(apart.max())
        if stop - start <= LEAF or radius == 0:
            return centre, radius, start, stop, None, None
        # Halves by nearness to two far points; equal halves, so depth stays logarithmic.
        far = points[apart.argmax()]
        other = points[np.linalg.norm(points - far, axis=1).argmax()]
        middle = (stop - start) // 2
        self.order[start:stop] = rows[np.argpartition(points @ (other - far), middle)]
        return centre, radius, start, stop, self._node(start, start + middle), self._node(start + middle, stop)

    def search(self, own: int, query: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
        """The ``k`` best (score, -id) for a query, but for its own id and scores below ``floor``.

        The ball with the highest bound is opened next, until no bound
        reaches the k-th score; equal scores are looked at, as ids decide.
        """
        length, best, count = float(np.linalg.norm(query)), [], 0
        if self.root is None:
            return best

        def bound(node: tuple) -> float:
            high = float(query @ node[0]) + length * node[1]
            return high + 1e-9 * (abs(high) + length * node[1]) + 1e-9

        heap = [(-bound(self.root), count, self.root)]
        while heap:
            high, _, node = heapq.heappop(heap)
            if -high < floor:
                break
            if node[4] is not None:
                for child in node[4:]:
                    if (reach := bound(child)) >= floor:
                        count += 1
                        heapq.heappush(heap, (-reach, count, child))
                continue
            scores = self.vectors[node[2]:node[3]] @ query
            for i in np.flatnonzero(scores >= floor):
                row = int(self.ids[node[2] + i])
                if row != own and (len(best) < k or (scores[i], -row) > best[0]):
                    if same := [b for b in best if b[1] == -row]:  # another row of this id
                        best[best.index(same[0])] = max(same[0], (float(scores[i]), -row))
                        heapq.heapify(best)
                        continue
                    (heapq.heappushpop if len(best) == k else heapq.heappush)(best, (float(scores[i]), -row))
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def search_shards(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted by shard, its vectors before its queries: build the tree, then stream the queries through it."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, vectors, tree = None, [], [], None
        for batch in batches:
            found = []
            # A batch may hold several shards, and so vectors of several lengths.
            places = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)] if len(places) else []
            for start, stop in zip(cuts, cuts[1:]):
                part = batch.slice(start, stop - start)
                if places[start] != shard:
                    shard, ids, vectors, tree = places[start], [], [], None
                size = len(part.column("vector")[0])
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(stop - start, size)
                for query, own, floor, row in zip(part.column("query").to_pylist(), part.column("id").to_pylist(),
                                                  part.column("floor").to_pylist(), values):
                    if not query:
                        ids.append(own)
                        vectors.append(row)
                        continue
                    if tree is None:
                        tree = BallTree(np.array(ids, np.int64), np.array(vectors).reshape(len(ids), size))
                    found += [(own, -i, s) for s, i in tree.search(own, row, k, -np.inf if floor is None else floor)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in
                                              enumerate((pa.int64(), pa.int64(), pa.float64()))], names=["query", "id", "score"])

    return work


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "vector", shard: int = SHARD) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, id and ``score``.

    Vectors are dealt to shards by hash, each with a tree of its own. A query
    is first answered in one shard; its k-th score there goes along to all
    others as the least score worth looking for. Each shard takes queries as a
    stream, however many there are.

    Vectors are arrays of numbers, all of whole numbers for exact scores
    (below 2^53). Rows without an id, and vectors that are null or hold null
    or non-finite numbers, take no part; vectors are compared with those of
    their length. A query never finds rows with its own id. Where an id has
    several rows, among vectors or queries, each pair of ids counts once, by
    its best score. Ties go to the smaller id. Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")) \
            .where(F.col("id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
                                                      & ~F.isnan(x)))

    rows, asked = usable(vectors), usable(queries).distinct()
    shards = max(1, -(-rows.count() // shard))

    def placed(df: DataFrame, at: F.Column, query: bool, floor: F.Column) -> DataFrame:
        return df.select(F.struct(F.size("vector").alias("length"), at.alias("at")).alias("place"),
                         F.lit(query).alias("query"), "id", floor.alias("floor"), "vector")

    def answered(questions: DataFrame) -> DataFrame:
        both = placed(rows, F.pmod(F.xxhash64("id"), F.lit(shards)), False, F.lit(None).cast("double")).union(questions)
        return both.repartition("place").sortWithinPartitions("place", "query") \
            .select(F.xxhash64("place").alias("shard"), "query", "id", "floor", "vector") \
            .mapInArrow(search_shards(k), "query long, id long, score double")

    home = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards))
    first = materialise(answered(placed(asked, home, True, F.lit(None).cast("double"))))
    reached = first.groupBy("query").agg(F.when(F.count_distinct("id") >= k, F.min("score")).alias("reached")) \
        .withColumnRenamed("query", "_asked")
    others = asked.join(reached, F.col("id") == F.col("_asked"), "left") \
        .withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).where(F.col("at") != home)
    found = first.union(answered(placed(others, F.col("at"), True, F.col("reached")))) if shards > 1 else first
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")
