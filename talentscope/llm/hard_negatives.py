"""Hard negatives for contrastive training: rows of other labels that score close to, but below, an anchor's positives.

Candidates lie in blocks along a Hilbert curve, so that rows of a block are
alike. Beside the rows, each block holds the least and greatest value of every
dimension. From these alone follows between which bounds its scores with an
anchor lie, and so whether any of them can fall into one of the anchor's windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.llm.storage import materialise
from talentscope.session import fresh_location

#: Rows of a block, and blocks that one task writes, about.
BLOCK, BLOCKS_TOGETHER = 1024, 16
#: Anchors sent to the executors at a time; more take further passes over the blocks.
ANCHORS_AT_ONCE = 4096
#: Bits of each dimension that place a row on the curve.
BITS = 4

_BLOCKS = "ids binary, labels binary, vectors binary, low array<double>, high array<double>"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> list[bytes]:
    """Where points of a grid (rows of whole numbers below 2^bits) lie on the Hilbert curve, as keys that sort in its order."""
    x = cells.astype(np.int64).T.copy()
    last = x.shape[0] - 1
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            # The cell's part of the curve is turned or mirrored so that it begins where the part before it ends.
            mirrored = (axis >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            axis ^= swapped
    for i in range(last):
        x[i + 1] ^= x[i]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[last] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    digits = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)]).reshape(-1, x.shape[1])
    return [row.tobytes() for row in np.packbits(digits.T.astype(np.uint8), axis=1)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, short ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def write_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Store ``id``, ``label`` and ``vector`` in blocks along the curve; returns the blocks and the length of their vectors."""
    extent = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    count, width, least, greatest = extent[0], extent[1] or 0, extent[2] or 0.0, extent[3] or 0.0
    step = max(greatest - least, 1e-300) / ((1 << BITS) - 1)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip((_matrix(batch.column("vector"), width) - least) / step, 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells) if width else [b""] * len(cells), pa.binary())],
                                             names=[*batch.schema.names, "key"])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = pa.Table.from_batches([], pa.schema([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.float64()))]))

        def block(table: pa.Table) -> pa.RecordBatch:
            table = table.sort_by("id").combine_chunks()
            vectors = _matrix(table.column("vector").chunk(0), width)
            values = [table.column("id").to_numpy().tobytes(), table.column("label").to_numpy().tobytes(), vectors.tobytes()]
            return pa.RecordBatch.from_arrays([*(pa.array([v], pa.binary()) for v in values),
                                               *(pa.array([v], pa.list_(pa.float64())) for v in (vectors.min(0), vectors.max(0)))],
                                              names=["ids", "labels", "vectors", "low", "high"])

        for batch in batches:
            waiting = pa.concat_tables([waiting, pa.Table.from_batches([batch.select(["id", "label", "vector"])]).cast(waiting.schema)])
            while waiting.num_rows >= BLOCK:
                yield block(waiting.slice(0, BLOCK))
                waiting = waiting.slice(BLOCK)
        if waiting.num_rows:
            yield block(waiting)

    path = fresh_location(rows.sparkSession, "vector_blocks")
    rows.mapInArrow(placed, "id long, label long, vector array<double>, key binary") \
        .repartitionByRange(max(1, -(-count // (BLOCK * BLOCKS_TOGETHER))), "key", "id").sortWithinPartitions("key", "id") \
        .mapInArrow(gathered, _BLOCKS).withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path), width


class Anchors:
    """Some anchors as arrays. Their windows go beside them: the anchor's place, and 100 times the least and greatest score."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.combine_chunks()
        self.ids, self.labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        self.vectors = _matrix(rows.column("vector").chunk(0), width) if rows.num_rows else np.empty((0, width))

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have with a row between ``low`` and ``high`` in every dimension."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        least, greatest = up @ low + down @ high, up @ high + down @ low
        # Sums of rounded products; whole numbers are exact.
        spare = 1e-9 * (up @ np.maximum(abs(low), abs(high)) - down @ np.maximum(abs(low), abs(high)))
        return least - spare, greatest + spare


class Best:
    """The ``k`` highest scores met so far, ties to the smaller id, for each of many questions."""

    def __init__(self, k: int):
        self.k, self.kept = k, {}

    def floor(self, question: int) -> float:
        scores, _ = self.kept.get(question, ((), ()))
        return scores[-1] if len(scores) == self.k else -np.inf

    def offer(self, question: int, scores: np.ndarray, ids: np.ndarray) -> None:
        if question in self.kept:
            scores, ids = np.append(self.kept[question][0], scores), np.append(self.kept[question][1], ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.kept[question] = scores[order], ids[order]

    def batch(self) -> pa.RecordBatch:
        rows = [(q, int(i), float(s)) for q, (scores, ids) in self.kept.items() for s, i in zip(scores, ids)]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                           enumerate((pa.int64(), pa.int64(), pa.float64()))], names=["question", "id", "score"])


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield (np.frombuffer(row["ids"].as_py(), np.int64), np.frombuffer(row["labels"].as_py(), np.int64),
                   np.frombuffer(row["vectors"].as_py(), np.float64).reshape(-1, width), row)


def find_positives(sent, k: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best rows of each anchor's label; blocks whose bound is below an anchor's k-th score are passed over."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, best = Anchors(sent.value, width), Best(k)
        for ids, labels, vectors, row in _blocks(batches, width):
            _, greatest = anchors.bounds(*(row[c].values.to_numpy() for c in ("low", "high")))
            open_ = [a for a in np.flatnonzero(np.isin(anchors.labels, labels)).tolist() if greatest[a] >= best.floor(a)]
            scores = anchors.vectors[open_] @ vectors.T
            for a, own in zip(open_, scores):
                same = np.flatnonzero((labels == anchors.labels[a]) & (ids != anchors.ids[a]) & (own >= best.floor(a)))
                if len(same):
                    best.offer(a, own[same], ids[same])
        yield best.batch()

    return work


def choose_blocks(sent, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From the extent of each block alone: the anchors that have a window which its scores may reach."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, windows = sent.value
        anchors = Anchors(rows, width)
        for batch in batches:
            wanted = []
            for low, high in zip(batch.column("low"), batch.column("high")):
                least, greatest = anchors.bounds(low.values.to_numpy(), high.values.to_numpy())
                met = (100 * greatest[windows["anchor"]] >= windows["least"]) & (100 * least[windows["anchor"]] <= windows["most"])
                wanted.append(np.unique(windows["anchor"][met]))
            found = pa.RecordBatch.from_arrays([batch.column("block"), pa.array(wanted, pa.list_(pa.int64()))], names=["block", "wanted"])
            yield found.filter(pa.array([len(w) > 0 for w in wanted], pa.bool_()))

    return work


def fill_windows(sent, k: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best rows of other labels inside each window, from the blocks that were chosen for its anchor."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, windows = sent.value
        anchors, best = Anchors(rows, width), Best(k)
        first = np.searchsorted(windows["anchor"], np.arange(len(anchors.ids) + 1))
        for ids, labels, vectors, row in _blocks(batches, width):
            wanted = row["wanted"].values.to_numpy()
            for a, own in zip(wanted.tolist(), anchors.vectors[wanted] @ vectors.T):
                other = np.flatnonzero(labels != anchors.labels[a])
                order = other[np.argsort(-own[other], kind="stable")]  # ids of a block ascend
                falling = -100 * own[order]
                for w in range(first[a], first[a + 1]):
                    start = np.searchsorted(falling, -windows["most"][w])
                    stop = np.searchsorted(falling, -max(windows["least"][w], 100 * best.floor(w)), side="right")
                    if start < stop:
                        inside = order[start:min(stop, start + k)]
                        best.offer(w, own[inside], ids[inside])
        yield best.batch()

    return work


def first_ones(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every question over all tasks, with their ``rank``."""
    order = Window.partitionBy("question").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "vector",
                        label_col: str = "label", positives: int = 5, negatives: int = 10, least: float = 0.3, most: float = 0.9,
                        anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Scores are inner products with the anchor. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each of
    them the ``negatives`` highest scores among rows of other labels count that
    lie between ``least`` and ``most`` times the positive's score (both in
    hundredths). Ties go to the smaller id; fewer rows are returned where there
    are fewer. A positive with a score below 0 has no such rows.

    Rows without an id or label, and vectors that are null or hold null or
    non-finite numbers, take no part. Vectors shorter than the longest count
    as if zeros followed. Of several rows with one id, the one with the
    smallest label, then vector counts. Other columns are ignored. Whole
    numbers give exact results while scores stay below 2^46.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull()
               & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    if not rows.groupBy("id").count().where("count > 1").isEmpty():
        rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    blocks, width = write_blocks(rows.select("id", "label", "vector"))
    asked = materialise(rows.where("anchor").select("id", "label", "vector"))
    groups = max(1, -(-asked.count() // anchors_at_once))
    path = fresh_location(spark, "hard_negatives")
    low, high = round(100 * least), round(100 * most)
    for group in range(groups):
        # Dealt by hash, so no group is much larger than ``anchors_at_once``.
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        near = blocks.mapInArrow(find_positives(spark.sparkContext.broadcast(some), positives, width), "question long, id long, score double")
        best = first_ones(near, positives).select("question", "rank", "id", "score").orderBy("question", "rank").collect()
        score = np.array([b[3] for b in best], np.float64)
        windows = {"anchor": np.array([b[0] for b in best], np.int64), "least": low * score, "most": high * score}
        sent = spark.sparkContext.broadcast((some, windows))
        chosen = materialise(blocks.select("block", "low", "high").mapInArrow(choose_blocks(sent, width), "block long, wanted array<long>"))
        found = blocks.select("block", "ids", "labels", "vectors").join(chosen, "block") \
            .mapInArrow(fill_windows(sent, negatives, width), "question long, id long, score double")
        ids = some.column("id").to_pylist()
        asked_for = spark.createDataFrame(pa.table({
            "question": pa.array(range(len(best)), pa.int64()), "anchor_id": pa.array([ids[b[0]] for b in best], pa.int64()),
            "positive_id": pa.array([b[2] for b in best], pa.int64()), "positive_score": pa.array(score)}))
        first_ones(found, negatives).join(asked_for, "question") \
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")).write.parquet(f"{path}/group={group}")
    return spark.read.parquet(path).drop("group")
