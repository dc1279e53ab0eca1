"""Balancing classes with new rows between neighbours of the smaller class."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.functions.hashing import HASH_RANGE, unit_hash
from talentscope.operators.ranking import hash_rank
from talentscope.session import fresh_location

NEIGHBOURS = 5
#: Rows whose neighbours are sought in one pass over all rows.
ROWS_AT_ONCE = 65_536
#: Rows that a task compares with those at a time.
OTHERS_AT_ONCE = 65_536
#: Rows of a cell, of those that seek neighbours and of the others.
CELL_ROWS, OTHER_CELL_ROWS = 256, 1024


def _rows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids and, one row for each, the numbers."""
    x = table.column("x")
    x = x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x
    return np.array(table.column("id").to_pylist(), object), x.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def cells(x: np.ndarray, most: int) -> list[np.ndarray]:
    """The places of all rows, in cells of at most ``most`` rows that are alike.

    A cell that is too large is cut at the mean of the number that accounts for most of its spread that way.
    """
    open_, done = [np.arange(len(x))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        part = x[rows]
        off = part - part.mean(0)
        above = off > 0
        share = above.mean(0)
        with np.errstate(all="ignore"):
            told = np.where(above, off, 0).mean(0) ** 2 / (share * (1 - share))
        told[~np.isfinite(told)] = 0
        best = told.argmax()
        if told[best] > 0:
            open_ += [rows[above[:, best]], rows[~above[:, best]]]
        else:
            done += np.array_split(rows, -(-len(rows) // most))
    return done


def _at_once(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of about ``most`` rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= most:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _nearest_in(sent, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` rows of this task nearest to each broadcast row: (id, neighbour, squared distance).

    Cells of rows are compared, those that may lie nearest first, until all others are farther away than what is found.
    A product of matrices gives the distances nearly; only the few that may be among the nearest are worked out and sorted.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = _rows(sent.value)
        size = (x**2).sum(1)
        seeking = cells(x, CELL_ROWS) if len(x) else []
        # What is found so far for each cell, sorted by row, distance and id, and the distance that a further row must not exceed.
        nearest = [(np.empty(0, np.int64), np.empty(0, object), np.empty(0)) for _ in seeking]
        bound = np.full(len(x), np.inf)
        for table in _at_once((b for b in batches if b.num_rows), OTHERS_AT_ONCE):
            others, y = _rows(table)
            blocks = cells(y, OTHER_CELL_ROWS)
            order, first = np.concatenate(blocks), np.cumsum([0, *map(len, blocks)])
            others, y = others[order], y[order]
            low, high = (f.reduceat(y, first[:-1]) for f in (np.minimum, np.maximum))
            other_size = (y**2).sum(1)
            # Half the digits do for the product, unless it gets too large for them.
            greatest = size + other_size.max()
            kind = np.float32 if greatest.max() < 1e30 else np.float64
            left = np.column_stack([x, size, np.ones(len(x))]).astype(kind)
            right = np.column_stack([-2 * y, np.ones(len(y)), other_size]).astype(kind)
            doubt = 1e-8 + 64 * np.finfo(kind).eps * greatest
            for c, own in enumerate(seeking):
                mine, given, unsure = x[own], left[own], doubt[own]
                least = (np.maximum(np.maximum(low - mine.max(0), mine.min(0) - high), 0) ** 2).sum(1)
                for b in least.argsort(kind="stable"):
                    limit = bound[own]
                    open_ = np.flatnonzero(least[b] <= limit + unsure)
                    if not len(open_):
                        break
                    start, stop = first[b], first[b + 1]
                    apart = given[open_] @ right[start:stop].T
                    limit = limit[open_]
                    if stop - start > k and np.isinf(limit).any():
                        limit = np.minimum(limit, np.partition(apart, k, 1)[:, k] + unsure[open_])
                    row, at = np.divmod(np.flatnonzero(apart <= (limit + unsure[open_]).astype(kind)[:, None]), stop - start)
                    row, at = own[open_[row]], at + start
                    other = ids[row] != others[at]
                    row, at = row[other], at[other]
                    if not len(row):
                        continue
                    row, near, far = (np.concatenate(v) for v in zip(nearest[c], (row, others[at], ((x[row] - y[at]) ** 2).sum(1).round(9))))
                    sort = np.lexsort((near.astype(str), far, row))
                    row, near, far = row[sort], near[sort], far[sort]
                    place = np.arange(len(row)) - np.searchsorted(row, row)
                    bound[row[place == k - 1]] = far[place == k - 1]
                    nearest[c] = tuple(v[place < k] for v in (row, near, far))
        row, near, far = (np.concatenate(v) for v in zip(*nearest)) if nearest else (np.empty(0, np.int64), np.empty(0, object), np.empty(0))
        yield pa.RecordBatch.from_arrays([pa.array(ids[row], pa.string()), pa.array(near, pa.string()), pa.array(far, pa.float64())],
                                         names=["id", "neighbour", "apart"])

    return work


def nearest_rows(rows: DataFrame, k: int = NEIGHBOURS, at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """The ``k`` nearest other rows of each row, nearest first, ties by id: ``id`` and ``neighbours``.

    ``rows`` holds a unique text ``id`` and numbers ``x`` of one length. Rows
    are sent to all others in groups of bounded size, and every task returns
    only its nearest ones, so no task holds more than a group and its matches.
    """
    spark = rows.sparkSession
    path = fresh_location(spark, "neighbours")
    # Every pass reads all rows again, and every task returns its nearest ones to each: one task for each core is enough.
    rows = rows.select("id", "x").repartition(spark.sparkContext.defaultParallelism).checkpoint()
    groups = max(1, -(-rows.count() // at_once))
    for group in range(groups):
        some = rows.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        found = rows.mapInArrow(_nearest_in(spark.sparkContext.broadcast(some), k), "id string, neighbour string, apart double")
        ordered = F.array_sort(F.collect_list(F.struct("apart", "neighbour")))
        found.groupBy("id").agg(F.slice(ordered, 1, k)["neighbour"].alias("neighbours")).write.parquet(f"{path}/group={group}")
    return spark.read.schema("id string, neighbours array<string>, group int").parquet(path).drop("group")


def rows_between(rows: DataFrame, wanted: int, scale: list[float], k: int = NEIGHBOURS) -> DataFrame:
    """``wanted`` new rows, each between a row and one of its ``k`` nearest: ``id``, ``neighbour`` and numbers ``x``.

    Distances count each number in units of ``scale``; where that is 0, all
    rows agree. Rows take turns in the order of their id's hash. Which
    neighbour is used, and how far towards it, follows from the hash too, so
    reruns agree.
    """
    have = rows.count()
    units = F.array(*(F.lit(float(s) or 1.0) for s in scale))
    near = nearest_rows(rows.select("id", F.zip_with("x", units, lambda v, s: v / s).alias("x")), k)
    turns = F.floor((F.lit(wanted) - F.col("_rank")) / have) + 1
    seeds = hash_rank(rows, "id").withColumn("turn", F.explode(F.when(turns > 0, F.sequence(F.lit(1).cast("long"), turns)))).drop("_rank") \
        .join(near, "id").withColumn("seed", F.concat("id", F.lit(":"), "turn"))
    chosen = F.pmod(unit_hash(F.col("seed"), ":which"), F.size("neighbours")).cast("int") + 1
    ends = rows.select(F.col("id").alias("neighbour"), F.col("x").alias("end"))
    part = unit_hash(F.col("seed"), ":part") / F.lit(float(HASH_RANGE))
    return seeds.withColumn("neighbour", F.element_at("neighbours", chosen)).join(ends, "neighbour").withColumn("part", part) \
        .select("id", "neighbour", F.zip_with("x", "end", lambda a, b: a + F.col("part") * (b - a)).alias("x"))
