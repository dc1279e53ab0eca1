"""Finding 64-bit fingerprints that differ in few bits, without comparing all pairs.

Split into ``BLOCKS`` blocks, two fingerprints that differ in at most r bits
agree in at least ``BLOCKS - r`` whole blocks. One table for each choice of
so many blocks keys every fingerprint by those blocks, and any close pair
meets under the same key in at least one table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 5
#: Rows of one key that one task compares with each other; larger groups are dealt out in pairs of tiles.
TILE = 2048
#: A pair of groups a <= b is the tile a * PARTS + b.
PARTS = 1 << 31


def block_masks(radius: int, blocks: int = BLOCKS) -> list[int]:
    """Bit masks of the tables for pairs within ``radius`` bits; as many blocks as needed when the radius is large."""
    blocks = max(blocks, radius + 1)
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    block = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - radius)]


def signed(value: int) -> int:
    """The long with the bits of an unsigned 64-bit value."""
    return value - (1 << 64) if value >> 63 else value


def block_rows(prints: DataFrame, halves: list[str], radius: int, tile: int = TILE) -> DataFrame:
    """Each row of ``prints`` once for every table, with the columns ``table``, ``key``, ``part`` and ``tile``.

    ``halves`` names the 64-bit columns of a fingerprint. For several, a pair
    within ``radius`` bits in total is within ``radius // len(halves)`` in at
    least one, so each gets tables of its own. Rows whose key nobody shares
    are left out. A key with more than ``tile`` rows is cut into t groups by
    hash and each row is repeated for the pairs of groups it belongs to, so
    that no task compares more than two groups.
    """
    masks = block_masks(radius // len(halves))
    entries = [F.struct(F.lit(h * len(masks) + i).alias("table"), F.col(c).bitwiseAND(F.lit(signed(m))).alias("key"))
               for h, c in enumerate(halves) for i, m in enumerate(masks)]
    rows = prints.select("*", F.explode(F.array(*entries)).alias("_e")).select(*prints.columns, "_e.table", "_e.key")
    sizes = rows.groupBy("table", "key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    groups = F.ceil(F.col("_n") / F.lit(tile)).cast("long")
    own = F.pmod(F.xxhash64(*halves), F.col("_t"))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_t") - 1),
                        lambda other: F.least(own, other) * PARTS + F.greatest(own, other))
    return rows.join(sizes.withColumn("_t", groups), ["table", "key"]) \
        .select(*prints.columns, "table", "key", own.alias("part"), F.explode(tiles).alias("tile"))


def popcount(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x)


def scan_groups(rows: DataFrame, work: Callable[[dict[str, np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to whole groups of equal (table, key, tile), many groups in one call.

    The rows are sorted within their partition and streamed, so a task holds
    one batch and the group that its end cuts through.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            part = {n: c.to_numpy(zero_copy_only=False) for n, c in zip(batch.schema.names, batch.columns)}
            held.append(part)
            first = [held[0][c][0] for c in ("table", "key", "tile")]
            last = [part[c][-1] for c in ("table", "key", "tile")]
            if first == last:
                continue
            whole = {n: np.concatenate([h[n] for h in held]) for n in part}
            same = np.logical_and.reduce([whole[c] == v for c, v in zip(("table", "key", "tile"), last)])
            cut = int(np.argmax(same))
            yield work({n: v[:cut] for n, v in whole.items()})
            held = [{n: v[cut:] for n, v in whole.items()}]
        if held:
            yield work({n: np.concatenate([h[n] for h in held]) for n in held[0]})

    by = ["table", "key", "tile"]
    return rows.repartition(*by).sortWithinPartitions(*by).mapInArrow(stream, schema)


def close_pairs(rows: dict[str, np.ndarray], halves: list[str], radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs within ``radius`` bits among rows of the same group, a few at a time."""
    n = len(rows["key"])
    change = np.ones(n, bool)
    change[1:] = ((rows["key"][1:] != rows["key"][:-1]) | (rows["table"][1:] != rows["table"][:-1])
                  | (rows["tile"][1:] != rows["tile"][:-1]))
    group = np.cumsum(change)
    bits = [rows[h].view(np.uint64) for h in halves]
    left = np.arange(n)
    for step in range(1, n):
        left = left[left + step < n]
        left = left[group[left] == group[left + step]]
        if not len(left):
            return
        apart = sum(popcount(b[left] ^ b[left + step]).astype(np.int32) for b in bits)
        hit = left[apart <= radius]
        if len(hit):
            yield hit, hit + step
