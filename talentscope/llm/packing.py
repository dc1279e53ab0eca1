"""Packing tokenised documents into rows of equal length for training."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 2048
#: Tokens that are packed together; more fill rows better, fewer take less memory.
BLOCK_TOKENS = 1 << 21
SCHEMA = "tokens binary, segment_ends array<int>, position_resets array<int>, doc_ids array<long>, doc_offsets array<int>"


class CapacityTree:
    """Which numbers of free places rows have, as a segment tree: finds the smallest that is large enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]
        self.some = bytearray(2 * self.leaves)

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        at = self.leaves + free
        while at and not self.some[at]:
            self.some[at] = 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """A row with the fewest free places of at least ``need``, and how many it has."""
        at = self.leaves + need
        while not self.some[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.some[2 * at] else 2 * at + 1
        free = at - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            while at and not (at < self.leaves and (self.some[2 * at] or self.some[2 * at + 1])):
                self.some[at] = 0
                at >>= 1
        return row, free


def best_fit(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Pieces by row: the longest first, each into the fullest row that still holds it."""
    tree, rows = CapacityTree(width), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        place = tree.take(need)
        row, free = place or (len(rows), width)
        if place is None:
            rows.append([])
        rows[row].append(piece)
        if free > need:
            tree.add(free - need, row)
    return rows


def pack_block(ids: np.ndarray, offsets: np.ndarray, docs: list[int | None], starts: np.ndarray, width: int) -> pa.RecordBatch:
    """Rows for documents whose tokens lie in ``ids`` between ``offsets``; ``starts`` is where in its document each begins."""
    lengths = np.diff(offsets)
    cuts = -(-lengths // width)
    doc = np.repeat(np.arange(len(docs)), cuts)
    inner = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * width
    size = np.minimum(width, lengths[doc] - inner)
    rows = best_fit(size, width)
    columns: list[list] = [[], [], [], [], []]
    for row in rows:
        ends = np.cumsum(size[row])
        tokens = np.zeros(width, "<u4")
        tokens[:ends[-1]] = np.concatenate([ids[offsets[doc[p]] + inner[p]:][:size[p]] for p in row])
        values = (tokens.tobytes(), ends.tolist(), (ends - size[row]).tolist(), [docs[doc[p]] for p in row],
                  (starts[doc[row]] + inner[row]).tolist())
        for column, value in zip(columns, values):
            column.append(value)
    kinds = (pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[part.split()[0] for part in SCHEMA.split(", ")])


def pack_stream(width: int, block: int, encode: Callable[[], Callable[[str], np.ndarray]] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, int | None, int]] = []
        waiting = 0

        def packed() -> pa.RecordBatch:
            return pack_block(np.concatenate([h[0] for h in held]), np.cumsum([0, *(len(h[0]) for h in held)]),
                              [h[1] for h in held], np.array([h[2] for h in held]), width)

        coder = encode() if encode else None
        for batch in batches:
            for doc, value in zip(batch.column("doc").to_pylist(), batch.column("value")):
                ids = coder(value.as_py() or "") if coder else (value.values.to_numpy() if value.is_valid else np.empty(0))
                # A document longer than a block is cut at whole rows.
                for at in range(0, len(ids), block):
                    part = ids[at:at + block].astype(np.uint32)
                    held.append((part, doc, at))
                    waiting += len(part)
                    if waiting >= block:
                        yield packed()
                        held, waiting = [], 0
        if held:
            yield packed()

    return work


def pack_documents(docs: DataFrame, id_col: str = "doc_id", tokens_col: str = "ids", width: int = ROW_TOKENS,
                   block: int = BLOCK_TOKENS, encode: Callable[[], Callable[[str], np.ndarray]] | None = None) -> DataFrame:
    """Pack the token ids of all documents into rows of ``width``; one row of the result is one row of the matrix.

    ``tokens`` holds ``width`` little-endian unsigned 32-bit ids, zeros after
    the last segment. ``segment_ends`` are the cumulative lengths of the
    segments, ``position_resets`` where positions start again at 0, and
    ``doc_ids`` with ``doc_offsets`` say which tokens of which document a
    segment has. A document longer than a row is split, and nothing is lost.

    Rows are packed where they are read, ``block`` tokens at a time, so
    documents don't move between machines. Documents without tokens (null or
    empty) have no segment; repeated rows are packed as often as they occur; a
    missing id stays null. ``tokens_col`` holds arrays of ids, or texts if
    ``encode`` is given; called in a task, it returns what turns a text into ids.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(tokens_col).alias("value")) \
        .mapInArrow(pack_stream(width, max(width, block // width * width), encode), SCHEMA)


def matrix(rows: list[bytes]) -> np.ndarray:
    """The ids of packed rows as a matrix."""
    return np.frombuffer(b"".join(rows), "<u4").reshape(len(rows), -1)
