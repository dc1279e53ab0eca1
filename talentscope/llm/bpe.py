"""Byte-level BPE: texts to token ids and back, by the ranks of a published vocabulary.

A text is first cut into pieces: contractions such as 's, runs of letters,
digits or other signs, each with the space before it, and white space. The
cuts are found for all characters at once, then each piece is merged into
tokens on its own.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

SPACE, LETTER, DIGIT, OTHER = range(4)
#: Letters that form a piece of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: The same pieces as a pattern, for libraries that take one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose merges a worker remembers, twice at most.
_CACHED_PIECES = 1 << 17
#: Documents that a worker has in memory as text and tokens at once.
_AT_ONCE = 256
#: White space by Unicode: these ranges of code points.
_WHITE = ((9, 13), (32, 32), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029),
          (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))


@cache
def character_classes() -> np.ndarray:
    """The class of every code point, as ``unicodedata`` has its category."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else DIGIT
    for first, last in _WHITE:
        kinds[first:last + 1] = SPACE
    return kinds


def piece_starts(text: str) -> np.ndarray:
    """Where the pieces of a text start, in characters.

    Reading a character either keeps the current run (same class) or begins
    one at that character. Such transition functions are closed under
    composition, the latest beginning wins, so a running maximum composes them
    and tells every character where its run began.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.empty(0, np.int64)
    kinds, at = character_classes()[codes], np.arange(len(codes))
    begins = np.append(True, kinds[1:] != kinds[:-1])
    run = np.maximum.accumulate(np.where(begins, at, 0))
    starts = begins.copy()
    # The last white-space character before something else goes with it if it is a space, or stands alone.
    after = np.flatnonzero(begins[1:] & (kinds[:-1] == SPACE)) + 1
    starts[after - 1] = True
    joined = after[codes[after - 1] == 32]
    starts[joined] = False
    # An apostrophe that a space doesn't precede and that starts its run takes the letters of a contraction.
    for i in np.flatnonzero((codes == 39) & starts & (run == at)):
        for letters in CONTRACTIONS:
            if text.startswith(letters, i + 1):
                starts[i + 1] = False
                rest = i + 1 + len(letters)
                if rest < len(codes) and kinds[rest] == LETTER:
                    starts[rest] = True
                break
    return np.flatnonzero(starts)


class Vocabulary:
    """Ranks of byte strings; a rank is a token's id, and pairs merge in the order of the rank of what they form."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.data = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self._merged: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    @classmethod
    def parse(cls, lines: Iterable[str]) -> Vocabulary:
        """From lines of a base64 token and its rank."""
        pairs = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the adjacent pair of lowest rank merges until no pair is a token."""
        ranks = self.ranks
        if (whole := ranks.get(piece)) is not None:
            return [whole]
        if len(piece) > 256:
            return self._merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        none = len(self.tokens)
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for a long piece, with a heap of pairs, so that time grows with n log n."""
        from heapq import heapify, heappop, heappush

        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        alive = [True] * n
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapify(heap)

        def offer(i: int) -> None:
            if (j := end[i]) < n and (r := ranks.get(piece[i:end[j]])) is not None:
                heappush(heap, (r, i, end[j]))

        while heap:
            _, i, stop = heappop(heap)
            if not alive[i] or end[i] >= n or end[end[i]] != stop:
                continue
            alive[end[i]] = False
            end[i] = stop
            if stop < n:
                before[stop] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [ranks[piece[i:end[i]]] for i in range(n) if alive[i]]

    def _learn(self, pieces: list[str]) -> None:
        if len(self._merged) > _CACHED_PIECES:
            # What is still in use comes over from the pieces before.
            self._earlier, self._merged = self._merged, {}
        for piece in set(pieces):
            if piece not in self._merged:
                self._merged[piece] = self._earlier.get(piece) or \
                    np.array(self.merge(piece.encode("utf-8")), np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; strings of special tokens are ordinary text."""
        if not text:
            return np.empty(0, np.int32)
        starts = piece_starts(text).tolist()
        pieces = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
        try:
            return np.frombuffer(b"".join(map(self._merged.__getitem__, pieces)), np.int32)
        except KeyError:
            self._learn(pieces)
            return np.frombuffer(b"".join(map(self._merged.__getitem__, pieces)), np.int32)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the text's UTF-8 bytes."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        ends = self.ends(ids)
        if not len(ids):
            return b""
        shift = self.offsets[ids] - ends + self.lengths[ids]
        return self.data[np.repeat(shift, self.lengths[ids]) + np.arange(ends[-1])].tobytes()


_open: dict[str, Vocabulary] = {}


class SharedVocabulary:
    """A vocabulary file that tasks read from a broadcast; its size is the vocabulary's, not the corpus's."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.lines = spark.sparkContext.broadcast([row[0] for row in spark.read.text(path).collect()])

    def open(self) -> Vocabulary:
        """The vocabulary, built once in each worker process, with the pieces that it has merged so far."""
        if self.path not in _open:
            _open[self.path] = Vocabulary.parse(self.lines.value)
        return _open[self.path]


def decode(ids: Column, shared: SharedVocabulary) -> Column:
    """Column of the bytes that arrays of token ids stand for; null gives null."""
    @F.pandas_udf("binary")
    def data(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = shared.open()
        for arrays in parts:
            yield pd.Series([None if a is None else vocabulary.decode(np.asarray(a, np.int64)) for a in arrays])

    return data(ids)


def encode_documents(docs: DataFrame, vocabulary_path: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Add to every row ``ids``, its tokens, and ``ends``, where each ends in the text's UTF-8 bytes.

    With ``decoded``, the bytes that the ids stand for are added under that
    name, so that a round trip can be checked. Null and empty texts have no
    tokens. Repeated rows and other columns stay; columns of the new names are
    replaced.
    """
    shared = SharedVocabulary(docs.sparkSession, vocabulary_path)
    added = {"ids": pa.list_(pa.int32()), "ends": pa.list_(pa.int32())} | ({"decoded": pa.binary()} if decoded else {})
    kept = docs.drop(*added)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.open()
        for batch in batches:
            for at in range(0, batch.num_rows, _AT_ONCE):
                part = batch.slice(at, _AT_ONCE)
                ids = [vocabulary.encode(t) for t in part.column(text_col).to_pylist()]
                values = {"ids": ids, "ends": [vocabulary.ends(i).astype(np.int32) for i in ids]}
                if decoded:
                    values["decoded"] = [vocabulary.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(values[name], kind) for name, kind in added.items())],
                    names=[*part.schema.names, *added])

    schema = StructType(kept.schema.fields + [StructField("ids", ArrayType(IntegerType())), StructField("ends", ArrayType(IntegerType()))]
                        + ([StructField("decoded", BinaryType())] if decoded else []))
    return kept.mapInArrow(rows, schema)
