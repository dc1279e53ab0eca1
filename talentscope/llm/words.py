"""Words of many texts at once: byte tables, word boundaries and occurrence lists as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; a longer text is worked on alone.
AT_ONCE = 1 << 23


def word_bytes(digits: bool) -> np.ndarray:
    """For each byte of UTF-8 text the byte a word holds for it, A-Z in lower case; 0 for bytes between words.

    Words consist of ASCII letters, all characters beyond ASCII and, if asked for, ASCII digits.
    """
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    for first, last in [("a", "z"), *([("0", "9")] if digits else [])]:
        table[ord(first):ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


def in_portions(batch: pa.RecordBatch, text_col: str, at_once: int = AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``at_once`` bytes or are a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and held + size > at_once:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def split_words(texts: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, one after another, and the number of words of each text; null texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    letters = table[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    inside = letters != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    # A text that begins with a word begins a new one, whatever stands before it.
    edges = ends[:-1][ends[:-1] < len(letters)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    kept = letters[inside]
    # Where each word begins among the bytes that are left.
    offsets = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    return words, np.diff(np.searchsorted(starts, ends))


def occurrences(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, where the list of each begins and ends, and the lists: its places in ascending order."""
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.uint32)
    # 16 bits at a time, as numpy sorts those in linear time.
    places = np.argsort((codes & 0xFFFF).astype(np.uint16), kind="stable")
    if len(coded.dictionary) > 1 << 16:
        places = places[np.argsort((codes >> 16).astype(np.uint16)[places], kind="stable")]
    bounds = np.append(0, np.cumsum(np.bincount(codes, minlength=len(coded.dictionary))))
    return coded.dictionary, bounds, places
