"""Near-duplicate documents by SimHash: equal or nearly equal fingerprints, linked into groups."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.bit_blocks import block_rows, close_pairs, scan_groups
from talentscope.llm.components import component_labels
from talentscope.llm.storage import materialise, set_aside, with_document_key

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_CHUNK = 1 << 18


def majority_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0. A bit is set when over half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, total)
    votes = np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        part = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def simhash(text_col: str, shingle_words: int = SHINGLE_WORDS):
    """Column expression of ``majority_fingerprint`` over a text column."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([majority_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text_col))


def spanning_links(rows: dict[str, np.ndarray], half: str, max_bits: int) -> pa.RecordBatch:
    """Links that connect all rows within ``max_bits`` of each other, at most one less than there are rows."""
    parent: dict[int, int] = {}

    def root(i: int) -> int:
        while (up := parent.get(i, i)) != i:
            parent[i] = i = parent.get(up, up)
        return i

    bits, kept = rows[half], []
    for left, right in close_pairs(rows, [half], max_bits):
        for i, j in zip(left.tolist(), right.tolist()):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                kept.append((i, j))
    ends = np.array(kept, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(bits[ends[:, 0]]), pa.array(bits[ends[:, 1]])], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each document: ``id_col``, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that links reach, the
    document's own id included. Copies are collapsed to their fingerprint
    before anything is compared, so a large group of copies costs one entry.

    Null texts count as empty, and all texts without words share fingerprint
    0. Rows without an id are grouped like others but never name a group; a
    group of nothing else has a null ``component_id``. Repeated rows are
    returned as often as they occur. Other columns are ignored.
    """
    prints = materialise(docs.select(F.col(id_col), simhash(text_col, shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    rows = block_rows(distinct.select("fingerprint"), ["fingerprint"], max_bits)
    links = scan_groups(rows, lambda r: spanning_links(r, "fingerprint", max_bits), "a long, b long")
    labels = component_labels(links, "a", "b")
    grouped = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left") \
        .select("fingerprint", "_first", F.coalesce("label", "fingerprint").alias("_label"))
    named = grouped.groupBy("_label").agg(F.min("_first").alias("component_id"))
    groups = grouped.join(named, "_label").select(F.col("fingerprint").alias("_print"), "component_id")
    return prints.join(groups, prints["fingerprint"] == groups["_print"]) \
        .select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; all columns stay.

    Ids that are missing or repeat are told apart by their text; of rows equal
    in both, one stays.
    """
    packed, bring_back = set_aside(docs, id_col, text_col)
    keyed, repeats = with_document_key(packed, id_col, text_col, "_key")
    groups = near_duplicate_groups(keyed, "_key", text_col, shingle_words, max_bits)
    first = groups.where("component_id = _key").select("_key").distinct()
    kept = keyed.join(first, "_key", "left_semi")
    return bring_back((kept.dropDuplicates(["_key"]) if repeats else kept).drop("_key"))
