"""Fingerprints of documents by SimHash over weighted terms, and search for close ones."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.bit_blocks import PARTS, block_masks, block_rows, close_pairs, scan_groups, signed
from talentscope.llm.storage import materialise, set_aside

BITS = 128
HALVES = ["high", "low"]
#: Fingerprints of 128 bits this close count as near; unrelated texts differ in about 50.
RADIUS = 7
_CACHED_TERMS = 1 << 19
_term_bits: dict[bytes, bytes] = {}


def weighted_fingerprint(text: str | None) -> bytes:
    """The 128-bit SimHash of a text's words, big-endian.

    Terms are the words in lower case (A-Z only); the weight of a term grows
    with the logarithm of its count, so that words every text repeats don't
    drown the rest. Each term's hash votes with that weight for or against
    every bit; ties leave it unset. A text without words has all bits unset.
    """
    counts = Counter((text or "").encode("utf-8").lower().split())
    if not counts:
        return bytes(BITS // 8)
    if len(_term_bits) > _CACHED_TERMS:
        _term_bits.clear()
    for term in [t for t in counts if t not in _term_bits]:
        _term_bits[term] = xxhash.xxh3_128_digest(term)
    hashes = np.frombuffer(b"".join(map(_term_bits.__getitem__, counts)), np.uint8).reshape(-1, BITS // 8)
    number = np.fromiter(counts.values(), np.int64, len(counts))
    # Whole numbers add up to the same sum in any order of the terms.
    weights = np.round(256 * (1 + np.log2(number)))
    votes = np.zeros(BITS)
    for at in range(0, len(hashes), 1 << 16):
        votes += weights[at:at + (1 << 16)] @ np.unpackbits(hashes[at:at + (1 << 16)], axis=1)
    return np.packbits(2 * votes > weights.sum()).tobytes()


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column as a struct of two longs, ``high`` and ``low``; null texts count as empty."""
    @F.pandas_udf("high long, low long")
    def prints(texts: pd.Series) -> pd.DataFrame:
        halves = np.frombuffer(b"".join(map(weighted_fingerprint, texts)), ">i8").reshape(-1, 2).astype(np.int64)
        return pd.DataFrame(halves, columns=HALVES)

    return prints(text)


def hex_digits(print_: Column) -> Column:
    """A fingerprint as 32 lowercase hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(print_[h]), 16, "0") for h in HALVES)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - sum((F.bit_count(a[h].bitwiseXOR(b[h])) for h in HALVES), F.lit(0)) / F.lit(float(BITS))


def count_close(rows: dict[str, np.ndarray], radius: int) -> pa.RecordBatch:
    """How many documents have a fingerprint near, but not equal to, each row's; pairs count in their first table only."""
    masks = np.array([signed(m) for m in block_masks(radius // 2)])
    near = np.zeros(len(rows["key"]), np.int64)
    for i, j in close_pairs(rows, HALVES, radius):
        met = np.stack([((rows[h][i] ^ rows[h][j])[:, None] & masks) == 0 for h in HALVES], 1).reshape(len(i), -1)
        low, high = np.minimum(rows["part"][i], rows["part"][j]), np.maximum(rows["part"][i], rows["part"][j])
        once = (met.argmax(1) == rows["table"][i]) & (low * PARTS + high == rows["tile"][i])
        np.add.at(near, i[once], rows["copies"][j[once]])
        np.add.at(near, j[once], rows["copies"][i[once]])
    found = near > 0
    return pa.RecordBatch.from_arrays([pa.array(rows[h][found]) for h in HALVES] + [pa.array(near[found])],
                                      names=[*HALVES, "near"])


def count_near_documents(prints: DataFrame, column: str, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint: ``high``, ``low`` and ``near_documents``, the documents within ``radius`` bits.

    Equal fingerprints are counted once and compared once; a document does not
    count itself, its copies do. The search goes through permuted block
    tables, which miss no pair within the radius.
    """
    distinct = prints.groupBy(*(F.col(f"{column}.{h}").alias(h) for h in HALVES)).agg(F.count(F.lit(1)).alias("copies"))
    rows = block_rows(distinct, HALVES, radius)
    near = scan_groups(rows, lambda r: count_close(r, radius), "high long, low long, near long") \
        .groupBy(*HALVES).agg(F.sum("near").alias("near"))
    return distinct.join(near, HALVES, "left") \
        .select(*HALVES, (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("near_documents"))


def fingerprint_documents(docs: DataFrame, text_col: str = "text", radius: int = RADIUS) -> DataFrame:
    """Add ``fingerprint`` (struct of two longs) and ``near_documents`` to the rows of ``docs``.

    Rows, repeated ones included, and other columns stay as they are; columns
    of the two new names are replaced. Null and empty texts have the all-zero
    fingerprint.
    """
    packed, bring_back = set_aside(docs.drop("fingerprint", "near_documents"), text_col)
    prints = materialise(packed.withColumn("fingerprint", fingerprint(F.col(text_col))))
    near = count_near_documents(prints, "fingerprint", radius) \
        .select(F.struct(*HALVES).alias("_print"), "near_documents")
    return bring_back(prints.join(near, prints["fingerprint"] == near["_print"]).drop("_print"))
