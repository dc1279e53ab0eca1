"""Removal of passages that repeat, within a document or across documents, to the byte.

Every string of ``LENGTH`` bytes that also starts earlier in the corpus is
found; all bytes that such strings cover go. "Earlier" means in a document
with a smaller id, or earlier in the same one.

Sorting all suffixes of a corpus would move each of its bytes a hundred times.
Only some suffixes take part instead: in each window of ``LENGTH`` bytes, the
one whose first ``SEED`` bytes have the smallest hash. Equal windows choose
the same suffix, so each pair of them meets at a common one. Suffixes whose
first bytes occur once are dropped; the rest are sorted, with the text that
precedes them, in buckets of equal first bytes.

A bucket is held in memory, so there are more of them for a larger corpus, and
suffixes whose first bytes are very common go to none. The windows that choose
these are compared by digest instead, first within each stretch of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.storage import materialise, set_aside, with_document_key
from talentscope.llm.suffix_sort import SortedSuffixes, sort_suffixes

LENGTH = 100
SEED = 32
#: Offsets at which a window can hold its chosen suffix.
OFFSETS = LENGTH - SEED + 1
BEFORE = OFFSETS - 1
#: Bytes of text looked at together; longer documents are read in overlapping stretches.
STRETCH = 1 << 21
#: Chosen suffixes of one bucket, about.
BUCKET = 1 << 19
#: Suffixes with the same first bytes that a bucket takes at most, in a corpus of up to CROWD * MOST_CROWDS chosen ones; more in a larger one.
CROWD = 1 << 13
#: So at most this many hashes of common first bytes are sent to the tasks (32 MB), however large the corpus is.
MOST_CROWDS = 1 << 22
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in one array, and the offsets of its rows in it."""
    wide = column.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    at = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8), at


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``SEED`` bytes at each position of contiguous ``data``."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * _MIX[0]
    words ^= words >> np.uint64(32)
    n = len(data) - SEED + 1
    total = words[:n] * _MIX[1]
    for lane in range(1, SEED // 8):
        total += words[8 * lane:8 * lane + n] * _MIX[lane + 1]
    total ^= total >> np.uint64(31)
    total *= _MIX[5]
    return total ^ (total >> np.uint64(29))


def window_choices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all suffixes of ``data``, the windows inside its documents [start, stop), and the suffix that each chooses."""
    hashes = seed_hashes(data)
    place = np.uint64(STRETCH * 2 - 1)
    least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= OFFSETS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < OFFSETS:
        rest = OFFSETS - width
        least = np.minimum(least[:-rest], least[rest:])
    inside = np.zeros(len(data) + 1, np.int32)
    fits = stops - starts >= LENGTH
    np.add.at(inside, starts[fits], 1)
    np.add.at(inside, stops[fits] - LENGTH + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[:len(least)] > 0)
    return hashes, windows, (least[windows] & place).astype(np.int64)


def chosen_suffixes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the suffixes chosen by the windows inside the documents [start, stop) of ``data``."""
    hashes, _, choices = window_choices(data, starts, stops)
    chosen = np.zeros(len(data), bool)
    chosen[choices] = True
    positions = np.flatnonzero(chosen)
    return positions, hashes[positions]


def stretches(offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Runs of documents (first, last) and the bytes (from, to) to read for them, at most ``STRETCH`` at once."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + STRETCH, "right")) - 1)
        if offsets[j] - offsets[i] <= STRETCH:
            yield i, j, int(offsets[i]), int(offsets[j])
        else:
            for at in range(int(offsets[i]), int(offsets[j]) - LENGTH + 1, STRETCH - LENGTH + 1):
                yield i, j, at, min(at + STRETCH, int(offsets[j]))
        i = j


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def dealt(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with lists of what ``columns`` hold for it."""
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else np.empty(0, np.int64)
    offsets = np.append(bounds, len(order))
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][bounds].astype(np.int32))]
                                      + [list_array(v[order], offsets) for v in columns.values()],
                                      names=["bucket", *columns])


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each bucket, from batches sorted by bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and held[-1].column(0)[0].as_py() != buckets[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def flat(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks])


def chosen_in(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, documents and positions of the chosen suffixes of a batch."""
    keys = batch.column("key").to_numpy()
    data, offsets = column_bytes(batch.column("data"))
    found, latest = [(np.empty(0, np.uint64), keys[:0], np.empty(0, np.int64))], -1
    for first, last, a, b in stretches(offsets):
        if b - a < LENGTH:
            continue
        starts, stops = np.maximum(offsets[first:last], a) - a, np.minimum(offsets[first + 1:last + 1], b) - a
        positions, hashes = chosen_suffixes(data[a:b], starts, stops)
        # Overlapping stretches of one document may both choose the suffix between them.
        new = positions + a > latest
        positions, hashes = positions[new], hashes[new]
        latest = int(positions[-1]) + a if len(positions) else latest
        row = first + np.searchsorted(starts, positions, "right") - 1
        found.append((hashes, keys[row], positions + a - offsets[row]))
    hashes, docs, positions = map(np.concatenate, zip(*found))
    return hashes, docs, positions


def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many chosen suffixes of a batch share each hash, if more than one does; with a null hash, how many there are."""
    for batch in batches:
        hashes, places = np.unique(chosen_in(batch)[0], return_counts=True)
        often = places > 1
        yield pa.RecordBatch.from_arrays([pa.array([None, *hashes[often].view(np.int64).tolist()], pa.int64()),
                                          pa.array(np.append(places.sum(), places[often]).astype(np.int64))], names=["seed", "places"])


def choose(buckets: int, crowded: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents to their chosen suffixes but those with ``crowded`` hashes, dealt to buckets by hash."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, docs, positions = chosen_in(batch)
            if len(crowded):
                rest = ~np.isin(hashes, crowded)
                hashes, docs, positions = hashes[rest], docs[rest], positions[rest]
            if len(hashes):
                yield dealt(hashes % np.uint64(buckets),
                            {"hashes": hashes.view(np.int64), "docs": docs, "positions": positions.astype(np.int32)})

    return work


def crowded_windows(crowded: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents to their windows that choose a suffix with a ``crowded`` hash.

    Windows that an earlier place in the same stretch of text has too come as
    runs without a digest; the others, one for each text, with theirs.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            data, offsets = column_bytes(batch.column("data"))
            for first, last, a, b in stretches(offsets):
                if b - a < LENGTH:
                    continue
                starts, stops = np.maximum(offsets[first:last], a) - a, np.minimum(offsets[first + 1:last + 1], b) - a
                hashes, windows, choices = window_choices(data[a:b], starts, stops)
                chosen = np.zeros(b - a, bool)
                chosen[choices] = True
                positions = np.flatnonzero(chosen)
                chosen[positions] = np.isin(hashes[positions], crowded)
                windows = windows[chosen[choices]]
                if not len(windows):
                    continue
                row = first + np.searchsorted(starts, windows, "right") - 1
                docs, places = keys[row], windows + a - offsets[row]
                mixed = np.zeros(len(windows), np.uint64)
                for lane, at in enumerate((*range(0, LENGTH - SEED, SEED), LENGTH - SEED)):
                    mixed = (mixed ^ hashes[windows + at]) * _MIX[lane]
                    mixed ^= mixed >> np.uint64(32)
                order = np.lexsort((places, docs, mixed))
                new = np.append(True, np.diff(mixed[order]) != 0)
                lead = order[np.flatnonzero(new)][np.cumsum(new) - 1]
                texts = np.lib.stride_tricks.sliding_window_view(data[a:b], LENGTH)
                if not all((texts[windows[order[i:i + 65536]]] == texts[windows[lead[i:i + 65536]]]).all()
                           for i in range(0, len(order), 65536)):
                    lead = order
                later = (docs[order] != docs[lead]) | (places[order] != places[lead])
                again, lone = np.sort(order[later]), order[~later]
                ends = np.flatnonzero(np.append((np.diff(windows[again]) != 1) | (np.diff(row[again]) != 0), True)) if len(again) else again
                begins = np.append(0, ends[:-1] + 1) if len(again) else again
                raw = data[a:b].tobytes()
                digests = [blake2b(raw[w:w + LENGTH], digest_size=16).digest() for w in windows[lone].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None] * len(ends) + digests, pa.binary()), pa.array(np.append(docs[again[ends]], docs[lone])),
                     pa.array(np.append(places[again[begins]], places[lone]).astype(np.int32)),
                     pa.array((np.append(places[again[ends]], places[lone]) + LENGTH).astype(np.int32))],
                    names=["_digest", "_doc", "_start", "_stop"])

    return work


def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the chosen suffixes in a bucket, those whose hash occurs more than once, as lists of positions by document."""
    for table in by_bucket(batches):
        hashes = flat(table, "hashes")
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        shared = order[np.append(same, False) | np.append(False, same)]
        docs, positions = flat(table, "docs")[shared], flat(table, "positions")[shared]
        order = np.argsort(docs, kind="stable")
        docs, positions = docs[order], positions[order]
        first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(docs[first]), list_array(positions, np.append(first, len(docs)))],
                                         names=["doc", "positions"])


def surroundings(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents and positions to the text around each, dealt to buckets by the hash of the first bytes.

    The text is ``BEFORE`` bytes before and ``LENGTH`` after a position, less
    where the document ends, zeros beyond it. Equal surroundings in one batch
    are sent once, with all their places.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = BEFORE + LENGTH
        for batch in batches:
            keys = batch.column("key").to_numpy()
            data, offsets = column_bytes(batch.column("data"))
            lists = batch.column("positions")
            every = lists.flatten().to_numpy()
            if not len(every):
                continue
            windows = np.lib.stride_tricks.sliding_window_view(
                np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)]), span)
            rows = np.repeat(np.arange(len(keys)), lists.value_lengths().fill_null(0).to_numpy())
            for at in range(0, len(every), STRETCH // 16):
                positions, row = every[at:at + STRETCH // 16].astype(np.int64), rows[at:at + STRETCH // 16]
                before = np.minimum(positions, BEFORE)
                after = np.minimum(offsets[row + 1] - offsets[row] - positions, LENGTH)
                place = np.arange(-BEFORE, LENGTH)
                around = windows[offsets[row] + positions]
                part = np.flatnonzero((before < BEFORE) | (after < LENGTH))
                around[part] *= (place >= -before[part, None]) & (place < after[part, None])
                words = around.view(np.uint64) * np.arange(1, span, 4, dtype=np.uint64)[:span // 8] * _MIX[0]
                words ^= words >> np.uint64(32)
                digest = ((words * _MIX[1]).sum(1) * _MIX[2] + (before * 256 + after).astype(np.uint64))
                _, first, which = np.unique(digest, return_index=True, return_inverse=True)
                if not (around == around[first[which]]).all():
                    first = which = np.arange(len(positions))
                seeds = around[first][:, BEFORE:BEFORE + SEED]
                bucket = hash_rows(seeds) % np.uint64(buckets)
                # Places follow their surroundings: sorted by bucket, then counted from the bucket's first.
                order = np.argsort(bucket, kind="stable")
                rank = np.empty(len(first), np.int64)
                rank[order] = np.arange(len(first))
                starts = np.searchsorted(bucket[order], np.arange(buckets, dtype=np.uint64))
                texts = dealt(bucket, {"before": before[first].astype(np.int16),
                                       "after": after[first].astype(np.int16)})
                own = bucket[which].astype(np.int64)
                places = dealt(bucket[which], {"docs": keys[row], "positions": positions.astype(np.int32),
                                               "which": (rank[which] - starts[own]).astype(np.int32)})
                groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
                yield pa.RecordBatch.from_arrays(
                    [texts["bucket"], pa.array([around[first[i]].tobytes() for i in groups], pa.binary()),
                     texts["before"], texts["after"], places["docs"], places["positions"], places["which"]],
                    names=["bucket", "texts", "before", "after", "docs", "positions", "which"])

    return work


def hash_rows(seeds: np.ndarray) -> np.ndarray:
    """``seed_hashes`` of rows of ``SEED`` bytes each."""
    words = np.ascontiguousarray(seeds).view("<u8") * _MIX[0]
    words ^= words >> np.uint64(32)
    total = (words * _MIX[1:1 + SEED // 8]).sum(1)
    total ^= total >> np.uint64(31)
    total *= _MIX[5]
    return total ^ (total >> np.uint64(29))


def repeats_in(texts: np.ndarray, before: np.ndarray, after: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each surrounding text: the smallest and largest offset of a window that an earlier text has too.

    ``first`` is the place of each text in the order of the corpus. The
    largest is -1 where there is no such window. Windows at offset o start o
    bytes before the chosen suffix. Two texts share the window if they agree
    in the o bytes before it and the ``LENGTH - o`` from it on, which the
    sorted suffixes tell by class.
    """
    low, high = np.full(len(first), OFFSETS), np.full(len(first), -1)
    group, right = sort_suffixes(texts[:, BEFORE:], SEED)
    left: SortedSuffixes = sort_suffixes(texts[:, BEFORE - 1::-1] if BEFORE else texts[:, :0], 0, group)[1]
    for offset in range(OFFSETS):
        rows = np.flatnonzero((before >= offset) & (after >= LENGTH - offset) & (right.crowd > 1))
        if not len(rows):
            continue
        window = right.classes(LENGTH - offset)[rows] * np.int64(len(first) + 1) + left.classes(offset)[rows]
        order = np.lexsort((first[rows], window))
        new = np.append(True, np.diff(window[order]) != 0)
        place = first[rows][order]
        again = rows[order[place > place[new][np.cumsum(new) - 1]]]
        low[again] = np.minimum(low[again], offset)
        high[again] = offset
    return low, high


def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of documents covered by windows that start earlier too: ``doc``, ``start`` and ``stop`` in bytes."""
    for table in by_bucket(batches):
        blobs = table["texts"].to_pylist()
        texts = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, BEFORE + LENGTH)
        before, after = flat(table, "before").astype(np.int64), flat(table, "after").astype(np.int64)
        docs, positions = flat(table, "docs"), flat(table, "positions").astype(np.int64)
        sent = np.cumsum([0, *(len(b) // (BEFORE + LENGTH) for b in blobs[:-1])])
        which = flat(table, "which") + np.repeat(sent, pc.list_value_length(table["docs"]).to_numpy())
        # Places in the order of the corpus; of each text, the first place is the one that may stay.
        order = np.lexsort((positions, docs))
        docs, positions, which = docs[order], positions[order], which[order]
        place = np.cumsum(np.append(False, (np.diff(docs) != 0) | (np.diff(positions) != 0)))
        first = np.full(len(texts), len(which))
        np.minimum.at(first, which, place)
        low, high = repeats_in(texts, before, after, first)
        later = first[which] < place
        least = np.where(later, np.maximum(0, LENGTH - after[which]), low[which])
        most = np.where(later, np.minimum(BEFORE, before[which]), high[which])
        found = most >= least
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[found]), pa.array((positions - most)[found].astype(np.int32)),
             pa.array((positions - least + LENGTH)[found].astype(np.int32))], names=["doc", "start", "stop"])


def merged_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The union of stretches as rows [start, stop) that neither overlap nor touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return np.stack([starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]], 1)


def cut(data: bytes, spans: np.ndarray) -> bytes:
    kept, at = [], 0
    for start, stop in spans.tolist():
        kept.append(data[at:start])
        at = stop
    return b"".join([*kept, data[at:]])


def whole_characters(data: bytes, spans: np.ndarray) -> np.ndarray:
    """Spans of UTF-8 ``data`` without the characters that they hold only in part."""
    def inner(start: int, stop: int) -> tuple[int, int]:
        while start < stop and data[start] & 0xC0 == 0x80:
            start += 1
        while stop > start and stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop -= 1
        return start, stop

    kept = [s for s in (inner(a, b) for a, b in spans.tolist()) if s[0] < s[1]]
    return np.array(kept, np.int64).reshape(-1, 2)


def without_repeats(data: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """What is left of each document, in bytes and as text, and the spans that went."""
    rows = []
    for text, a, b in zip(data, starts, stops):
        if a is None or not len(a):
            rows.append((text, text.decode("utf-8"), 0, []))
            continue
        spans = merged_spans(np.asarray(a, np.int64), np.asarray(b, np.int64))
        rows.append((cut(text, spans), cut(text, whole_characters(text, spans)).decode("utf-8"),
                     int((spans[:, 1] - spans[:, 0]).sum()), [{"start": s, "stop": t} for s, t in spans.tolist()]))
    return pd.DataFrame(rows, columns=["kept", "kept_text", "n_removed", "spans"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """Add to every row ``kept`` (bytes), ``kept_text``, ``n_removed`` and ``spans`` (start and stop in bytes).

    ``kept`` is the text's UTF-8 without every byte that a repeated string of
    ``LENGTH`` bytes covers; in ``kept_text``, characters that lose only some
    of their bytes stay whole. Strings are judged on the texts as given.

    Null texts count as empty; texts shorter than ``LENGTH`` stay whole. Ids
    that are missing or repeat are told apart by text, missing ones come
    last; rows equal in both are one document and get the same result. Other
    columns stay, columns of the four names are replaced.
    """
    left = F.pandas_udf(without_repeats, "kept binary, kept_text string, n_removed long, "
                                         "spans array<struct<start:int,stop:int>>")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed, bring_back = set_aside(docs.drop("kept", "kept_text", "n_removed", "spans"), id_col, text_col)
    texts, _ = with_document_key(packed, id_col, text_col, "_key")
    data = F.coalesce(text_col, F.lit("")).cast("binary").alias("data")
    plain = texts.select(F.col("_key").alias("key"), data)
    counts = materialise(plain.mapInArrow(count_seeds, "seed long, places long").groupBy("seed")
                         .agg(F.sum("places").alias("places")).where(F.col("seed").isNull() | (F.col("places") > crowd)))
    chosen_places = (counts.where(F.col("seed").isNull()).first() or {"places": 0})["places"]
    buckets = max(n, chosen_places // BUCKET)
    common = counts.where(F.col("seed").isNotNull() & (F.col("places") > max(crowd, chosen_places // MOST_CROWDS)))
    crowded = np.sort(common.select("seed").toPandas()["seed"].to_numpy(np.int64)).view(np.uint64)
    chosen = plain.mapInArrow(choose(buckets, crowded), "bucket int, hashes array<long>, docs array<long>, positions array<int>")
    shared = chosen.repartition(n, "bucket").sortWithinPartitions("bucket") \
        .mapInArrow(keep_shared, "_doc long, _positions array<int>") \
        .groupBy("_doc").agg(F.flatten(F.collect_list("_positions")).alias("_positions"))
    # Both joins keep all rows and need all columns ("rest" is there for that), so one shuffle of the texts serves both.
    rest = F.struct(*(c for c in texts.columns if c not in (text_col, "_key")), F.lit(0)).alias("rest")
    around = texts.join(shared, F.col("_key") == F.col("_doc"), "left") \
        .select(F.col("_key").alias("key"), data, F.col("_positions").alias("positions"), rest) \
        .mapInArrow(surroundings(buckets), "bucket int, texts binary, before array<short>, after array<short>, "
                                     "docs array<long>, positions array<int>, which array<int>")
    repeats = around.repartition(n, "bucket").sortWithinPartitions("bucket") \
        .mapInArrow(find_repeats, "_doc long, _start int, _stop int")
    if len(crowded):
        # Runs are repeats already. Of the other windows, all but the earliest of each text are; these are found by
        # a minimum, which each task takes of its own rows first, and left out by place, so a common text meets in no task.
        windows = materialise(plain.mapInArrow(crowded_windows(crowded), "_digest binary, _doc long, _start int, _stop int"))
        earliest = windows.where("_digest is not null").groupBy("_digest").agg(F.min(F.struct("_doc", "_start")).alias("_first")).select("_first.*")
        repeats = repeats.union(windows.where("_digest is null").select("_doc", "_start", "_stop")) \
            .union(windows.where("_digest is not null").join(earliest, ["_doc", "_start"], "left_anti").select("_doc", "_start", "_stop"))
    repeats = repeats.groupBy("_doc").agg(F.collect_list("_start").alias("_starts"), F.collect_list("_stop").alias("_stops"))
    return bring_back(texts.join(repeats, F.col("_key") == F.col("_doc"), "left")
                      .withColumn("_left", left(data, "_starts", "_stops"))
                      .select(*(c for c in texts.columns if c != "_key"), "_left.*"))
