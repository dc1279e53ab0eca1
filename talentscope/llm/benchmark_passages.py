"""Finding passages of benchmark items in documents, through a stored positional inverted index.

The index has one row for each portion of the documents: the words that occur
in it, and for each word the list of its places. It is written to the shared
checkpoint folder once. Windows of the items are then looked up in it: the
list of a window's rarest word gives the places where the window may stand,
and the lists of its other words, moved by their distance from it, confirm them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.storage import ship_library
from talentscope.llm.words import in_portions, occurrences, split_words, word_bytes
from talentscope.session import fresh_location

#: Words of a window; an item with fewer is one window.
WINDOW = 10
#: Windows sent to the executors at a time; more are looked up in several passes over the index.
WINDOWS_AT_ONCE = 200_000
#: Bytes of text in one row of the index; a longer text has a row of its own.
PORTION = 1 << 21
#: Each row of the index is written and read by itself. Statistics would hold on to all lists until the file is complete.
ROW_BY_ROW = {"parquet.block.row.count.limit": "1", "parquet.column.statistics.enabled": "false", "parquet.enable.dictionary": "false"}
#: Places looked at in one step.
_PLACES_AT_ONCE = 1 << 21

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

INDEX = "ids array<long>, sizes array<long>, words array<string>, bounds binary, places binary"
SPANS = "array<struct<start:long,stop:long>>"
FOUND = f"part long, row long, id long, n_words long, spans {SPANS}, items array<long>, near array<long>"


def index_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional inverted index of the documents and return it; each row of ``docs`` is a document of its own."""
    ship_library(docs.sparkSession)

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_bytes(digits=True)
        for batch in batches:
            for part in in_portions(batch, "text", PORTION):
                words, sizes = split_words(part.column("text"), table)
                different, bounds, places = occurrences(words)
                row = {"ids": part.column("id").to_pylist(), "sizes": sizes.tolist(), "words": different,
                       "bounds": bounds.astype(np.int32).tobytes(), "places": places.astype(np.int32).tobytes()}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["ids"]], pa.list_(pa.int64())), pa.array([row["sizes"]], pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array([0, len(different)], pa.int32()), different.cast(pa.string())),
                     pa.array([row["bounds"]], pa.binary()), pa.array([row["places"]], pa.binary())], names=list(row))

    path = fresh_location(docs.sparkSession, "word_index")
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(portions, INDEX).withColumn("part", F.monotonically_increasing_id()) \
        .write.options(**ROW_BY_ROW).parquet(path)
    return docs.sparkSession.read.parquet(path)


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The different windows of each item: columns ``item`` and ``words``."""
    words = F.regexp_extract_all(F.translate(F.col(text_col), _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return items.select(F.col(id_col).cast("long").alias("item"), words.alias("words")).where(F.size("words") > 0) \
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words")).distinct()


class Windows:
    """Windows to look up: a matrix of word numbers, -1 beyond the end of a short window, and the item of each."""

    def __init__(self, table: pa.Table, window: int):
        rows = table.combine_chunks()
        lists = rows.column("words").chunk(0) if rows.num_rows else pa.array([], pa.list_(pa.string()))
        coded = lists.flatten().dictionary_encode()
        self.words = coded.dictionary
        self.lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        self.terms = np.full((len(lists), window), -1, np.int64)
        self.terms[np.arange(window) < self.lengths[:, None]] = coded.indices.to_numpy(zero_copy_only=False)
        self.items = np.array(rows.column("item").to_pylist(), object)


class Portion:
    """The occurrence lists of one row of the index, as one sorted array of (word, place) keys."""

    def __init__(self, words: pa.Array, bounds: np.ndarray, places: np.ndarray, sizes: np.ndarray):
        self.words, self.bounds, self.places = words, bounds.astype(np.int64), places.astype(np.int64)
        self.ends = np.cumsum(sizes)
        self.total = max(int(self.ends[-1]) if len(sizes) else 0, 1)
        self.counts = np.diff(self.bounds)
        self.keys = np.repeat(np.arange(len(self.counts)), self.counts) * self.total + self.places

    def next_place(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The first place of each word at or after a place; the portion's size if there is none."""
        at = np.searchsorted(self.keys, terms * self.total + np.clip(places, 0, self.total - 1))
        found = self.keys[np.minimum(at, len(self.keys) - 1)] - terms * self.total
        return np.where((at < self.bounds[terms + 1]) & (places < self.total), found, self.total)

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, places, side="right")

    def _rarest_first(self, windows: Windows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Windows whose words all occur: (window, word numbers here, order of its words by rarity, places of the rarest)."""
        here = pc.index_in(windows.words, value_set=self.words).to_numpy(zero_copy_only=False)
        here = np.append(np.nan_to_num(here.astype(np.float64), nan=-1).astype(np.int64), -2)
        terms = here[windows.terms]
        able = np.flatnonzero((terms != -1).all(1))
        terms = terms[able]
        rarity = np.where(terms < 0, np.iinfo(np.int64).max, self.counts[np.maximum(terms, 0)])
        order = np.argsort(rarity, axis=1, kind="stable")
        many = rarity.min(1) if len(able) else np.empty(0, np.int64)
        cuts = np.searchsorted(np.cumsum(many), np.arange(_PLACES_AT_ONCE, many.sum() + _PLACES_AT_ONCE, _PLACES_AT_ONCE))
        for start, stop in zip([0, *(cuts + 1).tolist()], (cuts + 1).tolist()):
            some = slice(start, min(stop, len(able)))
            number = many[some]
            if not number.sum():
                continue
            row = np.repeat(np.arange(len(number)), number)
            first = self.bounds[terms[some][np.arange(len(number)), order[some][:, 0]]]
            at = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number) + first[row]
            yield able[some][row], terms[some][row], order[some][row], self.places[at]

    def exact(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a window stands word for word: (window, place of its first word)."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for which, terms, order, places in self._rarest_first(windows):
            starts = places - order[:, 0]
            for step in range(1, windows.terms.shape[1]):
                offset = order[:, step]
                term = terms[np.arange(len(which)), offset]
                wanted = starts + offset
                kept = (term < 0) | ((starts >= 0) & (self.next_place(np.maximum(term, 0), wanted) == wanted))
                which, terms, order, starts = which[kept], terms[kept], order[kept], starts[kept]
            last = starts + windows.lengths[which] - 1
            kept = (starts >= 0) & (last < self.total)
            kept[kept] = self.document(starts[kept]) == self.document(last[kept])
            found.append((which[kept], starts[kept]))
        return np.concatenate([w for w, _ in found]), np.concatenate([s for _, s in found])

    def near(self, windows: Windows, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows all of whose words stand within ``slack`` words more than its length, in any order: (window, a place there)."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for which, terms, order, places in self._rarest_first(windows):
            reach = windows.lengths[which] + slack
            for step in range(1, windows.terms.shape[1]):
                term = terms[np.arange(len(which)), order[:, step]]
                kept = (term < 0) | (self.next_place(np.maximum(term, 0), np.maximum(places - reach + 1, 0)) < places + reach)
                which, terms, order, places, reach = (a[kept] for a in (which, terms, order, places, reach))
            # What is left stands in one stretch if some stretch around the rarest word holds all words.
            together = np.zeros(len(which), bool)
            for back in range(windows.terms.shape[1] + slack):
                start = places - back
                own = np.flatnonzero((start >= 0) & (back < reach) & ~together)
                stop = start[own] + reach[own]
                last = np.max([np.where(t < 0, 0, self.next_place(np.maximum(t, 0), start[own])) for t in terms[own].T],
                              axis=0, initial=0)
                together[own] = (last < stop) & (self.document(start[own]) == self.document(np.minimum(last, self.total - 1)))
            found.append((which[together], places[together]))
        return np.concatenate([w for w, _ in found]), np.concatenate([p for _, p in found])


def _lists(owner: np.ndarray, rows: int, values: pa.Array) -> pa.Array:
    """One list for each row from values sorted by the row that owns them."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def _items(portion: Portion, windows: Windows, which: np.ndarray, places: np.ndarray, rows: int) -> pa.Array:
    """For each document the different items whose windows were found in it."""
    pairs = sorted({(d, -1 if i is None else 0, i or 0) for d, i in
                    set(zip(portion.document(places).tolist(), windows.items[which].tolist()))})
    return _lists(np.array([p[0] for p in pairs], np.int64), rows,
                  pa.array([p[2] if p[1] == 0 else None for p in pairs], pa.int64()))


def _covered(portion: Portion, starts: np.ndarray, lengths: np.ndarray, rows: int) -> pa.Array:
    """For each document the longest runs of words that the found windows cover, counted from its first word."""
    change = np.zeros(portion.total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    covered = np.cumsum(change)[:-1] > 0
    begins = np.append(0, portion.ends)
    edge = covered & ~np.append(False, covered[:-1])
    inner = begins[1:-1][begins[1:-1] < portion.total]
    edge[inner] = covered[inner]
    run = np.flatnonzero(edge)
    size = np.add.reduceat(covered, run) if len(run) else np.empty(0, np.int64)
    owner = portion.document(run)
    start = run - begins[owner]
    return _lists(owner, rows, pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(start + size, pa.int64())],
                                                          names=["start", "stop"]))


def look_up(window_rows, window: int, slack: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Look up broadcast windows in rows of the index; one row for each document."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(pa.ipc.open_stream(window_rows.value).read_all(), window)
        for batch in batches:
            for i in range(batch.num_rows):
                part, ids, sizes, words, bounds, places = (batch.column(c)[i] for c in
                                                           ("part", "ids", "sizes", "words", "bounds", "places"))
                rows = len(ids)
                sizes = sizes.values.to_numpy(zero_copy_only=False)
                portion = Portion(words.values, np.frombuffer(bounds.as_py(), np.int32), np.frombuffer(places.as_py(), np.int32), sizes)
                which, starts = portion.exact(windows)
                close = portion.near(windows, slack)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(rows, part.as_py())), pa.array(np.arange(rows)), ids.values, pa.array(sizes),
                     _covered(portion, starts, windows.lengths[which], rows), _items(portion, windows, which, starts, rows),
                     _items(portion, windows, *close, rows)],
                    names=["part", "row", "id", "n_words", "spans", "items", "near"])

    return work


def joined_spans(spans: Column) -> Column:
    """The longest runs that sorted, maybe overlapping, spans cover together."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))) \
            .otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, slack: int = 5,
                            at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """Which benchmark items stand in which documents: one row for each row of ``docs``.

    ``spans`` are the runs of words (from ``start`` up to ``stop``) that
    windows of ``window`` consecutive words of an item cover word for word,
    ``items`` the ids of those items. ``near`` are the items of which all
    words of a window stand within ``slack`` words more than its length, in
    any order; items found word for word are among them. ``n_words`` counts
    the document's words: runs of ASCII letters and digits and all characters
    beyond ASCII, A-Z in lower case.

    Null and empty texts have no words and contain nothing. An item with fewer
    words than a window is one window, one without words is never found. Items
    that share an id count as one; those without an id are found under null.
    Repeated rows, rows without an id and repeated ids of documents are looked
    at one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    index = index_words(docs, id_col, text_col)
    windows = item_windows(items, item_col, item_text_col, window)
    blocks = max(1, -(-windows.count() // at_once))
    found = None
    for block in range(blocks):
        # Dealt by hash, so no block is much larger than ``at_once``.
        rows = windows.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).toArrow()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as out:
            out.write_table(rows)
        sent = spark.sparkContext.broadcast(sink.getvalue().to_pybytes())
        part = index.select("part", "ids", "sizes", "words", "bounds", "places").mapInArrow(look_up(sent, window, slack), FOUND)
        found = part if found is None else found.union(part)
    if blocks > 1:
        found = found.groupBy("part", "row").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            joined_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
            *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("items", "near")))
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items", "near")
