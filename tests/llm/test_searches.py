"""Benchmark passages, hard negatives and the audit of sources against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from talentscope.llm import benchmark_passages, hard_negatives, source_terms
from talentscope.llm.storage import ship_library

NAMES = "Amber brook Cedar delta Éclair fjord grove heron iris7 juniper".split()
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", autouse=True)
def library(spark):
    ship_library(spark)


def prose(seed: int, n: int, choice: list[str] = NAMES) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(choice) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))


def words(text: str | None, pattern: str = benchmark_passages.WORD) -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


def standing_in(text: str | None, items: list[tuple], size: int) -> tuple[set[int], set]:
    """Places of the words that windows of the items cover, and those items."""
    own, places, found = words(text), set(), set()
    for item, item_text in items:
        given = words(item_text)
        for i in range(max(1, len(given) - size + 1) if given else 0):
            window = given[i:i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    places |= set(range(at, at + len(window)))
                    found.add(item)
    return places, found


@pytest.mark.parametrize("at_once", [1000, 7])
def test_benchmark_passages(spark, at_once):
    items = [(1, prose(1, 14)), (2, prose(2, 12)), (3, "heron HERON"), (4, None), (5, "?!"), (None, prose(3, 11)), (2, prose(4, 10))]
    texts = [prose(1, 14), "x" + prose(1, 14), prose(5, 30) + prose(2, 12) + "heron heron" + prose(6, 5), None, "", "heron", "HERON\x00heron",
             prose(3, 11) * 3, prose(7, 3000) + prose(4, 10), prose(1, 14)]
    docs = spark.createDataFrame([(i if i < 9 else None, t, "odd") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    given = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_passages.find_benchmark_passages(docs, given, at_once=at_once).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[9 if row.doc_id is None else row.doc_id]
        places, found = standing_in(text, items, benchmark_passages.WINDOW)
        assert row.n_words == len(words(text))
        assert {i for s in row.spans for i in range(s.start, s.stop)} == places
        assert all(a.stop < b.start for a, b in zip(row.spans, row.spans[1:]))
        assert len(row["items"]) == len(found) and set(row["items"]) == found and found <= set(row.near)
    assert benchmark_passages.find_benchmark_passages(docs.limit(0), given).count() == 0
    assert not any(r["items"] for r in benchmark_passages.find_benchmark_passages(docs, given.limit(0)).collect())


def test_index_is_stored_row_by_row(spark):
    """A task that writes or reads the index holds one row of it at a time, however many there are in a file."""
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.repeat(F.lit("amber brook "), 200_000).alias("text")).coalesce(1)
    [file] = benchmark_passages.index_words(docs).inputFiles()
    stored = pq.ParquetFile(file.removeprefix("file://")).metadata
    groups = [stored.row_group(i) for i in range(stored.num_row_groups)]
    assert [g.num_rows for g in groups] == [1, 1, 1]
    assert not any(g.column(c).is_stats_set for g in groups for c in range(stored.num_columns))


def test_words_close_together(spark):
    """Words of a window in another order or with a few others between them are near, further apart they aren't."""
    item = "one two three four five six seven eight nine ten"
    texts = ["ten nine eight seven six five four three two one", "one two x three four x five six x seven eight nine ten",
             item.replace("six", "six x x x x x x"), "one two three", item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = benchmark_passages.find_benchmark_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r["items"], r.near) for r in rows} == {0: ([], [1]), 1: ([], [1]), 2: ([], []), 3: ([], []), 4: ([1], [1])}


def test_hilbert_curve_moves_one_step_at_a_time():
    for size, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size, indexing="ij"), -1).reshape(-1, size)
        keys = hard_negatives.hilbert_keys(cells, bits)
        along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [float(rng.randrange(-6, 9)) for _ in range(4)]) for i in range(150)]
    rows += [(200 + i, i % 3, [5.0, 5.0, 5.0, 5.0]) for i in range(40)]
    odd = [(300, None, [1.0] * 4), (301, 1, None), (302, 1, [1.0, None, 1.0, 1.0]), (303, 1, [math.inf, 1.0, 1.0, 1.0]), (None, 1, [9.0] * 4), rows[3]]
    table = spark.createDataFrame([(*r, "kept apart") for r in rows + odd], "vec_id long, label int, vector array<double>, block string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchors_at_once=9)
    expected = set()
    for anchor, label, vector in rows:
        if anchor % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in rows)
            for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
                inside = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:10]
                expected |= {(anchor, positive, k + 1, i, -minus, -s) for k, (s, i, _) in enumerate(inside)}
    found = [tuple(r) for r in got.collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def differences(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """The audit by its definition, term by term."""
    documents, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = words(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang, held in documents.items():
        kept = [t for t, n in held.items() if n >= least]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(c: Counter) -> dict:
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            p = shares(count)
            apart = {s: sum(abs(p[t] - q[t]) for t in kept) for s, q in ((s, shares(c)) for s, c in sources.items()) if s != source}
            above = {t: p[t] - whole[t] for t in kept if count[t] and p[t] > whole[t]}
            for part, values, most in (("pair", apart, len(apart)), ("term", above, top)):
                best = sorted(values, key=lambda i: (-values[i], i.encode()))[:most]
                out |= {(lang, source, part, item, values[item], n + 1) for n, item in enumerate(best)}
    return out


def test_audit_of_sources(spark):
    rows = [(lang, f"s{i % 5}", prose(i, 12, NAMES[i % 4:])) for i in range(60) for lang in ("en", "fr")]
    rows += [("en", None, "Amber"), (None, "s1", None), (None, "s2", "brook"), ("en", "bare", "12 34"), ("de", "s1", "rare")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    found = [tuple(r) for r in source_terms.audit_sources(docs, min_documents=4, top=3).collect()]
    expected = differences(rows, 4, 3)
    assert set(found) == expected and len(found) == len(expected)
    groups, terms = source_terms.keep_terms(source_terms.count_terms(docs, "lang", "source", "text"), 4)
    in_blocks = source_terms.source_distances(groups, terms, terms_at_once=3, sources_at_once=2).collect()
    assert {(r.lang, r.source, "pair", r.item, r.value, r["rank"]) for r in in_blocks} == {e for e in expected if e[2] == "pair"}
    assert source_terms.audit_sources(docs.limit(0)).count() == 0
