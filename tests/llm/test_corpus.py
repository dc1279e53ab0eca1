"""Corpus operators against brute force, on small rows that include nulls, empty texts, copies and repeated ids."""

from __future__ import annotations

import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentscope.llm import bpe, fingerprints, jobs, licences, mixing, near_duplicates, packing, quality
from talentscope.llm import repeated_passages as passages
from talentscope.llm import tool_calls, top_k
from talentscope.llm.storage import ship_library

WORDS = "amber brook cedar delta ember fjord grove heron iris juniper kelp larch maple nectar otter pine".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, shared passages, white space only, a very long text, odd ids."""
    ship_library(spark)
    shared = prose(1, 40)
    rows = [(1, prose(2, 80), "b"), (2, prose(2, 80), "b"), (3, prose(2, 80) + " end", "a"), (4, None, None), (5, "", "a"),
            (6, " \n\t ", "b"), (7, prose(3, 30) + shared + prose(4, 30), "a"), (8, prose(5, 20) + shared + "é" * 60, "b"),
            (9, "x" * 5000, "a"), (10, prose(6, 20_000), "b"), (11, "It's  we'll\n!'s", "é"), (12, shared, None)]
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, _key int")


@pytest.fixture(scope="module")
def odd(docs):
    """The same with missing and repeated ids and a repeated row."""
    return docs.union(docs.where("doc_id = 7")).union(docs.where("doc_id in (8, 9)").withColumn("doc_id", F.lit(None))) \
        .union(docs.where("doc_id = 12").withColumn("doc_id", F.lit(1)))


def removed(texts: list[bytes]) -> list[bytes]:
    """What is left of each text when every repeated string of the length goes, window by window."""
    seen, kept = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - passages.LENGTH + 1):
            window = text[i:i + passages.LENGTH]
            if window in seen:
                gone[i:i + passages.LENGTH] = b"\1" * passages.LENGTH
            seen.add(window)
        kept.append(bytes(b for b, g in zip(text, gone) if not g))
    return kept


def test_repeated_passages(docs, odd):
    rows = passages.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == removed([(r.text or "").encode() for r in rows])
    assert all(r.n_removed == sum(s.stop - s.start for s in r.spans) for r in rows)
    assert passages.remove_repeated_passages(odd).count() == odd.count()
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_near_duplicates(docs, odd):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= near_duplicates.MAX_BITS:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert group[2] == 1 and group[5] == group[6] == 4
    kept = near_duplicates.drop_near_duplicates(odd).collect()
    assert len(kept) == len({group[d] for d in group})
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_tiles(spark):
    from talentscope.llm.bit_blocks import block_rows, scan_groups

    prints = spark.createDataFrame([(i * 37 % 4096,) for i in range(600)], "p long")
    rows = block_rows(prints, ["p"], 3, tile=50)
    links = scan_groups(rows, lambda r: near_duplicates.spanning_links(r, "p", 3), "a long, b long").collect()
    assert all((r.a ^ r.b).bit_count() <= 3 for r in links)
    reached, todo = {0}, [0]
    near = {}
    for r in links:
        near.setdefault(r.a, set()).add(r.b)
        near.setdefault(r.b, set()).add(r.a)
    while todo:
        new = near.get(todo.pop(), set()) - reached
        reached |= new
        todo += new
    assert len(reached) == 600


def test_fingerprints_find_all_close_documents(odd):
    rows = fingerprints.fingerprint_documents(odd).collect()
    bits = [(r.fingerprint.high & (2**64 - 1)) << 64 | r.fingerprint.low & (2**64 - 1) for r in rows]
    for i, r in enumerate(rows):
        assert r.near_documents == sum((bits[i] ^ b).bit_count() <= fingerprints.RADIUS for b in bits) - 1


def test_mixing_meets_targets(docs, odd):
    sizes = {"a": 100, "b": 1000, "é": 10, None: 50}
    sources = docs.sparkSession.createDataFrame(list(sizes.items()), "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert targets == pytest.approx({"a": 300, "b": 680, "é": 30, None: 150})
    mixed = mixing.mix_sources(odd).collect()
    assert len(mixed) == odd.count() and all(r.taken <= 3 * r["size"] for r in mixed)
    assert all(r["size"] == len((r.text or "").split()) for r in mixed if r.text != "It's  we'll\n!'s")
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_tokens_equal_the_library(docs):
    import tiktoken

    path = jobs.vocabulary_path()
    with open(path) as lines:
        vocabulary = bpe.Vocabulary.parse(lines)
    library = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choice(" '  \n\tsdtrevmlDS1,.é 中٣²") for _ in range(rng.randrange(12)))
        assert vocabulary.encode(text).tolist() == library.encode_ordinary(text)
    for r in bpe.encode_documents(docs, path, decoded=True).collect():
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
        assert not r.ids or r.ends[-1] == len(r.text.encode())


def test_packing_loses_nothing(spark):
    ship_library(spark)
    rng = random.Random(3)
    ids = {i: [rng.randrange(50_000) for _ in range(rng.choice([0, 1, 7, 16, 17, 90]))] for i in range(200)}
    rows = packing.pack_documents(spark.createDataFrame([*ids.items(), (900, None)], "doc_id long, ids array<int>"),
                                  width=16, block=256).collect()
    found: dict[int, dict[int, list[int]]] = {}
    for tokens, row in zip(packing.matrix([bytes(r.tokens) for r in rows]).tolist(), rows):
        for start, stop, doc, at in zip(row.position_resets, row.segment_ends, row.doc_ids, row.doc_offsets):
            found.setdefault(doc, {})[at] = tokens[start:stop]
    assert {d: sum((p[at] for at in sorted(p)), []) for d, p in found.items()} == {d: t for d, t in ids.items() if t}


def test_quality_separates_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    rows = jobs.document_quality(spark, medium_dir).join(labels, "doc_id").where("held_out").collect()
    good, poor = [[r.score for r in rows if r.quality == q] for q in (1, 0)]
    assert np.mean([g > p for g in good for p in poor]) > 0.95
    empty = spark.createDataFrame([], "text string, quality int")
    assert not quality.train_quality_model(empty).any()


def test_top_inner_products(spark):
    ship_library(spark)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (400, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_k.top_inner_products(table, table.where("vec_id % 50 = 0"), shard=90).collect()
    expected = set()
    for q in range(0, 400, 50):
        best = sorted((-float(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_licences_match_whole_texts_only(spark):
    known = licences.known_licences(spark)
    text = licences.LICENCE_TEXTS["MIT"]
    made_up = [(1, "Copyright (c) 2020 Someone\n\n" + text.upper()), (2, text.replace("sublicense", "sub-licence").replace("\n", "  ")),
               (3, text + " and more"), (4, None), (5, "...")]
    rows = licences.scan_licences(spark.createDataFrame(made_up, "id int, text string"), known).collect()
    assert {r.id: r.licence for r in rows} == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None}


def test_licences_with_other_line_breaks_or_text_before_the_owner(spark):
    """The texts are made up for this test."""
    text = licences.LICENCE_TEXTS["MIT"]
    rewrapped = re.sub(r"\s+(copyright|\(c\))", r"\n\1", re.sub(r"\s+", " ", text), flags=re.I)
    foreign = "Пример текста\n" * 20_000
    made_up = [(1, "# Copyright The Authors\n# All rights reserved.\n" + rewrapped), (2, "Пример\nCopyright 2020 A\n" + text),
               (3, foreign + "(c) 2020 A\n" + text), (4, foreign)]
    rows = licences.scan_licences(spark.createDataFrame(made_up, "id int, text string"), licences.known_licences(spark)).collect()
    assert {r.id: r.licence for r in rows} == {1: "MIT", 2: None, 3: None, 4: None}


def test_tool_calls(spark):
    """The calls are made up for this test."""
    calls = [(1, 1, "b", "add", '{"y": 2, "x": 1}', ["a"], None), (1, 2, "a", "add", '{"x": "1"}', [], None),
             (1, 3, "a", None, None, None, "3"), (1, 4, "c", "none", "{}", ["d"], None), (1, 5, "d", "add", "{", ["c"], None),
             (None, 1, "a", "add", "{}", [], None)]
    messages = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, "
                                            "needs array<string>, text string")
    tools = spark.createDataFrame([("add", {"x": "integer", "y": "integer"}, ["x", "y"])],
                                  "tool string, parameters map<string,string>, required array<string>")
    rows = {r.call_id: r for r in tool_calls.format_tool_calls(messages, tools).collect()}
    assert {k: r.step for k, r in rows.items()} == {"a": 0, "b": 1, "c": None, "d": None}
    assert rows["a"].errors == ["missing: y", "wrong type: x"] and rows["b"].errors == []
    assert rows["c"].errors == ["circular", "unknown tool"] and rows["d"].errors == ["circular", "unreadable arguments"]
    assert rows["b"].record == '{"arguments":{"x":1,"y":2},"id":"b","name":"add"}'
    assert json.loads(rows["a"].record)["result"] == "3"


def test_tool_records_are_canonical(spark):
    """The calls are made up for this test."""
    same = ['{"x": 100, "a": {"z": -0.50, "b": "1e2 \\" 2.0"}}', '{"a":{"b":"1e2 \\" 2.0","z":-5e-1},"x":1e2}', ' {"x":100.0,"a":{"z":-0.5,"b":"1e2 \\" 2.0"}}']
    odd = ['{"x": 01}', '{"x": 1.5}', None, "", '{"x": 12345678901234567890123, "a": {}}', '{"x": "' + "\\\\é" * 50_000 + '"}', '{"x": -0}']
    messages = [(1, i, str(i), "add", text, [], None) for i, text in enumerate(same + odd)]
    results = [(1, 20, "0", None, None, None, "b"), (1, 20, "0", None, None, None, "a"), (1, 21, "0", None, None, None, "a"),
               (1, 21, "0", None, None, None, "a"), (1, 22, "lost", None, None, None, "c")]
    tools = spark.createDataFrame([("add", {"x": "integer", "a": "object"}, ["x"])], "tool string, parameters map<string,string>, required array<string>")
    rows = tool_calls.format_tool_calls(spark.createDataFrame(
        messages + results, "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>, text string"), tools).collect()
    calls = {r.turn: r for r in rows if r.turn is not None}
    assert {json.dumps(json.loads(calls[i].record)["arguments"]) for i in range(3)} == {'{"a": {"b": "1e2 \\" 2.0", "z": -0.5}, "x": 100}'}
    assert [calls[i].errors for i in range(10)] == [[], [], [], ["unreadable arguments"], ["wrong type: x"], ["unreadable arguments"],
                                                    ["unreadable arguments"], calls[7].errors, ["wrong type: x"], []]
    assert calls[3].record == '{"arguments":"{\\"x\\": 01}","id":"3","name":"add"}' and json.loads(calls[9].record)["arguments"] == {"x": 0}
    assert json.loads(calls[8].record)["arguments"] == json.loads(odd[5]) and json.loads(calls[0].record)["result"] == "a"
    assert sorted((r.call_id, r.result_turn, r.errors[0], json.loads(r.record)["result"]) for r in rows if r.turn is None) == [
        ("0", 20, "later result", "b"), ("0", 21, "later result", "a"), ("lost", 22, "no call", "c")]


def test_order_of_tool_calls(spark):
    """Made-up needs: long chains, calls with several needs, circles; compared with steps found one by one."""
    rng = random.Random(5)
    needs = {(1, str(i)): [str(i - 1)] if i else [] for i in range(40)}
    needs |= {(2, str(i)): [str(rng.randrange(max(i, 1))) for _ in range(rng.randrange(3))] if i else ["gone"] for i in range(40)}
    needs |= {(3, str(i)): [str((i + 1) % 4)] if i < 4 else [str(i - 1)] if i < 7 else [] for i in range(9)}
    steps: dict = {}
    while True:
        more = {(c, i): max((steps[c, n] + 1 for n in ns if (c, n) in needs), default=0) for (c, i), ns in needs.items()
                if (c, i) not in steps and all((c, n) in steps or (c, n) not in needs for n in ns)}
        if not more:
            break
        steps |= more
    calls = spark.createDataFrame([(c, i, ns) for (c, i), ns in needs.items()], "conv_id long, call_id string, needs array<string>")
    assert {(r.conv_id, r.call_id): r.step for r in tool_calls.call_steps(calls).collect()} == {k: steps.get(k) for k in needs}


def test_vectors_of_other_lengths_stay_apart(spark):
    ship_library(spark)
    rows = [(0, []), (1, []), (2, [3.0]), (3, [5.0]), *((i, [float(i), 1.0]) for i in range(4, 12))]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").coalesce(1)
    found = {}
    for r in top_k.top_inner_products(table, table, k=2).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert found[0] == {1: (1, 0.0)} and found[2] == {1: (3, 15.0)} and found[3] == {1: (2, 15.0)}
    assert all(found[i] == {1: (11 - (i == 11), i * (11.0 - (i == 11)) + 1), 2: (10 - (i >= 10), i * (10.0 - (i >= 10)) + 1)}
               for i in range(4, 12))


def test_whole_files_of_common_licences(spark):
    """The files are made up for this test from the licences' texts."""
    texts = licences.LICENCE_TEXTS
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    changes = [lambda t: t, str.upper, lambda t: re.sub(r"\s+", " ", t), lambda t: re.sub("[,.]", "", t),
               *(lambda t, n=n: re.sub(rf"((?:\S+\s+){{{n}}})", r"\1\n", re.sub(r"\s+", " ", t)) for n in (5, 9, 12))]
    made_up = [(name, i, "Copyright (c) 2020 Someone\n\n" + change(text)) for name, text in texts.items() for i, change in enumerate(changes)]
    made_up += [("MIT", 20, "MIT License\n\nCopyright (c) 2020 Someone\n\n" + texts["MIT"]),
                ("Apache-2.0", 20, texts["Apache-2.0"].partition("END OF TERMS")[0]),
                ("BSD-3-Clause", 20, texts["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor"))]
    rows = licences.scan_licences(spark.createDataFrame(made_up, "name string, change int, text string"), licences.known_licences(spark))
    assert [(r.name, r.change, r.licence) for r in rows.collect() if r.name != r.licence] == []


def test_repeated_ids_take_one_place(spark):
    ship_library(spark)
    rng = np.random.default_rng(6)
    rows = [(i % 60, rng.integers(-9, 9, 4).astype(float).tolist()) for i in range(80)]
    rows += rows[:30] + rows[:5]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    expected = set()
    for q in range(60):
        scores = {}
        for own, a in rows:
            for i, b in rows if own == q else ():
                if i != q:
                    scores[i] = max(scores.get(i, -np.inf), float(np.dot(a, b)))
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted((-s, i) for i, s in scores.items())[:5])}
    for shard in (20, 1000):
        found = [tuple(r) for r in top_k.top_inner_products(table, table, shard=shard).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_very_common_passages_stay_out_of_the_buckets(spark, docs, odd):
    """The documents are made up for this test."""
    shared = prose(1, 60)
    common = [(i, f"{prose(100 + i, i % 30)} {shared} {prose(300 + i % 7, 40)}", "a", 0) for i in range(20, 90)]
    table = docs.union(spark.createDataFrame(common, docs.schema)).repartition(5)
    rows = passages.remove_repeated_passages(table, crowd=10).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == removed([(r.text or "").encode() for r in rows])
    assert all(r.n_removed == sum(s.stop - s.start for s in r.spans) for r in rows)
    spans = [{(r.doc_id, r.text, str(r.spans)) for r in passages.remove_repeated_passages(odd, crowd=c).collect()} for c in (1, 1000)]
    assert spans[0] == spans[1]
    texts = table.selectExpr("doc_id key", "cast(coalesce(text, '') as binary) data")
    seeds = [r for r in texts.coalesce(1).mapInArrow(passages.count_seeds, "seed long, places long").collect() if r.seed and r.places > 10]
    crowded = np.array([r.seed for r in seeds], np.int64).view(np.uint64)
    held = texts.mapInArrow(passages.choose(4, crowded), "bucket int, hashes array<long>, docs array<long>, positions array<int>") \
        .select(F.explode("hashes").alias("seed")).groupBy("seed").count().agg(F.max("count")).first()[0]
    assert seeds and held <= 10


def test_all_tool_results_are_kept(spark):
    """The calls are made up for this test."""
    rows = [(1, 1, "a", "add", "{}", [], None), (1, 3, "a", None, None, None, "late"), (1, 2, "a", None, None, None, "early"),
            (1, 4, "b", None, None, None, "lost")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, tool string, arguments string, "
                                           "needs array<string>, text string")
    tools = spark.createDataFrame([("add", {}, [])], "tool string, parameters map<string,string>, required array<string>")
    found = {r.call_id + "+" * (r.errors == ["later result"]): r for r in tool_calls.format_tool_calls(messages, tools).collect()}
    assert len(found) == 3 and json.loads(found["a"].record) == {"arguments": {}, "id": "a", "name": "add", "result": "early"}
    assert json.loads(found["a+"].record) == {"id": "a", "result": "late"} and found["a+"].result_turn == 3
    assert found["a"].result_turn == 2 and found["a"].errors == []
    assert json.loads(found["b"].record) == {"id": "b", "result": "lost"}
    assert found["b"].errors == ["no call"] and found["b"].step is None and found["b"].result_turn == 4


CLASHING = ["_key", "_left", "_doc", "_positions", "_starts", "_order", "_slice", "cut", "epochs", "last_slice", "_source", "of", "part", "order",
            "_digest", "_known", "_print", "_score", "_copy", "set_aside", "key", "data", "rest"]


def test_other_columns_come_back_unchanged(spark, docs):
    """Whatever they are called: each holds its own name and the document's id."""
    own = docs.drop("_key").select("*", *(F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING))
    known = licences.known_licences(spark)
    for result in (near_duplicates.drop_near_duplicates(own), passages.remove_repeated_passages(own), mixing.mix_sources(own),
                   licences.scan_licences(own, known), fingerprints.fingerprint_documents(own)):
        rows = result.select(*own.columns).collect()
        assert rows and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)


@pytest.mark.parametrize("most_sent", [mixing.MOST_SENT, 0])
def test_mix_fills_its_targets(odd, most_sent):
    """No source exceeds its target, and none that falls short left a document unused that would have fit."""
    rows = mixing.mix_sources(odd, most_sent=most_sent).collect()
    assert len(rows) == odd.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        size, target = sum(r.size for r in own), own[0].target
        assert all(r.size == len((r.text or "").split()) and r.source_size == size and r.taken == r.size * r.times for r in own)
        free = target - sum(r.taken for r in own)
        unused = [r.size for r in own if r.size and r.times == target // size]
        assert -1e-6 <= free and (free < 1 or all(free < n for n in unused))
