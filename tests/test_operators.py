"""Distributed operators against brute-force versions on small rows built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.operators import evaluate
from talentscope.operators.latest import latest_per_key, latest_two_per_key
from talentscope.operators.ranking import hash_order, hash_rank


def test_latest_per_key_hot_key_and_ties(spark):
    rows = [("hot", i % 7, i) for i in range(500)] + [("cold", 1, 5), ("cold", 1, 5), ("cold", None, 9)]
    df = spark.createDataFrame(rows, "k string, d int, v int")
    out = {r.k: (r.d, r.v) for r in latest_per_key(df, ["k"], [F.col("d"), F.col("v")]).collect()}
    assert out["hot"] == (6, max(i for i in range(500) if i % 7 == 6))
    assert out["cold"] == (1, 5)


def test_latest_two_per_key(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 3, 30.0), ("a", 2, 20.0), ("b", 1, 5.0)], "k string, o int, v double")
    out = {r.k: (r.first, r.second, r.n) for r in latest_two_per_key(df, ["k"], [F.col("o")], F.col("v")).collect()}
    assert out == {"a": (30.0, 20.0, 2), "b": (5.0, None, 1)}


def test_hash_rank_matches_window(spark):
    rows = [(f"e{i}", i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, g int")
    fast = {r.id: r._rank for r in hash_rank(df, "id", ["g"]).collect()}
    w = Window.partitionBy("g").orderBy(hash_order(F.col("id")), F.col("id"))
    slow = {r.id: r.rk for r in df.select("id", F.row_number().over(w).alias("rk")).collect()}
    assert fast == slow


def test_threshold_bin_matches_direct_comparison(spark):
    values = [k / 100 for k in range(0, 101)] + [random.Random(1).random() for _ in range(500)] + [0.29, 0.57, 1.5]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = {r.p: r.k for r in df.select("p", evaluate.threshold_bin(F.col("p")).alias("k")).collect()}
    for p, k in got.items():
        expected = max([t for t in range(10, 90) if p >= t / 100] or [9])
        assert k == expected, (p, k, expected)


def test_auc_matches_pairs(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, p double")
    got = evaluate.auc(df).first()["auc"]
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert abs(got - wins / (len(pos) * len(neg))) < 1e-12


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "y int, p double")
    assert evaluate.auc(df).first()["auc"] is None


def test_threshold_sweep_one_best(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(rng.randint(0, 1), rng.random()) for _ in range(300)], "y int, p double")
    out = evaluate.threshold_sweep(df).collect()
    assert len(out) == 80 and sum(r.best for r in out) == 1
    best = [r for r in out if r.best][0]
    assert best.f1 == max(r.f1 for r in out)


def test_top_decile_fallback_marks_top_tenth(spark):
    from talentscope.operators.labels import top_decile_labels

    rows = [(f"e{i:03d}", float(i % 17), 0, 0.1, 1, 0.5, 0) for i in range(95)]
    rows.append(("e999", None, 0, 0.1, 1, 0.5, 0))
    df = spark.createDataFrame(rows, "employee_id string, career_success_score double, promotion_ready int, "
                                     "flight_risk_score double, high_flight_risk int, potential_score double, "
                                     "high_potential int")
    out = top_decile_labels(df).collect()
    ready = sorted([r.employee_id for r in out if r.label_name == "promotion_ready" and r.label_value == 1])
    expected = sorted(sorted(rows[:95], key=lambda r: (-r[1], r[0]))[:9], key=lambda r: r[0])
    assert ready == [r[0] for r in expected]
    assert all(r.label_value == 1 for r in out if r.label_name == "high_flight_risk")
    assert sum(r.label_value for r in out if r.label_name == "high_potential") == 9


def test_assign_managers_laws(spark):
    from talentscope.operators.complete import assign_managers

    rows = [(f"m{i}", "Eng", 2) for i in range(5)] + [(f"c{i}", "Eng", 1) for i in range(200)]
    rows += [("c-alone", "Ops", 1), (None, "Ops", 3)]
    active = spark.createDataFrame([r for r in rows if r[0]], "employee_id string, department_name string, job_level int")
    out = {r.employee_id: r.manager_id for r in assign_managers(active).collect()}
    assert len(out) == 201
    assert out["c-alone"] is None
    eng = [v for k, v in out.items() if k.startswith("c") and k != "c-alone"]
    assert set(eng) == {f"m{i}" for i in range(5)}
    assert out == {r.employee_id: r.manager_id for r in assign_managers(active).collect()}


def test_ordered_rank_matches_window(spark):
    from talentscope.operators.ranking import ordered_rank

    rng = random.Random(11)
    rows = [(f"e{i:05d}", "hot" if i % 3 else f"g{i % 7}", rng.choice([None, 1.0, 2.5, rng.random()]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, g string, s double")
    order = [F.col("s").isNull(), -F.col("s"), F.col("id")]
    fast = {r.id: r._rank for r in ordered_rank(df, order, ["g"], partitions=7).collect()}
    w = Window.partitionBy("g").orderBy(F.col("s").desc_nulls_last(), F.col("id"))
    slow = {r.id: r.rk for r in df.select("id", F.row_number().over(w).alias("rk")).collect()}
    assert fast == slow
    whole = {r.id: r._rank for r in ordered_rank(df, [F.col("id")], partitions=5).collect()}
    assert whole == {r: i + 1 for i, r in enumerate(sorted(whole))}
