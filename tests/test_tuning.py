"""The tuned training path, score explanations and balancing: against brute force on made-up rows, and their laws on small data."""

from __future__ import annotations

import json
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talentscope.operators import explain, neighbours
from talentscope.plans import balance, training


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


def test_contributions_add_up_to_the_score(spark, small_dir, model_dir):
    rows = training.explain_scores(spark, small_dir, model_dir)
    scores = training.score_workforce(spark, small_dir, model_dir).select("employee_id", "retention_probability")
    people = rows.groupBy("employee_id").agg(F.sum("contribution").alias("listed"), F.first("rest").alias("rest"), F.count("*").alias("n"),
                                             F.first("base_value").alias("base"), F.first("score").alias("score")).join(scores, "employee_id").collect()
    assert len(people) == scores.count() and all(p.n == 15 for p in people)
    for p in people:
        assert p.base + p.listed + p.rest == pytest.approx(p.score, abs=1e-6) and p.score == pytest.approx(p.retention_probability, abs=1e-6)


def test_contributions_follow_the_path():
    """A made-up tree: the first split moves the share from 0.5 to 0.8, the second on to 1."""
    tree = {"feature": np.array([1, -1, 0, -1, -1]), "cut": np.array([2.0, 0, 5.0, 0, 0]), "left": np.array([1, -1, 3, -1, -1]),
            "right": np.array([2, -1, 4, -1, -1]), "value": np.array([0.5, 0.1, 0.8, 0.6, 1.0])}
    moved, base = explain.path_contributions([tree], np.array([[9.0, 3.0, 7.0], [0.0, 2.0, 7.0]]))
    assert base == 0.5 and moved == pytest.approx(np.array([[0.2, 0.3, 0.0], [0.0, -0.4, 0.0]]))


@pytest.mark.parametrize("at_once", [1000, 7])
def test_nearest_rows(spark, at_once):
    rng = np.random.default_rng(6)
    rows = {f"p{i}": rng.integers(0, 6, 3).astype(float).tolist() for i in range(40)}
    got = neighbours.nearest_rows(spark.createDataFrame(list(rows.items()), "id string, x array<double>").repartition(3), at_once=at_once)
    assert {r.id: r.neighbours for r in got.collect()} == {
        i: sorted((o for o in rows if o != i), key=lambda o: (sum((a - b) ** 2 for a, b in zip(x, rows[o])), o))[:5] for i, x in rows.items()}


def test_nearest_rows_of_many():
    """One task compares thousands of rows with thousands of others and sorts only those that may be among the nearest."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(9000, 8)) * 10.0 ** np.arange(8)
    table = pa.table({"id": [str(i) for i in range(9000)], "x": pa.array(x.tolist())})
    started = time.process_time()
    [found] = neighbours._nearest_in(SimpleNamespace(value=table.slice(0, 3000)), 5)(iter(table.to_batches()))
    assert time.process_time() - started < 20
    got = list(zip(found.column("id").to_pylist(), found.column("neighbour").to_pylist()))
    assert len(got) == 15_000
    for i in range(0, 3000, 500):
        apart = ((x - x[i]) ** 2).sum(1)
        assert [int(b) for a, b in got if a == str(i)] == np.argsort(apart)[1:6].tolist()


def test_cells_hold_rows_that_are_alike():
    """Every row is in one cell, rows of different categories are apart, and equal rows are dealt out."""
    rng = np.random.default_rng(0)
    kind = rng.integers(0, 4, 4000)
    x = np.column_stack([9.0 * (kind[:, None] == np.arange(4)), rng.normal(0, 0.1, (4000, 3))])
    found = neighbours.cells(x, 1200)
    assert sorted(np.concatenate(found).tolist()) == list(range(4000)) and max(map(len, found)) <= 1200
    assert all(len(set(kind[c])) == 1 for c in found)
    assert max(map(len, neighbours.cells(np.ones((50, 2)), 8))) <= 8


def test_new_rows_lie_between_neighbours(spark):
    rows = {f"p{i}": [float(i), float(i * i % 7)] for i in range(4)}
    new = neighbours.rows_between(spark.createDataFrame(list(rows.items()), "id string, x array<double>"), 11, [1.0, 0.0]).collect()
    assert len(new) == 11 and {r.id for r in new} == set(rows)
    for r in new:
        a, b = np.array(rows[r.id]), np.array(rows[r.neighbour])
        part = (r.x[0] - a[0]) / (b[0] - a[0])
        assert r.id != r.neighbour and 0 <= part < 1 and r.x == pytest.approx((a + part * (b - a)).tolist())


def test_balancing(spark, small_dir):
    assert [balance.balancing_method({0: a, 1: b}) for a, b in ((9, 0), (10, 3), (11, 3), (9, 1))] == ["refused", "none", "neighbours", "copies"]
    report = balance.balancing_report(spark, small_dir).collect()
    table = spark.table("talent.balanced_training_rows")
    stored = {(r.label_name, r.label): r for r in table.groupBy("label_name", "label").agg(
        F.count("*").alias("rows"), F.count_if(~F.col("added")).alias("given")).collect()}
    for r in report:
        assert (stored[r.label_name, r.label].rows, stored[r.label_name, r.label].given) == (r.rows_after, r.rows_before)
