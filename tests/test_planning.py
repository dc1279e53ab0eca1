"""Career routes, successors, course recommendations and the leaver model on small rows built here."""

from __future__ import annotations

import math

import pytest

from talentscope.operators import planning
from talentscope.operators.history import career_routes
from talentscope.operators.models import TrainingRefused, load_bundle
from talentscope.plans import planning as jobs


def best_by_trying_all(moves: dict) -> dict:
    """The best route between each pair of titles among all routes that visit no title twice."""
    found: dict = {}

    def walk(route, share, days):
        for (a, b), (p, d) in moves.items():
            if a == route[-1] and b not in route:
                longer, total = [*route, b], None if days is None or d is None else days + d
                found.setdefault((route[0], b), []).append((share * p, len(longer) - 1, longer, total))
                walk(longer, share * p, total)

    for start in {a for a, _ in moves}:
        walk([start], 1.0, 0.0)
    return {pair: min((r for r in routes if r[0] >= max(x[0] for x in routes) * (1 - 1e-9)), key=lambda r: r[1:3]) for pair, routes in found.items()}


def test_career_routes_are_the_best_of_all_routes(spark):
    # a to d: two ways of equal chance and length; c to e is worth less than the detour over f; g is reached by a sure move back and forth.
    moves = {("a", "b"): (0.5, 10.0), ("a", "c"): (0.5, 20.0), ("b", "d"): (0.4, 5.0), ("c", "d"): (0.4, None), ("c", "e"): (0.1, 7.0),
             ("c", "f"): (0.5, 1.0), ("f", "e"): (1.0, 2.0), ("d", "g"): (1.0, 3.0), ("g", "d"): (1.0, 4.0), ("b", "a"): (0.6, 1.0), ("é", "a"): (1.0, 0.0)}
    rows = [(a, b, 1, p, 0, d) for (a, b), (p, d) in moves.items()]
    got = career_routes(spark.createDataFrame(rows, "from_title string, to_title string, moves long, share double, level_change int, median_days double"))
    routes = {(r.from_title, r.to_title): (r.probability, r.moves, r.route, r.days) for r in got.collect()}
    expected = best_by_trying_all(moves)
    assert routes.keys() == expected.keys()
    for pair, route in expected.items():
        assert math.isclose(routes[pair][0], route[0]) and routes[pair][1:] == route[1:]


def test_no_moves_no_routes(spark):
    schema = "from_title string, to_title string, moves long, share double, level_change int, median_days double"
    assert career_routes(spark.createDataFrame([], schema)).isEmpty()


def test_successors_are_placed_once_and_ties_go_by_id(spark):
    rows = [("A", "m1", 3, 0.2, 50.0, 80.0), ("A", "m2", 3, 0.5, 99.0, 80.0), ("A", "m3", 3, 0.5, 1.0, 80.0), ("A", "s2", 2, 0.1, 70.0, 80.0),
            ("A", "s1", 1, 0.1, 70.0, 80.0), ("A", "weak", 1, 0.1, 99.0, 60.0), ("B", "m4", 3, 0.1, 5.0, 80.0), ("C", "s3", 2, 0.1, 90.0, 80.0)]
    scored = spark.createDataFrame(rows, "department_name string, employee_id string, job_level int, risk_adjusted double, talent_score double, "
                                         "potential_score double").selectExpr("*", "70d leadership_readiness", "4d performance_rating", "24 months_in_role")
    plan = {r.holder_id: (r.successor_id, r.successor_score) for r in planning.succession_plan(scored).collect()}
    assert plan == {"m2": ("s1", 70.0), "m3": ("s2", 70.0), "m1": (None, None), "m4": (None, None)}


def test_recommended_courses(spark):
    people = spark.createDataFrame([("new", "A", 1), ("senior", "A", 2), ("boss", "A", 3), ("boss2", "A", 3), ("alone", "B", 3)],
                                   "employee_id string, department_name string, job_level int")
    learnt = [("X1", "senior", "1", None), ("x1", "senior", "1", None), ("x1", "boss", None, " completed "), ("x2", "boss", "1", None),
              ("x0", "boss", None, "In Progress"), ("X2", "new", "1", None), ("x3", "boss2", "9", "TASK-C"), ("x9", "alone", "1", None)]
    feed = spark.createDataFrame(learnt, "componentID string, userId string, completionStatusId string, completionStatus string")
    got = {(r.employee_id, r["rank"]): (r.course, r.completed_by, r.share) for r in planning.recommend_courses(people, feed).collect()}
    assert got == {("new", 1): ("x1", 2, 2 / 3), ("new", 2): ("x3", 1, 1 / 3), ("senior", 1): ("x2", 1, 0.5), ("senior", 2): ("x3", 1, 0.5),
                   ("boss", 1): ("x3", 1, 1.0), ("boss2", 1): ("x1", 1, 1.0), ("boss2", 2): ("x2", 1, 1.0)}


def test_leaver_model_learns_from_real_leavers(spark, medium_dir, tmp_path):
    rows = jobs.train_leaver_model(spark, medium_dir, str(tmp_path)).toPandas()
    assert rows.groupby("snapshot").left.count().tolist() == [len(rows[rows.left.notna()]), 0]
    assert rows.probability.between(0, 1).all() and not rows.duplicated(["snapshot", "employee_id"]).any()
    saved = load_bundle(spark, str(tmp_path / jobs.LEAVER_MODEL))
    assert saved.features[:-1] == jobs.LEAVER_FEATURES
    assert saved.metrics["auc"] > 0.6 and abs(saved.metrics["share_left"] - saved.metrics["mean_probability"]) < 0.02


def test_leaver_model_needs_leavers_and_stayers(spark, small_dir, tmp_path, monkeypatch):
    stayed = jobs.career_snapshots(spark, small_dir).where("not coalesce(left_within_year, false)").checkpoint()
    monkeypatch.setattr(jobs, "career_snapshots", lambda *_: stayed)
    with pytest.raises(TrainingRefused):
        jobs.train_leaver_model(spark, small_dir, str(tmp_path))
