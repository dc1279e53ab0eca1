"""Model training, search, saving, scoring and calibration on the smallest data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from talentscope.operators import evaluate, models, prep
from talentscope.plans import training


def test_refuses_single_class(spark):
    matrix = spark.createDataFrame([(f"e{i}", float(i)) for i in range(20)], "employee_id string, x double")
    split = spark.createDataFrame([(f"e{i}", 0, "train" if i % 5 else "test") for i in range(20)],
                                  "employee_id string, label int, split string")
    with pytest.raises(models.TrainingRefused):
        models.train_classifier("t", "rf", matrix, ["x"], [], split)


def test_learnable_label_and_saved_model_scores_alike(spark, small_dir):
    model_dir = tempfile.mkdtemp(prefix="models-")
    rows = training.train_success_model(spark, small_dir, model_dir).checkpoint()
    assert rows.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert evaluate.auc(rows, "label", "probability").first()["auc"] > 0.8
    bundle = models.load_bundle(spark, os.path.join(model_dir, "success"))
    master = training.TrainingData(spark, small_dir).master
    rescored = bundle.score(master).join(rows.select("employee_id", "probability"), "employee_id")
    assert rescored.filter(F.abs(F.col("score") - F.col("probability")) > 1e-9).count() == 0


def test_scores_do_not_depend_on_the_batch(spark, small_dir):
    model_dir = tempfile.mkdtemp(prefix="models-")
    training.train_success_model(spark, small_dir, model_dir)
    bundle = models.load_bundle(spark, os.path.join(model_dir, "success"))
    master = training.TrainingData(spark, small_dir).master
    whole = {r.employee_id: r.score for r in bundle.score(master).collect()}
    part = {r.employee_id: r.score for r in bundle.score(master.limit(7)).collect()}
    assert all(abs(whole[k] - v) < 1e-12 for k, v in part.items())


def test_missing_model_fails(spark, small_dir):
    with pytest.raises(models.ModelNotFound):
        training.score_workforce(spark, small_dir, tempfile.mkdtemp(prefix="none-"), train_missing=False)


def test_calibration_laws(spark, small_dir):
    rows = training.calibrate_probabilities(spark, small_dir, tempfile.mkdtemp(prefix="models-")).collect()
    assert all(0.0 <= r.calibrated <= 1.0 for r in rows)
    ordered = sorted(rows, key=lambda r: r.raw)
    assert all(a.calibrated <= b.calibrated for a, b in zip(ordered, ordered[1:]))
    mse = lambda key: sum((getattr(r, key) - r.label) ** 2 for r in rows) / len(rows)
    assert mse("calibrated") <= mse("raw") + 0.01


def test_stratified_split_laws(spark, small_dir):
    rows = training.stratified_split(spark, small_dir).collect()
    assert len({r.employee_id for r in rows}) == len(rows)
    for label in {r.label for r in rows}:
        members = [r for r in rows if r.label == label]
        test = sum(1 for r in members if r.split == "test")
        assert test == -(-len(members) * 2 // 10)


def test_same_input_same_probabilities(spark, small_dir):
    first = {r.employee_id: r.probability for r in
             training.train_potential_model(spark, small_dir, tempfile.mkdtemp(prefix="models-")).collect()}
    second = {r.employee_id: r.probability for r in
              training.train_potential_model(spark, small_dir, tempfile.mkdtemp(prefix="models-")).collect()}
    assert first == second


def test_one_hot_values_that_differ_in_case_alone(spark):
    people = spark.createDataFrame([("1", "F"), ("2", "f"), ("3", None)], "employee_id string, gender string")
    values = prep.one_hot_values(people, {"gender": 10})
    names = [prep.one_hot_name(c, v) for c, v in values]
    wide = people.select("employee_id", *prep.one_hot_columns(values))
    rows = prep.align_long(prep.align(wide, [*names, "absent"]), [*names, "absent"]).collect()
    assert {(r.employee_id, r.feature) for r in rows if r.value == 1.0} == {("1", "gender_F"), ("2", "gender_f")}
    assert len(rows) == 9
    assert {tuple(r) for r in prep.to_long(wide, names).collect()} == {(r.employee_id, r.feature, r.value) for r in rows
                                                                        if r.feature != "absent"}


def test_data_folders_do_not_share_models(spark, small_dir, medium_dir):
    folders = [training.default_model_dir(spark, d) for d in (small_dir, medium_dir, small_dir)]
    assert folders[0] == folders[2] != folders[1]


def test_roles_ranked_by_models(spark, small_dir):
    rows = training.ml_career_predictions(spark, small_dir, tempfile.mkdtemp(prefix="models-"), schema=None).collect()
    people: dict = {}
    for r in rows:
        assert 0 <= r.success_probability <= 1 and 35 <= r.readiness <= 90
        people.setdefault(r.employee_id, []).append(r)
    for own in people.values():
        own.sort(key=lambda r: r.role_rank)
        assert [r.role_rank for r in own] == list(range(len(own)))
        fits = [r.success_probability * r.multiplier for r in own]
        assert fits == sorted(fits, reverse=True)


def test_wide_model_inputs_are_written_once(spark, monkeypatch):
    matrix = spark.createDataFrame([(f"e{i}", *[float(i)] * 5) for i in range(20)], "employee_id string, a double, b double, c double, d double, e double")
    split = spark.createDataFrame([(f"e{i}", i % 2, "train" if i % 5 else "test") for i in range(18)], "employee_id string, label int, split string")
    kind, widths = type(matrix), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *args: widths.append(len(self.columns)) or checkpoint(self, *args))
    data, counts = models.stored_inputs(matrix, split, list("abcde"), ["split", "label"])
    assert widths == [3, 8]
    assert data.count() == 18 and counts == {("train", 0.0): 7, ("train", 1.0): 7, ("test", 0.0): 2, ("test", 1.0): 2}
