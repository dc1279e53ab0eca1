"""Jobs around the saved models, on one set of models for the smallest data folder, and the approximate reports."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from talentscope.operators import models
from talentscope.plans import streams, training
from talentscope.plans.common import Workforce
from talentscope.sources.feeds import Feeds


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    """The folder of the four models, and what their training reported."""
    folder = tempfile.mkdtemp(prefix="models-")
    return folder, {r[0]: r for r in training.train_all_models(spark, small_dir, folder, schema="model_jobs").collect()}


def test_all_models_learn(trained):
    report = trained[1]
    assert len(report) == 4
    assert all(r[2] > 0.6 and r[3] > r[4] > 0 for r in report.values())


def test_scores_cover_the_active_workforce(spark, small_dir, trained):
    scores = training.score_workforce(spark, small_dir, trained[0], train_missing=False).collect()
    active = {r.employee_id for r in Workforce(spark, small_dir).active.select("employee_id").collect()}
    assert {r.employee_id for r in scores} == active and len(scores) == len(active)
    assert all(0 <= r.potential_probability <= 1 and 0 <= r.retention_probability <= 1 for r in scores)
    talent = training.ml_talent_table(spark, small_dir, trained[0], train_missing=False)
    assert {r.employee_id for r in talent.collect()} == active
    assert {r[0] for r in talent.select("ml_model_used").distinct().collect()} == {"Yes"}


def test_importances(spark, small_dir, trained):
    """A feature that the model never splits on can't matter when its values change places."""
    top = training.feature_importance(spark, small_dir, trained[0], top=1000).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and sum(r.importance for r in top) == pytest.approx(1)
    assert [r.importance for r in top] == sorted((r.importance for r in top), reverse=True)
    moved = {r.feature: r for r in training.permutation_importance(spark, small_dir, trained[0]).collect()}
    assert len({r.base_auc for r in moved.values()}) == 1
    assert all(moved[r.feature].importance == pytest.approx(0) for r in top if r.importance == 0)


def test_a_model_sees_the_kind_of_role(spark, small_dir):
    class Flag(models.ModelBundle):
        """A stand-in that scores an employee by the flag alone."""
        def score_inputs(self, inputs, keep=("employee_id",)):
            return inputs.select(*keep, F.col(models.safe_names(2)[1]).alias("score"))

    bundle = Flag(model=None, features=["age", "is_cross_functional"], one_hot=[], kind="rf", metrics={})
    td = training.TrainingData(spark, small_dir)
    rows = training._scores(td, {"flag": bundle}, by_kind_of_role=True).collect()
    assert len(rows) == 2 * td.master.count() and all(r.flag == r.is_cross_functional for r in rows)


def test_validation_counts_the_labels(spark, small_dir):
    td = training.TrainingData(spark, small_dir)
    for r in training.validate_training_data(spark, small_dir, td).collect():
        labels = [x.label for x in td.labelled(r.label_name).collect()]
        assert (r.rows, r.positives, r.trainable) == (len(labels), sum(labels), 0 < sum(labels) < len(labels))


def test_elimination_drops_one_feature_a_round(spark, small_dir):
    names = training.TrainingData(spark, small_dir).feature_list
    rows = training.recursive_feature_elimination(spark, small_dir, minimum=len(names) - 2).collect()
    assert [(r.round, r.remaining) for r in rows] == [(1, len(names) - 1), (2, len(names) - 2)]
    assert len({r.dropped_feature for r in rows} & set(names)) == 2


def test_the_best_candidate_is_chosen(spark, small_dir):
    rows = training.compare_models(spark, small_dir, kinds=("rf", "logistic"), folds=2).collect()
    for label in {r.label_name for r in rows}:
        own = [r for r in rows if r.label_name == label]
        assert len(own) == 2 and [r.cv_auc for r in own if r.chosen] == [max(r.cv_auc for r in own)]


def test_retention_and_readiness_models_alone(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="models-")
    assert all(0 <= r.probability <= 1 for r in training.train_retention_model(spark, small_dir, folder).collect())
    assert training.train_readiness_model(spark, small_dir, folder).count() > 0
    assert models.load_bundle(spark, f"{folder}/retention") and models.load_bundle(spark, f"{folder}/{models.READINESS_MODEL}")


def test_approximate_reports_come_near_exact_ones(spark, small_dir):
    exact = {r[0]: r for r in Feeds(spark, small_dir).learning_feed.groupBy(F.upper(F.trim("componentID")))
             .agg(F.countDistinct("userId"), F.count("*")).collect()}
    reach = streams.approx_course_reach(spark, small_dir).collect()
    assert len(reach) == len(exact)
    assert all(r.rows == exact[r.course][2] and abs(r.learners - exact[r.course][1]) <= 1 + 0.05 * exact[r.course][1] for r in reach)
    pay: dict = {}
    for r in Workforce(spark, small_dir).active.where("base_salary > 0").collect():
        pay.setdefault(r.department_name, []).append(r.base_salary)
    quartiles = streams.approx_salary_quantiles(spark, small_dir).collect()
    assert {r.department_name: r.employees for r in quartiles} == {d: len(v) for d, v in pay.items()}
    for r in quartiles:
        own = sorted(pay[r.department_name])
        assert [r.p25, r.p50, r.p75] == [own[-(-len(own) * q // 4) - 1] for q in (1, 2, 3)]


def test_comparison_fits_only_what_the_folds_are_judged_by(spark, small_dir, monkeypatch):
    fit, fitted = Pipeline.fit, []
    monkeypatch.setattr(Pipeline, "fit", lambda self, *args: fitted.append(1) or fit(self, *args))
    rows = training.compare_models(spark, small_dir, kinds=("logistic",), folds=2).collect()
    assert len(rows) == 3 and len(fitted) == 2 * 3
