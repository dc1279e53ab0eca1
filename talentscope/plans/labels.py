"""Label stage: rule scores and labels, fallback labelling and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscope.operators import features, labels
from talentscope.plans.common import Workforce
from talentscope.session import checkpoint_root


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.rule_labels(Workforce(spark, data_dir).master)


def success_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career success score and promotion-ready label per employee."""
    return labels.success_score(Workforce(spark, data_dir).master)


def flight_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention risk score and high-flight-risk label per employee."""
    return labels.flight_risk_score(Workforce(spark, data_dir).master)


def potential_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Potential score and high-potential label per employee."""
    return labels.potential_score(Workforce(spark, data_dir).master)


def readiness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion readiness score 0-100 per employee."""
    return labels.readiness_score(Workforce(spark, data_dir).master)


def top_decile_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classification label, with the top tenth by score marked when it has no positives.

    Deciding which labels fall back needs their counts before the labels are
    produced; the narrow label columns are checkpointed into the shared
    checkpoint folder first, so both passes read them instead of computing
    the feature table twice.
    """
    checkpoint_root(spark)
    columns = ["employee_id", *[c for pair in labels.LABELS.values() for c in pair]]
    return labels.top_decile_labels(_labels(spark, data_dir).select(*columns).checkpoint())


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares of each rule label."""
    return labels.class_distribution(_labels(spark, data_dir))


def expected_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating against the rating expected from level and tenure."""
    w = Workforce(spark, data_dir)
    return labels.expected_performance(w.active, w.latest_review)


def band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning completion and score profile per performance band."""
    w = Workforce(spark, data_dir)
    return labels.band_profile(w.learning, w.latest_review)


def pay_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pay increase against the band implied by the nearest review."""
    w = Workforce(spark, data_dir)
    return labels.pay_band_check(w.compensation, w.reviews, w.employees)


def adjustment_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-derived reason of each pay change against the recorded one."""
    w = Workforce(spark, data_dir)
    return labels.adjustment_reason(w.compensation, w.reviews, w.employees)


def bonus_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bonus and equity against the band of the job level."""
    w = Workforce(spark, data_dir)
    return labels.bonus_band_check(w.employees, features.pay_features(w.compensation))


def goal_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal status shares per achievement band."""
    return labels.goal_band_profile(Workforce(spark, data_dir).goals)
