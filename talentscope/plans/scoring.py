"""Scoring stage: adjusted scores, talent scores, the published talent table
and the lists drawn from it, with the rule scorer as base (no model needed).

All per-employee scores are projections of the feature table: one pass, no
joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import features, scoring
from talentscope.plans.common import Workforce
from talentscope.sources import tables


def scored(w: Workforce) -> DataFrame:
    """Feature rows with enriched metrics, rule bases, adjusted and talent scores."""
    return scoring.talent_scores(scoring.adjusted_scores(scoring.scoring_inputs(w.master)))


def adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised and adjusted potential, readiness and risk per employee."""
    return scored(Workforce(spark, data_dir)).select(
        "employee_id", "potential_probability", "readiness_adjusted", "risk_adjusted")


def talent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talent score and category per employee."""
    return scored(Workforce(spark, data_dir)).select("employee_id", "talent_score", "talent_category")


def talent_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The talent table rows (not written)."""
    return scoring.talent_table(scored(Workforce(spark, data_dir)))


def publish_talent_table(spark: SparkSession, data_dir: str,
                         schema: str = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Score the whole active workforce and publish the key-checked talent table.

    The table is written, its employee_id checked for NULLs and repeats (a
    failing check raises and the table is not declared), then declared with
    employee_id as primary key.
    """
    return tables.write_table(talent_table(spark, data_dir), "talent", schema, key="employee_id")


def key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks of every published table, in one job."""
    w = Workforce(spark, data_dir)
    checks = [
        (w.employees, "employees", "employee_id"),
        (w.reviews, "performance", "review_id"),
        (w.learning, "learning", "learning_id"),
        (w.goals, "goals", "goal_id"),
        (w.compensation, "compensation", "comp_id"),
        (scoring.talent_table(scored(w)), "talent", "employee_id"),
    ]
    out = None
    for df, name, key in checks:
        part = tables.key_report(df, name, key)
        out = part if out is None else out.unionByName(part)
    return out


def talent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-count and score range per talent category."""
    return scoring.talent_summary(talent_scores(spark, data_dir))


def risk_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display flight risk for the dashboard, stored risk unchanged."""
    return scoring.risk_display(talent_table(spark, data_dir))


def stratified_pool(spark: SparkSession, data_dir: str, pool: int = 60) -> DataFrame:
    """A review pool of active employees spread over the largest departments."""
    w = Workforce(spark, data_dir)
    enriched = features.enriched_employees(w.employees, w.reviews, extra=["employment_status"]) \
        .filter(F.col("employment_status") == F.lit("Active"))
    return scoring.stratified_pool(enriched, pool)


def candidate_shortlist(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The strongest promotion candidates."""
    return scoring.candidate_shortlist(Workforce(spark, data_dir).enriched, n)


def top_talent(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The employees with the highest talent score."""
    return scoring.top_talent(talent_scores(spark, data_dir), n)


def talent_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-count per department and talent category, with the department's mean talent score."""
    rows = scored(Workforce(spark, data_dir))
    return rows.groupBy("department_name", "talent_category").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("talent_score").alias("avg_talent_score"))
