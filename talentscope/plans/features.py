"""Feature stage: per-employee features and the master feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from talentscope.operators import features
from talentscope.operators.conform import AS_OF
from talentscope.plans.common import Workforce
from talentscope.sources import tables


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's most recent review and its ratings."""
    return Workforce(spark, data_dir).latest_review


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Improving / Declining / Stable per employee from the last two reviews."""
    return features.review_trend(Workforce(spark, data_dir).reviews)


def pay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bonus target, equity and latest salary growth per employee."""
    return features.pay_features(Workforce(spark, data_dir).compensation)


def learning_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed learning summary per employee."""
    return features.learning_features(Workforce(spark, data_dir).learning)


def goal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal summary per employee."""
    return features.goal_features(Workforce(spark, data_dir).goals)


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department salary, rating and tenure statistics of the active workforce."""
    w = Workforce(spark, data_dir)
    return features.department_stats(w.active, w.latest_review)


def months_since_review(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Fractional months since each active employee's latest review."""
    w = Workforce(spark, data_dir, as_of)
    return features.months_since_review(w.active, w.latest_review, as_of)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six ratio and interaction features per active employee."""
    cols = ["employee_id", "salary_to_dept_avg", "tenure_to_dept_avg", "learning_hours_per_month",
            "salary_per_month_tenure", "performance_x_tenure", "performance_x_salary_growth"]
    return Workforce(spark, data_dir).master.select(*cols)


def master_features(spark: SparkSession, data_dir: str, schema: str | None = tables.DEFAULT_SCHEMA,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Build the feature table of the active workforce and write it (``schema.master_features``)."""
    master = Workforce(spark, data_dir, as_of).computed_master
    if schema:
        return tables.write_table(master, "master_features", schema, key="employee_id")
    return master


def enriched_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employees with latest rating and rating-derived scoring metrics."""
    return Workforce(spark, data_dir).enriched




def feature_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first rows of the feature table by employee id, with display names and rule labels.

    A bounded look at the training data (``orderBy().limit()`` keeps at most
    ``rows`` rows per task before the final merge).
    """
    from talentscope.operators import labels

    master = Workforce(spark, data_dir).master
    preview = master.orderBy("employee_id").limit(rows)
    return preview.select("employee_id", "department_name", "location_name", "job_title", "job_level",
                          "latest_performance_rating", "performance_trend", "total_learning_hours",
                          "salary_growth_rate", *labels.success_columns(), *labels.flight_risk_columns(),
                          *labels.potential_columns(), *labels.readiness_columns())
