"""Career history stage: past versions of every person and the reports drawn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscope.operators import history, snapshots
from talentscope.sources import tables
from talentscope.sources.feeds import Feeds


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return history.employee_history(f.workforce_feed, f.department_codes, f.location_codes)


def employee_history(spark: SparkSession, data_dir: str, schema: str = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Every version of each person with its validity period, written as ``schema.employee_history``."""
    return tables.write_table(_history(spark, data_dir), "employee_history", schema)


def career_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments worked in, moves and promotions per person."""
    return history.career_record(_history(spark, data_dir))


def title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from each job title to others: how many, which share, and after how long."""
    return history.title_transitions(_history(spark, data_dir))


def career_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most travelled route, over any number of moves, from each job title to every other that people can reach."""
    return history.career_routes(title_transitions(spark, data_dir))


def career_snapshots(spark: SparkSession, data_dir: str, schema: str = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Every employee as known at each year end, with what happened in the year after, written as ``schema.career_snapshots``."""
    f = Feeds(spark, data_dir)
    rows = snapshots.career_snapshots(f.workforce_feed, f.review_feed, f.learning_feed, f.pay_history, f.department_codes, f.location_codes,
                                      _history(spark, data_dir))
    return tables.write_table(rows, "career_snapshots", schema)


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-count, joiners, leavers and transfers per department and month."""
    return history.monthly_headcount(_history(spark, data_dir))
