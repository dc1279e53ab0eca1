"""Streaming and incremental jobs over the feed files of a data folder.

Each job keeps its table and checkpoint under the shared checkpoint folder,
in a location derived from the data folder, so rerunning a job on the same
folder resumes (and adds nothing new) while another folder gets its own
table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.plans.common import Workforce
from talentscope.session import checkpoint_root
from talentscope.sources.feeds import Feeds, feed_path, stream_source
from talentscope.streaming import department_learning, employee_merge, latest_review, learning_ingest


def _home(spark: SparkSession, job: str, data_dir: str) -> str:
    tag = hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "streams", job, tag)


def stream_learning_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the learning feed as a stream into the conformed learning table."""
    home = _home(spark, "learning_rows", data_dir)
    table = os.path.join(home, "table")
    learning_ingest.run_ingest(spark, stream_source(feed_path(data_dir, "learning_feed")), table, os.path.join(home, "checkpoint"))
    return learning_ingest.read_table(spark, table)


def stream_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each employee's latest review from the review feed read as a stream."""
    home = _home(spark, "latest_review", data_dir)
    table = os.path.join(home, "table")
    latest_review.run_latest_review(spark, stream_source(feed_path(data_dir, "review_feed")), table,
                                    os.path.join(home, "checkpoint"))
    return latest_review.read_table(spark, table)


def stream_department_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly completed courses and learning hours of each department, from the learning feed read as a stream."""
    home = _home(spark, "department_totals", data_dir)
    table = os.path.join(home, "table")
    departments = Workforce(spark, data_dir).employees.select("employee_id", "department_name").checkpoint()
    department_learning.run_department_learning(spark, stream_source(feed_path(data_dir, "learning_feed")), departments, table,
                                                os.path.join(home, "checkpoint"))
    return department_learning.read_table(spark, table)


def incremental_employee_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the workforce feed into the employees table, one year of extracts after another, newest version per person kept."""
    f = Feeds(spark, data_dir)
    partitions = employee_merge.partitions_for(f.workforce_feed.count())
    table = os.path.join(_home(spark, "employee_merge", data_dir), f"partitions-{partitions}")
    employee_merge.merge_feed(spark, table, f.workforce_feed, partitions)
    return employee_merge.read_employees(spark, table, f.department_codes, f.location_codes)


def approx_course_reach(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct learners per course code (HyperLogLog++ sketches, merged map-side)."""
    feed = Feeds(spark, data_dir).learning_feed
    return feed.groupBy(F.upper(F.trim(F.col("componentID"))).alias("course")).agg(
        F.approx_count_distinct("userId", relative_error).alias("learners"), F.count(F.lit(1)).alias("rows"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate salary quartiles per department of the active workforce with a salary."""
    active = Workforce(spark, data_dir).active.filter(F.col("base_salary") > 0)
    q = F.percentile_approx("base_salary", [0.25, 0.5, 0.75], accuracy)
    return active.groupBy("department_name").agg(F.count(F.lit(1)).alias("employees"), q.alias("_q")).select(
        "department_name", "employees", F.col("_q")[0].cast("int").alias("p25"),
        F.col("_q")[1].cast("int").alias("p50"), F.col("_q")[2].cast("int").alias("p75"))
