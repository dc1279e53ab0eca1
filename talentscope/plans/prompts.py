"""Prompt stage: text context for language-model prompts, built from the tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import features, scoring, text
from talentscope.plans.common import Workforce
from talentscope.plans.scoring import talent_table
from talentscope.sources import tables
from talentscope.sources.feeds import feed_path


def employee_prompt(spark: SparkSession, data_dir: str, instruction: str = text.DEFAULT_INSTRUCTION) -> DataFrame:
    """A prompt per talent-table row: instruction followed by the row as JSON."""
    return text.record_prompt(talent_table(spark, data_dir), instruction)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineering team found by department and title keywords."""
    found = text.keyword_search(Workforce(spark, data_dir).enriched)
    return found.select("employee_id", "department_name", "job_title", "performance_rating", "potential_score",
                        "leadership_readiness", "months_in_role")


def engineering_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text block summarising the engineering team."""
    w = Workforce(spark, data_dir)
    members = text.keyword_search(w.enriched).join(
        w.employees.select("employee_id", "first_name", "last_name", "job_level"), "employee_id", "left")
    return text.team_summary(members)


def department_team_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A team summary for every department."""
    w = Workforce(spark, data_dir)
    return text.department_summaries(features.enriched_employees(w.employees, w.reviews, ["first_name", "last_name"]))


def explain_with_llm_offline(spark: SparkSession, data_dir: str, answer: Callable[[list[str]], list[str]] | None = None,
                             schema: str = tables.DEFAULT_SCHEMA) -> DataFrame:
    """The talent table with an explanation per row, written as ``schema.talent_explained``.

    Explanations are the stored replies of a language model; with ``answer`` a
    hosted model is asked instead, one prompt per row.
    """
    talent = talent_table(spark, data_dir)
    if answer:
        explained = text.explain_rows(talent, answer).withColumn("reply_id", F.lit(None).cast("bigint"))
    else:
        explained = text.stored_explanations(talent, spark.read.parquet(feed_path(data_dir, "llm_replies")))
    return tables.write_table(explained, "talent_explained", schema, key="employee_id") \
        .select("employee_id", "reply_id", "llm_response")


def candidate_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered text of the top internal candidates."""
    w = Workforce(spark, data_dir)
    shortlist = scoring.candidate_shortlist(w.enriched)
    rows = shortlist.select("rank", "employee_id") \
        .join(w.employees.select("employee_id", "first_name", "last_name", "job_title", "department_name"),
              "employee_id", "left") \
        .join(w.enriched.select("employee_id", "performance_rating", "potential_score", "leadership_readiness",
                                "months_in_role"), "employee_id", "left")
    return text.candidate_summary(rows)


def employee_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-employee profile context: learning hours, courses, goal achievement, text line."""
    w = Workforce(spark, data_dir)
    return text.profile_text(w.employees, w.learning, w.goals, features.latest_review(w.reviews))
