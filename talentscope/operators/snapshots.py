"""What was known about every employee at past year ends, and what happened in the year after.

Labels made from these rows are real outcomes, and features hold nothing that
a later extract has brought, so a model trained on them sees what it will see
when it predicts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.functions.parse import utc_date, whole_number
from talentscope.operators.conform import (NULL_START_DATE, completion_status, conform_employee_rows, conform_reviews, is_active_status,
                                           newest_versions)
from talentscope.operators.features import review_order, salary_growth

FIRST_YEAR, LAST_YEAR = 2016, 2026
SNAPSHOT_COLUMNS = ["snapshot", "employee_id", "department_name", "job_level", "base_salary", "days_since_change", "latest_performance_rating",
                    "courses_completed", "total_learning_hours", "salary_growth_rate", "left_within_year", "promoted_within_year"]


def _known_from(*days: Column) -> Column:
    """The first snapshot year whose last day is not before any of the days; NULL without one of them."""
    return F.when(reduce(and_, (d.isNotNull() for d in days)), F.greatest(F.lit(FIRST_YEAR), *(F.year(d) for d in days)))


def _year_end(year: Column) -> Column:
    return F.make_date(year, F.lit(12), F.lit(31))


def _people(workforce_feed: DataFrame, department_codes: DataFrame, location_codes: DataFrame) -> DataFrame:
    """Everyone active at a year end, by the newest version that was known and had begun by then."""
    since = _known_from(utc_date("lastModifiedDateTime"), F.coalesce("startDate", F.lit(NULL_START_DATE)))
    known = workforce_feed.withColumn("year", since).where(F.col("year") <= LAST_YEAR) \
        .withColumn("year", F.explode(F.sequence("year", F.lit(LAST_YEAR))))
    rows = conform_employee_rows(newest_versions(known, ["userId", "year"]), department_codes, location_codes, keep=["year", "startDate"])
    return rows.where(is_active_status(F.col("employment_status"))).select(
        "employee_id", "year", "department_name", "job_level", "base_salary", F.date_diff(_year_end(F.col("year")), "startDate").alias("days_since_change"))


def _reviews(review_feed: DataFrame) -> DataFrame:
    rated = conform_reviews(review_feed, keep=["lastModifiedDateTime"]).withColumn("year", _known_from(utc_date("lastModifiedDateTime")))
    return rated.groupBy("employee_id", "year").agg(
        F.max(F.struct(*(o.alias(f"o{i}") for i, o in enumerate(review_order())), F.col("overall_rating").alias("rating"))).alias("review"))


def _learning(learning_feed: DataFrame) -> DataFrame:
    done = completion_status(F.col("completionStatusId"), F.col("completionStatus")) == "Completed"
    hours = F.coalesce(whole_number("totalHours"), F.lit(0)).cast("bigint")
    return learning_feed.dropDuplicates().where(done) \
        .groupBy(F.col("userId").alias("employee_id"), _known_from(utc_date("lastModifiedDateTime")).alias("year")) \
        .agg(F.count(F.lit(1)).alias("courses"), F.sum(hours).alias("hours"))


def _pay(pay_history: DataFrame) -> DataFrame:
    changes = Window.partitionBy("employee_id").orderBy("effective_date", "comp_id")
    grown = pay_history.where(F.col("effective_date").isNotNull()).select(
        "employee_id", _known_from(F.col("effective_date")).alias("year"),
        F.struct(F.row_number().over(changes).alias("number"),
                 salary_growth(F.col("base_salary"), F.lag("base_salary").over(changes)).alias("growth")).alias("pay"))
    return grown.groupBy("employee_id", "year").agg(F.max("pay").alias("pay"))


def _a_year_later(history: DataFrame) -> DataFrame:
    """Status and level a year after each snapshot but the last one, by the history as it is known today."""
    first = F.greatest(F.lit(FIRST_YEAR), F.year("valid_from") - 1)
    last = F.least(F.lit(LAST_YEAR - 1), F.year("valid_to") - 2)
    return history.where(first <= last).select(
        "employee_id", F.explode(F.sequence(first, last)).alias("year"),
        F.struct(is_active_status(F.col("employment_status")).alias("active"), F.col("job_level").alias("level")).alias("later"))


def career_snapshots(workforce_feed: DataFrame, review_feed: DataFrame, learning_feed: DataFrame, pay_history: DataFrame,
                     department_codes: DataFrame, location_codes: DataFrame, history: DataFrame) -> DataFrame:
    """One row per year end and person active then: features from what was known, and whether they left or were promoted within a year.

    ``history`` is the employee history over all extracts; it feeds the two
    outcomes only, which are NULL for the last snapshot. Each feed is first
    reduced to a row per person and the year in which it became known; one
    pass over a person's years adds these up.
    """
    facts = _people(workforce_feed, department_codes, location_codes)
    for part in (_reviews(review_feed), _learning(learning_feed), _pay(pay_history), _a_year_later(history)):
        facts = facts.unionByName(part.where(F.col("employee_id").isNotNull() & (F.col("year") <= LAST_YEAR)), allowMissingColumns=True)
    years = Window.partitionBy("employee_id").orderBy("year")
    so_far, now = years.rangeBetween(Window.unboundedPreceding, Window.currentRow), years.rangeBetween(Window.currentRow, Window.currentRow)
    later = F.max("later").over(now)
    rows = facts.select(
        _year_end(F.col("year")).alias("snapshot"), "employee_id", "department_name", "job_level", "base_salary", "days_since_change",
        F.max("review").over(so_far)["rating"].alias("latest_performance_rating"),
        F.coalesce(F.sum("courses").over(so_far), F.lit(0)).alias("courses_completed"),
        F.coalesce(F.sum("hours").over(so_far), F.lit(0)).alias("total_learning_hours"),
        F.coalesce(F.max("pay").over(so_far)["growth"], F.lit(0.0)).alias("salary_growth_rate"),
        (~later["active"]).alias("left_within_year"), (later["active"] & (later["level"] > F.col("job_level"))).alias("promoted_within_year"))
    return rows.where(F.col("job_level").isNotNull()).select(*SNAPSHOT_COLUMNS)
