"""Filling gaps so that downstream features are never missing, and other
keyed completions of the employees table.

Gaps are found with anti joins on employee_id (no key lists on the driver);
stand-in values are drawn from the hash of the employee id, so a rerun
produces exactly the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.functions.hashing import uniform, uniform_int, unit_hash
from talentscope.operators.conform import AS_OF, LEARNING_COLUMNS, REVIEW_COLUMNS

# Share of stand-in reviews drawn from the wide (outlier) ranges.
STAND_IN_OUTLIER_SHARE = 0.15


def missing_records(employees: DataFrame, reviews: DataFrame, learning: DataFrame) -> DataFrame:
    """Employees lacking a review row or a learning row, with flags for each."""
    has_review = reviews.select("employee_id").filter(F.col("employee_id").isNotNull()).distinct() \
        .withColumn("_has_review", F.lit(True))
    has_learning = learning.select("employee_id").filter(F.col("employee_id").isNotNull()).distinct() \
        .withColumn("_has_learning", F.lit(True))
    flagged = employees.select("employee_id").join(has_review, "employee_id", "left") \
        .join(has_learning, "employee_id", "left")
    return flagged.select(
        "employee_id",
        F.col("_has_review").isNull().alias("no_review"),
        F.col("_has_learning").isNull().alias("no_learning"),
    ).filter(F.col("no_review") | F.col("no_learning"))


def complete_reviews(reviews: DataFrame, employees: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """All reviews plus one stand-in review per employee without any."""
    gaps = employees.select("employee_id", "tenure_months").join(
        reviews.select("employee_id"), "employee_id", "left_anti")
    eid = F.col("employee_id")
    outlier = unit_hash(eid, ":review-outlier") < F.lit(int(STAND_IN_OUTLIER_SHARE * (1 << 28)))
    days_back = F.when(F.col("tenure_months") <= 0, F.lit(365)).otherwise(F.col("tenure_months") * 30)
    review_date = F.date_sub(F.lit(as_of), days_back.cast("int"))
    rating = F.when(outlier, uniform(eid, ":rating", 1.2, 5.0)).otherwise(uniform(eid, ":rating", 2.5, 4.8))
    achievement = F.when(outlier, uniform_int(eid, ":goals", 60, 115)).otherwise(uniform_int(eid, ":goals", 75, 110))
    added = gaps.select(
        F.concat(F.lit("GEN-"), eid).alias("review_id"),
        eid.alias("employee_id"),
        review_date.alias("review_date"),
        F.round(rating, 2).alias("overall_rating"),
        F.round(uniform(eid, ":competency", 1.2, 5.0), 2).alias("competency_rating"),
        achievement.alias("goals_achievement"),
        F.year(review_date).alias("review_period"),
        F.lit(None).cast("string").alias("reviewer_id"),
        F.lit("Completed").alias("status"),
    )
    return reviews.select(*REVIEW_COLUMNS).unionByName(added)


def complete_learning(learning: DataFrame, employees: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """All learning rows plus one onboarding record per employee without any."""
    gaps = employees.select("employee_id", "tenure_months").join(
        learning.select("employee_id"), "employee_id", "left_anti")
    eid = F.col("employee_id")
    days_back = F.least(F.greatest(F.col("tenure_months"), F.lit(0)) * 30, F.lit(180))
    added = gaps.select(
        eid.alias("employee_id"),
        F.concat(F.lit("ONB-"), eid).alias("learning_id"),
        F.lit("Onboarding").alias("course_title"),
        F.lit("Compliance").alias("category"),
        F.date_sub(F.lit(as_of), days_back.cast("int")).alias("completion_date"),
        uniform_int(eid, ":hours", 2, 8).alias("hours_completed"),
        F.lit("Completed").alias("completion_status"),
        uniform_int(eid, ":score", 70, 90).alias("score"),
    )
    return learning.select(*LEARNING_COLUMNS).unionByName(added)


def assign_managers(active: DataFrame) -> DataFrame:
    """One manager-level colleague of the same department per individual contributor.

    Managers of a department are numbered 1..n by the hash order of their id
    (``hash_rank``: counts per hash bucket and a rank inside each bucket, so a
    department holding a large share of the workforce is still numbered by
    many tasks). Each contributor picks number ``hash(id) mod n + 1`` and is
    matched by an equi-join on (department, number): no pairs are
    enumerated, and the choice spreads evenly over all eligible managers.
    """
    from talentscope.operators.ranking import hash_rank

    managers = active.filter(F.col("job_level") >= 2).select(
        "department_name", F.col("employee_id").alias("manager_id"))
    numbered = hash_rank(managers, "manager_id", ["department_name"], out="_slot")
    sizes = managers.groupBy("department_name").agg(F.count(F.lit(1)).alias("_n"))
    contributors = active.filter(F.col("job_level") <= 1).select("employee_id", "department_name")
    picked = contributors.join(sizes, "department_name", "left").withColumn(
        "_slot", (F.pmod(unit_hash(F.col("employee_id"), ":manager"), F.col("_n")) + 1).cast("long"))
    return picked.join(numbered, ["department_name", "_slot"], "left") \
        .select("employee_id", "department_name", "manager_id")


def patch_record(table: DataFrame, key: str, value: object, updates: dict[str, object],
                 condition=None) -> DataFrame:
    """Set columns of the row whose key equals ``value`` (optionally only where ``condition`` holds).

    Other rows pass unchanged; one projection, no join.
    """
    hit = F.col(key) == F.lit(value)
    if condition is not None:
        hit = hit & condition
    return table.select(*[
        F.when(hit, F.lit(updates[c]).cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in updates else F.col(c) for c in table.columns])


def fill_record(table: DataFrame, key: str, value: object, known: dict[str, object], blank: str) -> DataFrame:
    """Fill columns of the row whose key equals ``value`` where they are NULL or hold ``blank``; nothing else changes."""
    for column, new in known.items():
        table = patch_record(table, key, value, {column: new}, F.col(column).isNull() | (F.col(column).cast("string") == blank))
    return table


def upsert(table: DataFrame, record: DataFrame, key: str = "employee_id") -> DataFrame:
    """Replace the rows whose key is in ``record``, otherwise append the record."""
    return table.join(record.select(key), key, "left_anti").unionByName(record.select(*table.columns))
