"""Per-employee features: latest review, trend, pay, learning, goals,
department statistics, time and ratio features, and the master table.

Every aggregate is keyed on ``employee_id`` (or the department code), so the
joins of the master table all meet on the same key and Spark can reuse one
hash partitioning of the employees for the whole chain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.operators.conform import AS_OF, is_active_status
from talentscope.operators.latest import latest_per_key, latest_two_per_key

# Defaults for employees without learning or goal records.
DEFAULT_AVG_LEARNING_SCORE = 70.0
DEFAULT_AVG_GOAL_ACHIEVEMENT = 75.0
DEFAULT_TREND = "Stable"
# Rating assumed for employees without a review in the enriched view.
ENRICHED_DEFAULT_RATING = 3.5

NUMERIC_FEATURES = [
    "age", "job_level", "base_salary", "tenure_months", "months_in_current_role",
    "latest_performance_rating", "latest_goals_achievement", "latest_competency_rating",
    "courses_completed", "total_learning_hours", "avg_learning_score", "learning_categories_count",
    "total_goals", "avg_goal_achievement", "goals_exceeded", "goal_types_count",
    "current_bonus_target", "current_equity_value", "salary_growth_rate",
    "dept_avg_salary", "dept_avg_performance", "dept_avg_tenure", "dept_salary_std",
    "months_since_last_review", "salary_to_dept_avg", "tenure_to_dept_avg",
    "learning_hours_per_month", "salary_per_month_tenure", "performance_x_tenure",
    "performance_x_salary_growth",
]

CATEGORICAL_FEATURES = ["gender", "department", "department_name", "job_title", "location",
                        "location_name", "employment_type", "performance_trend"]

MASTER_COLUMNS = [
    "employee_id", "age", "gender", "department", "department_name", "job_title", "job_level",
    "location", "location_name", "employment_type", "base_salary", "tenure_months",
    "months_in_current_role", "latest_performance_rating", "latest_goals_achievement",
    "latest_competency_rating", "performance_trend", "courses_completed", "total_learning_hours",
    "avg_learning_score", "learning_categories_count", "total_goals", "avg_goal_achievement",
    "goals_exceeded", "goal_types_count", "current_bonus_target", "current_equity_value",
    "salary_growth_rate", "dept_avg_salary", "dept_avg_performance", "dept_avg_tenure",
    "dept_salary_std", "months_since_last_review", "salary_to_dept_avg", "tenure_to_dept_avg",
    "learning_hours_per_month", "salary_per_month_tenure", "performance_x_tenure",
    "performance_x_salary_growth",
]


def active_employees(employees: DataFrame) -> DataFrame:
    """Employees whose normalised status is active."""
    return employees.filter(is_active_status(F.col("employment_status")))


def review_order() -> list:
    """Greater is more recent: review date (NULL lowest), then numeric review id, then the id as text."""
    return [F.col("review_date").isNotNull(), F.col("review_date"), F.col("review_id").try_cast("bigint"),
            F.col("review_id").cast("string")]


def latest_review(reviews: DataFrame) -> DataFrame:
    """Each employee's most recent review and its ratings."""
    keyed = reviews.filter(F.col("employee_id").isNotNull())
    latest = latest_per_key(keyed, ["employee_id"], review_order(),
                            ["review_id", "review_date", "overall_rating", "goals_achievement",
                             "competency_rating"])
    return latest.select(
        "employee_id",
        F.col("review_id").alias("latest_review_id"),
        "review_date",
        F.col("overall_rating").alias("latest_performance_rating"),
        F.col("goals_achievement").alias("latest_goals_achievement"),
        F.col("competency_rating").alias("latest_competency_rating"),
    )


def _trend(n, r1, r2):
    return (F.when(n < 2, F.lit("Stable")).when(r1 > r2, F.lit("Improving"))
            .when(r1 < r2, F.lit("Declining")).otherwise(F.lit("Stable")))


def review_trend(reviews: DataFrame) -> DataFrame:
    """Improving / Declining / Stable from the last two overall ratings."""
    keyed = reviews.filter(F.col("employee_id").isNotNull())
    two = latest_two_per_key(keyed, ["employee_id"], review_order(), F.col("overall_rating"))
    return two.select("employee_id", _trend(F.col("n"), F.col("first"), F.col("second")).alias("performance_trend"))


def review_summary(reviews: DataFrame) -> DataFrame:
    """Latest review and trend per employee from one top-two pass over the reviews."""
    keyed = reviews.filter(F.col("employee_id").isNotNull())
    payload = F.struct(F.col("review_id").alias("latest_review_id"), "review_date",
                       F.col("overall_rating").alias("latest_performance_rating"),
                       F.col("goals_achievement").alias("latest_goals_achievement"),
                       F.col("competency_rating").alias("latest_competency_rating"))
    two = latest_two_per_key(keyed, ["employee_id"], review_order(), payload)
    return two.select(
        "employee_id", "first.*",
        _trend(F.col("n"), F.col("first.latest_performance_rating"),
               F.col("second.latest_performance_rating")).alias("performance_trend"))


def salary_growth(new: Column, old: Column) -> Column:
    """Growth from one salary to the next, 0 where either is missing or the old one is 0."""
    new, old = new.cast("double"), old.cast("double")
    return F.when(new.isNull() | old.isNull() | (old == 0), F.lit(0.0)).otherwise((new - old) / old)


def pay_features(compensation: DataFrame) -> DataFrame:
    """Current bonus target and equity, and growth between the two latest salaries."""
    from pyspark.sql.window import Window

    keyed = compensation.filter(F.col("employee_id").isNotNull())
    w = Window.partitionBy("employee_id").orderBy(F.col("effective_date").desc(), F.col("comp_id").desc())
    top = keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    agg = top.groupBy("employee_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.struct("bonus_target_pct", "equity_value"))).alias("_cur"),
        F.max(F.when(F.col("_rn") == 1, F.col("base_salary"))).alias("_new"),
        F.max(F.when(F.col("_rn") == 2, F.col("base_salary"))).alias("_old"),
    )
    return agg.select(
        "employee_id",
        F.col("_cur.bonus_target_pct").alias("current_bonus_target"),
        F.col("_cur.equity_value").alias("current_equity_value"),
        salary_growth(F.col("_new"), F.col("_old")).alias("salary_growth_rate"),
    )


def learning_features(learning: DataFrame) -> DataFrame:
    """Completed learning per employee: courses, hours, mean score, category breadth."""
    done = learning.filter(F.col("completion_status") == F.lit("Completed"))
    return done.groupBy("employee_id").agg(
        F.count("learning_id").alias("courses_completed"),
        F.sum(F.col("hours_completed").cast("bigint")).alias("total_learning_hours"),
        F.avg("score").alias("avg_learning_score"),
        F.countDistinct("category").alias("learning_categories_count"),
    )


def goal_features(goals: DataFrame) -> DataFrame:
    """Goals per employee: count, mean achievement, met in full, type breadth."""
    return goals.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("total_goals"),
        F.avg("achievement_percentage").alias("avg_goal_achievement"),
        F.count(F.when(F.col("achievement_percentage") >= 100, F.lit(1))).alias("goals_exceeded"),
        F.countDistinct("goal_type").alias("goal_types_count"),
    )


def department_stats(active: DataFrame, latest: DataFrame) -> DataFrame:
    """Department averages of salary, latest rating, tenure and salary spread."""
    joined = active.select("employee_id", "department", "base_salary", "tenure_months") \
        .join(latest.select("employee_id", "latest_performance_rating"), "employee_id", "left")
    return joined.groupBy("department").agg(
        F.coalesce(F.avg("base_salary"), F.lit(0.0)).alias("dept_avg_salary"),
        F.coalesce(F.avg("latest_performance_rating"), F.lit(0.0)).alias("dept_avg_performance"),
        F.coalesce(F.avg("tenure_months"), F.lit(0.0)).alias("dept_avg_tenure"),
        F.coalesce(F.stddev_samp("base_salary"), F.lit(0.0)).alias("dept_salary_std"),
    )


def months_since(as_of: dt.date, date_col) -> F.Column:
    """Fractional months from a date to as_of (month-end and same-day rules), 0 when NULL."""
    return F.coalesce(F.months_between(F.lit(as_of), date_col, True), F.lit(0.0))


def months_since_review(active: DataFrame, latest: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Fractional months from each active employee's latest review to as_of."""
    return active.select("employee_id").join(latest.select("employee_id", "review_date"),
                                             "employee_id", "left") \
        .select("employee_id", months_since(as_of, F.col("review_date")).alias("months_since_last_review"))


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_ratio_features(df: DataFrame) -> DataFrame:
    """Add the six ratio / interaction features to a row carrying their inputs.

    Expects base_salary, tenure_months, dept_avg_salary, dept_avg_tenure,
    total_learning_hours, salary_growth_rate and latest_performance_rating.
    """
    r = F.col("latest_performance_rating")
    return df.select(
        "*",
        F.coalesce(_ratio(F.col("base_salary"), F.col("dept_avg_salary")), F.lit(1.0)).alias("salary_to_dept_avg"),
        F.coalesce(_ratio(F.col("tenure_months"), F.col("dept_avg_tenure")), F.lit(1.0)).alias("tenure_to_dept_avg"),
        F.coalesce(_ratio(F.col("total_learning_hours"), F.col("tenure_months")), F.lit(0.0)).alias("learning_hours_per_month"),
        F.coalesce(_ratio(F.col("base_salary"), F.col("tenure_months")), F.lit(0.0)).alias("salary_per_month_tenure"),
        (r * F.col("tenure_months")).alias("performance_x_tenure"),
        (r * F.greatest(F.col("salary_growth_rate"), F.lit(0.0))).alias("performance_x_salary_growth"),
    )


MASTER_FILL = {
    "courses_completed": 0, "total_learning_hours": 0, "avg_learning_score": DEFAULT_AVG_LEARNING_SCORE,
    "learning_categories_count": 0, "total_goals": 0, "avg_goal_achievement": DEFAULT_AVG_GOAL_ACHIEVEMENT,
    "goals_exceeded": 0, "goal_types_count": 0, "current_bonus_target": 0, "current_equity_value": 0,
    "salary_growth_rate": 0.0, "performance_trend": DEFAULT_TREND, "dept_avg_salary": 0.0,
    "dept_avg_performance": 0.0, "dept_avg_tenure": 0.0, "dept_salary_std": 0.0,
    "months_since_last_review": 0.0,
}


def master_features(employees: DataFrame, reviews: DataFrame, learning: DataFrame,
                    goals: DataFrame, compensation: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The per-employee feature table of the active workforce.

    Seven of the eight joins are on employee_id; the department statistics
    (one row per department) are joined on the department code.
    """
    active = active_employees(employees).select(
        "employee_id", "age", "gender", "department",
        F.coalesce(F.col("department_name"), F.lit("Unknown")).alias("department_name"),
        "job_title", "job_level", "location",
        F.coalesce(F.col("location_name"), F.lit("Unknown")).alias("location_name"),
        "employment_type", "base_salary", "tenure_months", "months_in_current_role")
    summary = review_summary(reviews)
    latest = summary.select("employee_id", "review_date", "latest_performance_rating")
    joined = (
        active
        .join(summary.select("employee_id", "review_date", "latest_performance_rating", "latest_goals_achievement",
                             "latest_competency_rating", "performance_trend"), "employee_id", "left")
        .join(learning_features(learning), "employee_id", "left")
        .join(goal_features(goals), "employee_id", "left")
        .join(pay_features(compensation), "employee_id", "left")
        .join(department_stats(active, latest), "department", "left")
        .withColumn("months_since_last_review", months_since(as_of, F.col("review_date")))
    )
    filled = joined.select(*[
        F.coalesce(F.col(c), F.lit(MASTER_FILL[c])).cast(joined.schema[c].dataType).alias(c)
        if c in MASTER_FILL else F.col(c)
        for c in joined.columns
    ])
    return with_ratio_features(filled).select(*MASTER_COLUMNS)


ENRICHED_COLUMNS = ["employee_id", "department_name", "job_title", "performance_rating",
                    "competency_rating", "current_level", "months_in_role", "months_in_company",
                    "engagement_score", "potential_score", "leadership_readiness", "flight_risk",
                    "performance_trend"]


def rating_metrics(r) -> dict:
    """Engagement, potential, leadership, flight risk and trend from a rating, by name."""
    return {
        "engagement_score": F.lit(75.0) + F.lit(10.0) * (r - F.lit(3.0)),
        "potential_score": F.lit(70.0) + F.lit(10.0) * (r - F.lit(3.0)),
        "leadership_readiness": F.lit(60.0) + F.lit(10.0) * (r - F.lit(3.0)),
        "flight_risk": F.lit(30.0) - F.lit(10.0) * (r - F.lit(3.0)),
        "performance_trend": F.when(r >= 4, F.lit("Rising")).when(r <= 2.5, F.lit("Declining"))
        .otherwise(F.lit("Stable")),
    }


def enriched_employees(employees: DataFrame, reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """All employees with latest rating and rating-derived scoring metrics."""
    latest = latest_review(reviews).select("employee_id", "latest_performance_rating", "latest_competency_rating")
    joined = employees.join(latest, "employee_id", "left")
    r = F.coalesce(F.col("latest_performance_rating"), F.lit(ENRICHED_DEFAULT_RATING))
    return joined.select(
        "employee_id", "department_name", "job_title",
        r.alias("performance_rating"),
        F.coalesce(F.col("latest_competency_rating"), F.lit(ENRICHED_DEFAULT_RATING)).alias("competency_rating"),
        F.col("job_level").alias("current_level"),
        F.col("months_in_current_role").alias("months_in_role"),
        F.col("tenure_months").alias("months_in_company"),
        *[c.alias(name) for name, c in rating_metrics(r).items()],
        *[F.col(c) for c in (extra or [])],
    )
