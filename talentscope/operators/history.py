"""Job histories: every version of a person with its validity period, and what follows from it.

A history has one row per person and start date, so a window per person holds
at most one row per day, however often the feed repeats a version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.operators.conform import (DEFAULT_DEPARTMENT_NAME, NULL_START_DATE, conform_employee_rows, newest_versions, title_level)
from talentscope.session import checkpoint_root

HISTORY_COLUMNS = ["employee_id", "valid_from", "valid_to", "is_current", "department_name", "job_title", "job_level",
                   "location_name", "base_salary", "employment_status"]

# The months of the head-count report: the first one and their number.
FIRST_MONTH = dt.date(2015, 1, 1)
MONTHS = 144


def _career() -> Window:
    return Window.partitionBy("employee_id").orderBy("valid_from")


def employee_history(workforce_feed: DataFrame, department_codes: DataFrame, location_codes: DataFrame) -> DataFrame:
    """One conformed row per person and start date, valid until the person's next start date.

    Rows that share both count once, as the one that would be the newest version.
    A missing start date counts as 1900-01-01.
    """
    dated = workforce_feed.withColumn("valid_from", F.coalesce("startDate", F.lit(NULL_START_DATE)))
    versions = newest_versions(dated, ["userId", "valid_from"])
    rows = conform_employee_rows(versions, department_codes, location_codes, keep=["valid_from"])
    return rows.withColumn("valid_to", F.lead("valid_from").over(_career())) \
        .withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def career_record(history: DataFrame) -> DataFrame:
    """Departments, moves between them and promotions per person; unknown departments are passed over."""
    known = F.when(F.col("department_name") != DEFAULT_DEPARTMENT_NAME, F.col("department_name"))
    before = F.last(known, ignorenulls=True).over(_career().rowsBetween(Window.unboundedPreceding, -1))
    steps = history.select("employee_id", "valid_from", known.alias("department"), (known != before).alias("moved"),
                           (F.col("job_level") > F.lag("job_level").over(_career())).alias("promoted"))
    return steps.groupBy("employee_id").agg(
        F.countDistinct("department").alias("departments_worked"),
        F.count_if("moved").alias("department_moves"),
        F.count_if("promoted").alias("promotions"),
        F.max(F.when(F.col("promoted"), F.col("valid_from"))).alias("last_promotion"),
    ).withColumn("cross_functional", F.col("departments_worked") >= 2)


def title_transitions(history: DataFrame) -> DataFrame:
    """How often and after how many days people moved from one job title to another.

    Rows in a row with one title are one stay. Stays of unknown start have no
    length and don't enter the median.
    """
    titled = history.where(F.col("job_title").isNotNull()).select("employee_id", "valid_from", "job_title")
    stays = titled.withColumn("_before", F.lag("job_title").over(_career())) \
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("job_title")))
    days = F.when(F.col("valid_from") != F.lit(NULL_START_DATE), F.date_diff("_next_from", "valid_from"))
    moves = stays.select(F.col("job_title").alias("from_title"), F.lead("job_title").over(_career()).alias("to_title"),
                         "valid_from", F.lead("valid_from").over(_career()).alias("_next_from")) \
        .where(F.col("to_title").isNotNull())
    pairs = moves.groupBy("from_title", "to_title").agg(F.count(F.lit(1)).alias("moves"),
                                                        F.percentile(days, F.lit(0.5)).alias("median_days"))
    return pairs.select("from_title", "to_title", "moves",
                        (F.col("moves") / F.sum("moves").over(Window.partitionBy("from_title"))).alias("share"),
                        (title_level(F.col("to_title")) - title_level(F.col("from_title"))).alias("level_change"),
                        "median_days")


def _best_routes(routes: DataFrame) -> DataFrame:
    """Of the routes between two titles the most probable one; among equals the shortest, then the first by its titles."""
    most = F.max("probability").over(Window.partitionBy("from_title", "to_title"))
    equal = routes.withColumn("_most", most).where(F.col("probability") >= F.col("_most") * (1 - 1e-9))
    return equal.groupBy("from_title", "to_title").agg(F.min(F.struct("moves", "route", "probability", "days")).alias("_best")) \
        .select("from_title", "to_title", "_best.*")


def career_routes(transitions: DataFrame) -> DataFrame:
    """The most probable chain of moves from each job title to every other one that can be reached.

    Each round lengthens the routes that the round before has improved by one
    move, and ends when none gets better. Rounds are checkpointed, so the
    plan stays short however long routes are.
    """
    checkpoint_root(transitions.sparkSession)
    steps = transitions.select(F.col("from_title").alias("via"), F.col("to_title").alias("next"), "share", "median_days").checkpoint()
    best = newest = steps.select(F.col("via").alias("from_title"), F.col("next").alias("to_title"), F.lit(1).alias("moves"),
                                 F.array("via", "next").alias("route"), F.col("share").alias("probability"), F.col("median_days").alias("days"))
    while not newest.isEmpty():
        longer = newest.join(steps, F.col("to_title") == F.col("via")).where(~F.array_contains("route", F.col("next"))).select(
            "from_title", F.col("next").alias("to_title"), F.col("moves") + 1, F.array_append("route", F.col("next")),
            F.col("probability") * F.col("share"), F.col("days") + F.col("median_days"))
        improved = _best_routes(best.union(longer)).checkpoint()
        newest = improved.join(best, ["from_title", "to_title", "route"], "left_anti").select(*improved.columns)
        best = improved
    return best.select("from_title", "to_title", "probability", "moves", "route", "days")


def _month_number(day: Column) -> Column:
    """Number of the first month end on or after a day: 1 for the report's first month, 0 and MONTHS + 1 for all outside."""
    number = (F.year(day) - FIRST_MONTH.year) * 12 + F.month(day) - FIRST_MONTH.month + 1
    return F.greatest(F.lit(0), F.least(number, F.lit(MONTHS + 1)))


def monthly_headcount(history: DataFrame) -> DataFrame:
    """Head-count, joiners, leavers and transfers per department and month end.

    Each period counts only where it begins, as a change against the person's
    period at the month end before; running totals over the few departments
    and months give the head-counts, so no row is repeated for each month.
    """
    periods = history.select(
        "employee_id", "valid_from", _month_number(F.col("valid_from")).alias("month"),
        F.coalesce(_month_number(F.col("valid_to")), F.lit(MONTHS + 1)).alias("end"),
        F.when(F.col("employment_status") == "Active", F.col("department_name")).alias("now"))
    changes = periods.where(F.col("month") < F.col("end")).withColumn("before", F.lag("now").over(_career())) \
        .where(~F.col("now").eqNullSafe(F.col("before")))
    came, left = F.col("now").isNotNull(), F.col("before").isNotNull()
    one, none = F.lit(1), F.lit(0)

    def side(department: str, **figures: Column) -> Column:
        names = ["joined", "moved_in", "leavers", "moved_out"]
        return F.struct(F.col(department).alias("department_name"),
                        *[F.when(figures[n], one).otherwise(none).alias(n) if n in figures else none.alias(n) for n in names])

    events = changes.select("month", F.explode(F.array(
        side("now", joined=came & ~left, moved_in=came & left),
        side("before", leavers=left & ~came, moved_out=left & came))).alias("e")) \
        .select("month", "e.*").where(F.col("department_name").isNotNull())
    figures = ["joined", "moved_in", "leavers", "moved_out"]
    changed = events.groupBy("department_name", "month").agg(*[F.sum(c).alias(c) for c in figures])
    months = changed.select("department_name").distinct() \
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(MONTHS))))
    full = months.join(changed, ["department_name", "month"], "left").fillna(0, figures)
    total = F.sum(F.col("joined") + F.col("moved_in") - F.col("leavers") - F.col("moved_out")) \
        .over(Window.partitionBy("department_name").orderBy("month"))
    month_end = F.last_day(F.add_months(F.lit(FIRST_MONTH), F.col("month") - 1))
    return full.select("month", month_end.alias("month_end"), "department_name", total.alias("headcount"), *figures) \
        .where((F.col("month") > 0) & (F.greatest("headcount", *figures) > 0)) \
        .select("month_end", "department_name", "headcount", "joined", "moved_in", "leavers", "moved_out")
