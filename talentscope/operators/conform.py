"""Conforming raw HR feeds to the fixed employees / performance / learning /
goals / compensation schemas.

All steps are column expressions over the declared feed schemas; code lists
are joined as small dimensions (Spark broadcasts them by their measured size,
they are fixed lists of a few hundred rows).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.functions.hashing import unit_hash
from talentscope.functions.parse import (code_bigint, decimal_number, digits_only,
                                         iso_date, non_blank, utc_date, whole_number)
from talentscope.functions.rules import contains_any, first_match, pattern_cascade
from talentscope.operators.latest import latest_per_key
from talentscope.sources.feeds import WORKFORCE_FEED

AS_OF = dt.date(2027, 1, 1)

# Title words that set the job level (literal, case-sensitive containment).
LEVEL_3_WORDS = ["Manager", "Director", "VP", "Chief"]
LEVEL_2_WORDS = ["Senior", "Lead", "Principal", "Staff"]

# Employment status spellings that mean "active" (after trim + upper).
ACTIVE_STATUS_CODES = ["A", "ACTIVE", "ACT"]

# Employment type codes and their labels.
EMPLOYMENT_TYPES = {3631: "Full-time", 3637: "Part-time", 3638: "Contract"}

# Completion status ids and the status codes kept (upper-cased) as they are.
COMPLETION_STATUS_BY_ID = {"1": "Completed", "2": "In Progress", "3": "Not Started"}
RECOGNISED_COMPLETION_CODES = [
    "COURSE-COMPL", "CERT-RECERT", "BRIEF-COMPL", "ONLINE-COMPL", "MOOC-CMPL", "COURSE-ATND",
    "DOC-READ", "TASK-C", "CERT-REINST", "CERT-COMPL", "COMPLETED", "IN PROGRESS", "NOT STARTED",
]

# What the letters at the start of a course code stand for; the rest of the code tells courses of a subject apart.
COURSE_SUBJECTS = {
    "cloud": "Cloud Platforms", "conduct": "Code of Conduct", "data": "Data Analysis", "fin": "Finance", "hr": "Human Resources",
    "hse": "Health and Safety", "lead": "Leadership", "mob": "Mobile Working", "onb": "Onboarding", "pm": "Project Delivery",
    "qa": "Quality Assurance", "sales": "Sales", "tech": "Technical Skills",
}
DEFAULT_COURSE_SUBJECT = "Course"

# Course title -> learning category, first regular expression found in the
# lower-cased title wins.
COURSE_CATEGORY_RULES = [
    ("technical|tech|programming|coding", "Technical Skills"),
    ("leadership|manage|lead", "Leadership"),
    ("communication|communicate|present", "Communication"),
    ("project|pm|agile", "Project Management"),
    ("data|analytics|analysis", "Data Analysis"),
    ("product|pm", "Product Management"),
    ("sales|sell", "Sales Training"),
    ("compliance|legal|policy", "Compliance"),
]
DEFAULT_COURSE_CATEGORY = "Technical Skills"

# Invented first and last names used as pseudonyms (39 and 46 entries).
FIRST_NAMES = [
    "Aldo", "Anouk", "Bram", "Celeste", "Corin", "Dario", "Edda", "Elio", "Fenna", "Gideon", "Hanne", "Idris",
    "Ilse", "Joost", "Juna", "Kaito", "Lieke", "Lorcan", "Maren", "Milo", "Nadia", "Nils", "Odile", "Orla",
    "Pavel", "Petra", "Quinn", "Rafi", "Rosalind", "Soren", "Stella", "Tamsin", "Theo", "Ulrike", "Viggo",
    "Wanda", "Xenia", "Yusuf", "Zora",
]
LAST_NAMES = [
    "Aaltonen", "Abara", "Beck", "Birch", "Castell", "Cordova", "Dahl", "Drummond", "Eklund", "Escher",
    "Farrow", "Fontaine", "Galanis", "Grieg", "Hadley", "Holm", "Ibarra", "Ito", "Jansen", "Joshi", "Kaplan",
    "Kowal", "Lindqvist", "Lund", "Marlowe", "Moreau", "Nakamura", "Novak", "Okafor", "Oster", "Pereira",
    "Pike", "Quist", "Rausch", "Rowe", "Sandoval", "Sato", "Thorne", "Tran", "Ueda", "Vance", "Vidal",
    "Westwood", "Winter", "Yilmaz", "Zeller",
]

# Defaults used while conforming.
DEFAULT_AGE = 30
DEFAULT_DEPARTMENT_NAME = "Unknown"
DEFAULT_LOCATION_NAME = "Australia"
DEFAULT_COMPETENCY_RATING = 3.0
DEFAULT_GOALS_ACHIEVEMENT = 60
DEFAULT_REVIEW_YEAR = 2024
NULL_START_DATE = dt.date(1900, 1, 1)


# ---------------------------------------------------------------- expressions

def employment_type_label(code_text: Column) -> Column:
    """3631 Full-time, 3637 Part-time, 3638 Contract, anything else Other."""
    code = whole_number(code_text)
    return first_match([(code == F.lit(k), v) for k, v in EMPLOYMENT_TYPES.items()], "Other")


def title_level(title: Column) -> Column:
    """Job level 3 / 2 / 1 from literal, case-sensitive title words."""
    return first_match([(contains_any(title, LEVEL_3_WORDS), 3),
                        (contains_any(title, LEVEL_2_WORDS), 2)], 1).cast("int")


def is_active_status(status: Column) -> Column:
    """True when the status, trimmed and upper-cased, is an active spelling."""
    return F.coalesce(F.upper(F.trim(status)).isin(ACTIVE_STATUS_CODES), F.lit(False))


def normalised_status(status: Column) -> Column:
    """'Active' for active spellings, otherwise the value as given."""
    return F.when(is_active_status(status), F.lit("Active")).otherwise(status)


def course_title_from_code(code: Column) -> Column:
    """The subject that the letters at the start of the code name, in any case, and the code itself: 'Finance (fin-106)'."""
    subjects = F.create_map(*(F.lit(x) for pair in COURSE_SUBJECTS.items() for x in pair))
    subject = F.try_element_at(subjects, F.regexp_extract(F.lower(code), "^[a-z]*", 0))
    return F.concat(F.coalesce(subject, F.lit(DEFAULT_COURSE_SUBJECT)), F.lit(" ("), code, F.lit(")"))


def course_category(title: Column) -> Column:
    """Learning category of a course title, first matching rule wins."""
    return pattern_cascade(F.lower(title), COURSE_CATEGORY_RULES, DEFAULT_COURSE_CATEGORY)


def completion_status(status_id: Column, status: Column) -> Column:
    """One completion status from the status id and the status code."""
    code = F.upper(F.trim(status))
    rules = [(status_id == F.lit(k), v) for k, v in COMPLETION_STATUS_BY_ID.items()]
    rules += [(code.isin(RECOGNISED_COMPLETION_CODES), code), (non_blank(status), status)]
    return first_match(rules, "Not Started")


def pseudonym(key: Column, names: list[str], salt: str) -> Column:
    """A name from a fixed list chosen by the hash of the key."""
    return F.element_at(F.array(*[F.lit(n) for n in names]),
                        (F.pmod(unit_hash(key, salt), F.lit(len(names))) + 1).cast("int"))


def first_name(key: Column) -> Column:
    return pseudonym(key, FIRST_NAMES, ":first")


def last_name(key: Column) -> Column:
    return pseudonym(key, LAST_NAMES, ":last")


def resolved_salary(key: Column, annual: Column, minimum: Column, maximum: Column) -> tuple[Column, Column]:
    """(source, base_salary): annual pay, else a key-fixed draw in [min, max], else 0."""
    annual_int, lo, hi = whole_number(annual), whole_number(minimum), whole_number(maximum)
    span = hi.cast("bigint") - lo.cast("bigint") + F.lit(1)
    drawn = F.when(hi < lo, lo).otherwise(
        (lo.cast("bigint") + F.pmod(unit_hash(key), F.greatest(span, F.lit(1)))).cast("int"))
    source = first_match([(annual.isNotNull(), "annual"),
                          (lo.isNotNull() & hi.isNotNull(), "range")], "default")
    salary = first_match([(annual.isNotNull(), F.coalesce(annual_int, F.lit(0))),
                          (lo.isNotNull() & hi.isNotNull(), drawn)], 0).cast("int")
    return source, salary


def months_before(as_of: dt.date, months: Column) -> Column:
    """as_of minus 30 days per month; NULL when that many days don't fit in a date."""
    days = months.cast("bigint") * F.lit(30)
    return F.when(days.between(-1_000_000, 700_000), F.date_sub(F.lit(as_of), days.try_cast("int")))


# ---------------------------------------------------------------- dimensions

def location_dimension(location_codes: DataFrame) -> DataFrame:
    """code -> location_name, the entry with the highest entry_no winning."""
    return location_codes.groupBy("code").agg(
        F.max_by("location_name", "entry_no").alias("location_name"))


def department_dimension(department_codes: DataFrame) -> DataFrame:
    """code -> department_name (codes are unique)."""
    return department_codes.select("code", "department_name")


def with_department_name(df: DataFrame, code_text: str, department_codes: DataFrame,
                         out: str = "department_name") -> DataFrame:
    """Attach the department name of a code text column, 'Unknown' when unlisted."""
    dim = department_dimension(department_codes).withColumnRenamed("code", "_dept_code") \
        .withColumnRenamed("department_name", "_dept_name")
    return (df.withColumn("_dept_code", code_bigint(F.col(code_text)))
            .join(dim, "_dept_code", "left")
            .withColumn(out, F.coalesce(F.col("_dept_name"), F.lit(DEFAULT_DEPARTMENT_NAME)))
            .drop("_dept_name"))


def with_location_name(df: DataFrame, code_text: str, location_codes: DataFrame,
                       out: str = "location_name") -> DataFrame:
    """Attach the location name of a code text column, 'Australia' when unlisted."""
    dim = location_dimension(location_codes).withColumnRenamed("code", "_loc_code") \
        .withColumnRenamed("location_name", "_loc_name")
    return (df.withColumn("_loc_code", code_bigint(F.col(code_text)))
            .join(dim, "_loc_code", "left")
            .withColumn(out, F.coalesce(F.col("_loc_name"), F.lit(DEFAULT_LOCATION_NAME)))
            .drop("_loc_name"))


# ---------------------------------------------------------------- feeds

def version_order() -> list[Column]:
    """Newest-version order of workforce records (greater is newer)."""
    return [F.coalesce(F.col("startDate"), F.lit(NULL_START_DATE)),
            F.col("seqNumber"), F.col("lastModifiedDateTime")]


def newest_versions(workforce_feed: DataFrame, keys: Sequence[str] = ("userId",)) -> DataFrame:
    """The newest version of each userId, raw columns unchanged.

    Versions equal in the order are told apart by the other columns in feed
    order, then by whether they have a start date, and last by columns that
    the feed itself does not have.
    """
    columns = sorted(workforce_feed.columns, key=lambda c: (c not in WORKFORCE_FEED.names, c == "startDate"))
    return latest_per_key(workforce_feed, keys, version_order(), columns).select(*workforce_feed.columns)


EMPLOYEE_COLUMNS = [
    "employee_id", "person_id", "age", "gender", "department", "department_name", "job_title",
    "job_level", "location", "location_name", "employment_type", "base_salary", "tenure_months",
    "months_in_current_role", "employment_status", "hire_date", "current_job_start_date",
    "first_name", "last_name",
]


def conform_employee_rows(versions: DataFrame, department_codes: DataFrame, location_codes: DataFrame,
                          as_of: dt.date = AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """Typed employee rows from workforce records (one per record given), with the columns in ``keep`` as they are."""
    uid = F.col("userId")
    digits = whole_number(digits_only(uid))
    person_fallback = F.when(digits.isNotNull(),
                             F.concat(F.lit("PER"), (digits.cast("bigint") + F.lit(50000)).cast("string"))) \
        .otherwise(F.concat(F.lit("PER"), unit_hash(uid).cast("string")))
    _, salary = resolved_salary(uid, F.col("annualSalary"), F.col("minimumPay"), F.col("maximumPay"))
    tenure = F.coalesce(whole_number(F.col("totalOrgTenureCalc")), F.lit(0))
    in_role = F.coalesce(whole_number(F.col("totalPositionTenureCalc")), F.lit(0))
    typed = versions.select(
        uid.alias("employee_id"),
        F.coalesce(F.col("personId"), person_fallback).alias("person_id"),
        F.coalesce(whole_number(F.col("age")), F.lit(DEFAULT_AGE)).alias("age"),
        F.col("gender"),
        F.col("department"),
        F.col("jobTitle").alias("job_title"),
        title_level(F.col("jobTitle")).alias("job_level"),
        F.col("location"),
        employment_type_label(F.col("employmentType")).alias("employment_type"),
        salary.alias("base_salary"),
        tenure.alias("tenure_months"),
        in_role.alias("months_in_current_role"),
        normalised_status(F.col("employmentStatus")).alias("employment_status"),
        months_before(as_of, tenure).alias("hire_date"),
        months_before(as_of, in_role).alias("current_job_start_date"),
        first_name(uid).alias("first_name"),
        last_name(uid).alias("last_name"),
        *keep,
    )
    typed = with_department_name(typed, "department", department_codes)
    typed = with_location_name(typed, "location", location_codes)
    return typed.select(*EMPLOYEE_COLUMNS, *keep)


def conform_employees(workforce_feed: DataFrame, department_codes: DataFrame,
                      location_codes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Employees table: newest version per person, typed, with looked-up names."""
    return conform_employee_rows(newest_versions(workforce_feed), department_codes,
                                 location_codes, as_of)


REVIEW_COLUMNS = ["review_id", "employee_id", "review_date", "overall_rating", "competency_rating",
                  "goals_achievement", "review_period", "reviewer_id", "status"]


def conform_reviews(review_feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Performance table: rated reviews, one row per feedbackId, with the columns in ``keep`` as they are.

    Rows sharing a feedbackId are copies of one review, so any one of them is
    kept. ``dropDuplicates`` on the id combines copies map-side before the
    shuffle, so even a review repeated very many times moves once per task;
    the shuffle is keyed by review id, not by person, so one person with a
    very large history does not land in a single task here.
    """
    rating = decimal_number(F.col("currentPerformanceRating"))
    normalised = decimal_number(F.col("normalizedCurrentPerformanceRating"))
    rated = review_feed.filter(rating > 0).dropDuplicates(["feedbackId"])
    return rated.select(
        F.col("feedbackId").cast("string").alias("review_id"),
        F.col("userId").alias("employee_id"),
        F.col("reviewPeriodEndDt").alias("review_date"),
        rating.alias("overall_rating"),
        F.coalesce(normalised, F.lit(DEFAULT_COMPETENCY_RATING)).alias("competency_rating"),
        F.coalesce((normalised * 20).cast("int"), F.lit(DEFAULT_GOALS_ACHIEVEMENT)).alias("goals_achievement"),
        F.coalesce(F.year(utc_date(F.col("reviewPeriodStartDt"))), F.lit(DEFAULT_REVIEW_YEAR)).alias("review_period"),
        F.lit(None).cast("string").alias("reviewer_id"),
        F.lit("Completed").alias("status"),
        *keep,
    )


LEARNING_COLUMNS = ["employee_id", "learning_id", "course_title", "category", "completion_date",
                    "hours_completed", "completion_status", "score"]


def conform_learning_rows(rows: DataFrame, as_of: dt.date = AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """Conformed learning rows, one per given feed row (no de-duplication), with the columns in ``keep`` as they are.

    The course title is computed in its own projection and the category is
    derived from it in the next one, so the title rules run once per row
    instead of once per category rule.
    """
    title = F.when(non_blank(F.col("learningItemName")), F.col("learningItemName")) \
        .otherwise(course_title_from_code(F.col("componentID")))
    learning_id = F.coalesce(
        F.col("learningItemId"),
        F.concat(F.lit("LRN"), unit_hash(F.concat_ws("|", F.col("userId"), F.col("componentID"))).cast("string")))
    titled = rows.select(
        F.col("userId").alias("employee_id"),
        learning_id.alias("learning_id"),
        title.alias("course_title"),
        F.coalesce(iso_date(F.col("completionDate")), F.lit(as_of)).alias("completion_date"),
        F.coalesce(whole_number(F.col("totalHours")), F.lit(0)).alias("hours_completed"),
        completion_status(F.col("completionStatusId"), F.col("completionStatus")).alias("completion_status"),
        whole_number(F.col("finalScore")).alias("score"),
        *keep,
    )
    return titled.withColumn("category", course_category(F.col("course_title"))).select(*LEARNING_COLUMNS, *keep)


def conform_learning(learning_feed: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Learning table: rows with a person, exact repeats once, conformed.

    Exact repeats are removed by grouping on the whole row: copies combine
    map-side and the shuffle is spread by the hash of all columns, so neither
    the hot course code nor a very active person concentrates in one task.
    """
    return conform_learning_rows(learning_feed.filter(F.col("userId").isNotNull()).dropDuplicates(), as_of)


GOAL_COLUMNS = ["goal_id", "employee_id", "goal_title", "goal_type", "start_date", "target_date",
                "achievement_percentage", "weight", "status"]


def conform_goals(goal_plan: DataFrame) -> DataFrame:
    """Goals table: one row per goal_id (rows sharing an id are copies, combined map-side)."""
    return goal_plan.select(*GOAL_COLUMNS).dropDuplicates(["goal_id"])


COMPENSATION_COLUMNS = ["comp_id", "employee_id", "effective_date", "base_salary",
                        "bonus_target_pct", "equity_value", "adjustment_reason"]


def conform_compensation(pay_history: DataFrame) -> DataFrame:
    """Compensation table: pay history copied with the fixed schema."""
    return pay_history.select(*COMPENSATION_COLUMNS)
