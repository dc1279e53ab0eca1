"""Load stage: conform the five HR feeds, fill gaps, write tables, report.

Each public function takes ``(spark, data_dir)`` (plus optional parameters)
and returns a DataFrame; functions that write tables write them first and
return what was written.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.functions.parse import non_blank
from talentscope.operators import complete, conform, readable
from talentscope.operators.conform import AS_OF
from talentscope.plans.common import Workforce
from talentscope.sources import tables
from talentscope.sources.feeds import FEED_KEYS, Feeds

LOADED_TABLES = ["employees", "performance", "learning", "goals", "compensation"]


def newest_feed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each person in the workforce feed, raw columns."""
    return conform.newest_versions(Feeds(spark, data_dir).workforce_feed)


def department_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department name of every distinct department code text of the feed."""
    f = Feeds(spark, data_dir)
    counted = f.workforce_feed.groupBy("department").agg(F.count(F.lit(1)).alias("rows"))
    named = conform.with_department_name(counted, "department", f.department_codes)
    return named.select("department", F.col("_dept_code").alias("code"), "department_name", "rows")


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location name of every distinct location code text of the feed."""
    f = Feeds(spark, data_dir)
    counted = f.workforce_feed.groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    named = conform.with_location_name(counted, "location", f.location_codes)
    return named.select("location", F.col("_loc_code").alias("code"), "location_name", "rows")


def employment_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text label of every distinct employment type code of the feed."""
    counted = Feeds(spark, data_dir).workforce_feed.groupBy("employmentType") \
        .agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("employmentType",
                          conform.employment_type_label(F.col("employmentType")).alias("employment_type"),
                          "rows")


def active_employee_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active people among the newest feed versions, with their raw status."""
    newest = conform.newest_versions(Feeds(spark, data_dir).workforce_feed)
    return newest.filter(conform.is_active_status(F.col("employmentStatus"))).select(
        "userId", F.col("employmentStatus").alias("raw_status"), F.lit("Active").alias("employment_status"))


def title_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job level of every distinct job title of the feed."""
    counted = Feeds(spark, data_dir).workforce_feed.groupBy("jobTitle").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("jobTitle", conform.title_level(F.col("jobTitle")).alias("job_level"), "rows")


def course_titles_from_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title given by the course-code rules to every code that arrives without a name.

    One row per course code (as written in the feed) with rows lacking a
    usable name: the derived title and how many feed rows receive it.
    """
    feed = Feeds(spark, data_dir).learning_feed
    untitled = feed.filter(~non_blank(F.col("learningItemName")))
    counted = untitled.groupBy("componentID").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("componentID", conform.course_title_from_code(F.col("componentID")).alias("course_title"),
                          "rows")


def course_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning category of every distinct course title of the learning table."""
    titles = Workforce(spark, data_dir).learning.select("course_title").distinct()
    return titles.select("course_title", conform.course_category(F.col("course_title")).alias("category"))


def completion_status_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion status of every distinct (status id, status code) pair."""
    counted = Feeds(spark, data_dir).learning_feed.groupBy("completionStatusId", "completionStatus") \
        .agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "completionStatusId", "completionStatus",
        conform.completion_status(F.col("completionStatusId"), F.col("completionStatus")).alias("completion_status"),
        "rows")


def salary_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base salary of each person and where it came from (annual, range, default)."""
    newest = conform.newest_versions(Feeds(spark, data_dir).workforce_feed)
    source, salary = conform.resolved_salary(F.col("userId"), F.col("annualSalary"),
                                             F.col("minimumPay"), F.col("maximumPay"))
    return newest.select("userId", source.alias("source"), salary.alias("base_salary"))


def load_employees(spark: SparkSession, data_dir: str, schema: str | None = tables.DEFAULT_SCHEMA,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Conformed employees table, written to ``schema.employees`` (pass schema=None to skip the write)."""
    employees = Workforce(spark, data_dir, as_of).employees
    if schema:
        return tables.write_table(employees, "employees", schema)
    return employees


def load_reviews(spark: SparkSession, data_dir: str, schema: str | None = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Conformed performance table of rated reviews."""
    reviews = Workforce(spark, data_dir).reviews
    if schema:
        return tables.write_table(reviews, "performance", schema)
    return reviews


def load_learning(spark: SparkSession, data_dir: str, schema: str | None = tables.DEFAULT_SCHEMA,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Conformed learning table."""
    learning = Workforce(spark, data_dir, as_of).learning
    if schema:
        return tables.write_table(learning, "learning", schema)
    return learning


def load_goals(spark: SparkSession, data_dir: str, schema: str | None = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Conformed goals table (explicit schema, also when empty)."""
    goals = Workforce(spark, data_dir).goals
    if schema:
        return tables.write_table(goals, "goals", schema)
    return goals


def load_compensation(spark: SparkSession, data_dir: str, schema: str | None = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Conformed compensation table (explicit schema, also when empty)."""
    pay = Workforce(spark, data_dir).compensation
    if schema:
        return tables.write_table(pay, "compensation", schema)
    return pay


def complete_reviews(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Reviews plus one stand-in review per employee without any."""
    w = Workforce(spark, data_dir, as_of)
    return complete.complete_reviews(w.reviews, w.employees, as_of)


def complete_learning(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Learning rows plus one onboarding record per employee without any."""
    w = Workforce(spark, data_dir, as_of)
    return complete.complete_learning(w.learning, w.employees, as_of)


def missing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees lacking a review or a learning record."""
    w = Workforce(spark, data_dir)
    return complete.missing_records(w.employees, w.reviews, w.learning)


def load_all_feeds(spark: SparkSession, data_dir: str, schema: str = tables.DEFAULT_SCHEMA,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Conform all feeds, fill review and learning gaps, write five tables, report counts."""
    w = Workforce(spark, data_dir, as_of)
    tables.ensure_schema(spark, schema)
    employees = tables.write_table(w.employees, "employees", schema)
    # The other four tables depend only on the stored employees; their writes
    # are independent Spark jobs and run side by side.
    writes = [(complete.complete_reviews(w.reviews, employees, as_of), "performance"),
              (complete.complete_learning(w.learning, employees, as_of), "learning"),
              (w.goals, "goals"), (w.compensation, "compensation")]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(tables.write_table, df, name, schema) for df, name in writes]:
            f.result()
    return tables.table_counts(spark, LOADED_TABLES, schema)


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct first-column values of every input, in one job."""
    f = Feeds(spark, data_dir)
    parts = []
    for name, key in FEED_KEYS.items():
        parts.append(getattr(f, name).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(F.col(key)).alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-count by department name and normalised employment status."""
    return Workforce(spark, data_dir).employees.groupBy("department_name", "employment_status") \
        .agg(F.count(F.lit(1)).alias("headcount"))


def pseudonymise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable invented first and last name for every person of the feed."""
    ids = Feeds(spark, data_dir).workforce_feed.select(F.col("userId").alias("employee_id")).distinct()
    eid = F.col("employee_id")
    return ids.select("employee_id", conform.first_name(eid).alias("first_name"),
                      conform.last_name(eid).alias("last_name"))


def assign_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manager-level colleague of the same department for each active contributor."""
    return complete.assign_managers(Workforce(spark, data_dir).active)


# An invented person, who is put into the employees table when the caller gives no record.
SAMPLE_EMPLOYEE = {
    "employee_id": "900001", "person_id": "SAMPLE-1", "age": 47, "gender": "M", "department": "1030",
    "job_title": "Data Engineer", "job_level": 2, "location": "41", "employment_type": "Part-time", "base_salary": 84500,
    "tenure_months": 63, "months_in_current_role": 29, "employment_status": "Active", "first_name": "Ilse", "last_name": "Birch",
}


def _record_frame(spark: SparkSession, data_dir: str, record: dict, as_of: dt.date) -> DataFrame:
    """One employees row from a record dict, names looked up like the feed's."""
    f = Feeds(spark, data_dir)
    cols = {k: v for k, v in record.items()}
    row = spark.createDataFrame([cols])
    row = row.select(
        F.col("employee_id").cast("string"), F.col("person_id").cast("string"), F.col("age").cast("int"),
        F.col("gender").cast("string"), F.col("department").cast("string"),
        F.col("job_title").cast("string"), F.col("job_level").cast("int"),
        F.col("location").cast("string"), F.col("employment_type").cast("string"),
        F.col("base_salary").cast("int"), F.col("tenure_months").cast("int"),
        F.col("months_in_current_role").cast("int"), F.col("employment_status").cast("string"),
        conform.months_before(as_of, F.col("tenure_months").cast("int")).alias("hire_date"),
        conform.months_before(as_of, F.col("months_in_current_role").cast("int")).alias("current_job_start_date"),
        F.col("first_name").cast("string"), F.col("last_name").cast("string"))
    row = conform.with_department_name(row, "department", f.department_codes)
    row = conform.with_location_name(row, "location", f.location_codes)
    return row.select(*conform.EMPLOYEE_COLUMNS)


def upsert_record(spark: SparkSession, data_dir: str, record: dict | None = None,
                  schema: str | None = tables.DEFAULT_SCHEMA, as_of: dt.date = AS_OF) -> DataFrame:
    """Employees with one given record guaranteed: replaced by key, else appended."""
    employees = Workforce(spark, data_dir, as_of).employees
    rec = _record_frame(spark, data_dir, record or SAMPLE_EMPLOYEE, as_of)
    merged = complete.upsert(employees, rec)
    if schema:
        merged = tables.write_table(merged, "employees", schema, key="employee_id")
    return merged.select("employee_id", "job_title", "department_name", "base_salary", "employment_status")


def patch_record(spark: SparkSession, data_dir: str, employee_id: str | None = None,
                 known: dict[str, object] | None = None, schema: str | None = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Employees with the missing values of one record filled in; known values and other rows stay.

    By default the first employee without a known department gets Engineering.
    """
    employees = Workforce(spark, data_dir).employees
    unknown = conform.DEFAULT_DEPARTMENT_NAME
    if employee_id is None:
        employee_id = employees.where(F.col("department_name") == unknown).agg(F.min("employee_id")).first()[0]
    patched = complete.fill_record(employees, "employee_id", employee_id, known or {"department_name": "Engineering"}, unknown)
    if schema:
        patched = tables.write_table(patched, "employees", schema)
    return patched.select("employee_id", "job_title", "department_name", "base_salary", "employment_status")


def quarantine_unreadable(spark: SparkSession, data_dir: str, schema: str = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Missing and unreadable values per checked feed column; the unreadable ones are written to ``schema.quarantine``."""
    feeds = Feeds(spark, data_dir)
    found = reduce(DataFrame.unionByName, [
        readable.checked_values(getattr(feeds, feed), feed, columns,
                                {"department": feeds.department_codes, "location": feeds.location_codes})
        for feed, columns in readable.CHECKED.items()])
    tables.write_table(found.where("unreadable").drop("missing", "unreadable"), "quarantine", schema)
    return readable.fault_counts(found, spark)


def entity_lookup(spark: SparkSession, data_dir: str, employee_id: str = "100007",
                  person_id: str = "PER150007") -> DataFrame:
    """One employee by id, else by person id, else the first employee, in one job."""
    employees = Workforce(spark, data_dir).employees
    priority = (F.when(F.col("employee_id") == F.lit(employee_id), F.lit(0))
                .when(F.col("person_id") == F.lit(person_id), F.lit(1))
                .otherwise(F.lit(2)))
    match = F.element_at(F.array(F.lit("id"), F.lit("person"), F.lit("any")), priority + 1)
    best = employees.select(F.struct(priority.alias("p"), F.col("employee_id").alias("k"),
                                     match.alias("match"), "employee_id", "person_id", "job_title",
                                     "department_name").alias("s")) \
        .agg(F.min("s").alias("s"))
    return best.filter(F.col("s").isNotNull()).select("s.match", "s.employee_id", "s.person_id",
                                                      "s.job_title", "s.department_name")

