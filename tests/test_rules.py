"""Rule cascades and tolerant parsing on hand-made rows, including NULL, blank and malformed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from talentscope.functions.parse import decimal_number, iso_date, whole_number
from talentscope.functions.rules import pattern_cascade, round_half_up
from talentscope.operators import conform
from talentscope.operators.prep import clean_double


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_whole_number(spark):
    values = [" 85000 ", "85,000.00", "confidential", "<10", "", None, "007", "2.5", "-3", "99999999999"]
    assert one_column(spark, values, whole_number) == [85000, None, None, None, None, None, 7, None, -3, None]


def test_decimal_number(spark):
    values = [" 4", "4.5", "N/A", "0", "NR", None, "3.", ".5"]
    assert one_column(spark, values, decimal_number) == [4.0, 4.5, None, 0.0, None, None, 3.0, 0.5]


def test_iso_date(spark):
    import datetime as dt
    values = ["2024-02-29", "2024/02/29", "not a date", "", None, "2023-02-30"]
    assert one_column(spark, values, iso_date) == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_title_level(spark):
    values = ["Engineering Manager", "manager, field service", "Senior Vice President, Sales", None, "VP Sales",
              "Staff Engineer", "Chief of Staff", "Analyst"]
    assert one_column(spark, values, conform.title_level) == [3, 1, 2, 1, 3, 2, 3, 1]


def test_employment_type(spark):
    values = ["3631", " 3637 ", "3638", "n/a", None, "9999"]
    assert one_column(spark, values, conform.employment_type_label) == [
        "Full-time", "Part-time", "Contract", "Other", "Other", "Other"]


def test_active_status(spark):
    values = ["A", "ACTIVE", "Active", " act ", "T", "TERMINATED", "On Leave", "U", None]
    assert one_column(spark, values, conform.normalised_status) == [
        "Active", "Active", "Active", "Active", "T", "TERMINATED", "On Leave", "U", None]


def test_completion_status(spark):
    rows = [("1", "IN-PROGRESS"), ("9", "Completed"), (None, "course-compl "), (None, "Withdrawn"), (None, "  "),
            (None, None), ("2", None), ("3", "COURSE-COMPL")]
    df = spark.createDataFrame(rows, "i string, s string")
    out = [r[0] for r in df.select(conform.completion_status(F.col("i"), F.col("s"))).collect()]
    assert out == ["Completed", "COMPLETED", "COURSE-COMPL", "Withdrawn", "Not Started", "Not Started",
                   "In Progress", "Not Started"]


def test_course_category_first_match(spark):
    values = ["Project Management Basics", "Data Analytics", "Führung im Wandel", "Product Strategy", None,
              "Agile Coaching", "Professional Development Logbook", "Selling Skills"]
    assert one_column(spark, values, conform.course_category) == [
        "Leadership", "Data Analysis", "Technical Skills", "Product Management", "Technical Skills",
        "Project Management", "Project Management", "Sales Training"]


def test_course_title_from_code(spark):
    values = ["HR-601", "xyz", "sales_7", "pm-102", "conduct-annual-01", "technology-1", "42", "", None]
    assert one_column(spark, values, conform.course_title_from_code) == [
        "Human Resources (HR-601)", "Course (xyz)", "Sales (sales_7)", "Project Delivery (pm-102)", "Code of Conduct (conduct-annual-01)",
        "Course (technology-1)", "Course (42)", "Course ()", None]


def test_versions_that_differ_in_their_start_date_alone(spark):
    """A missing start date counts as 1900-01-01 and decides only when all else is equal."""
    first = dt.date(1900, 1, 1)
    rows = [("a", "p", None, 1, "40"), ("a", "p", first, 1, "30"), ("b", "p", None, 1, "30"), ("b", "p", first, 1, "30")]
    feed = spark.createDataFrame(rows, "userId string, personId string, startDate date, seqNumber int, age string") \
        .withColumn("lastModifiedDateTime", F.lit(None).cast("timestamp"))
    assert sorted((r.userId, r.startDate, r.age) for r in conform.newest_versions(feed).collect()) == [("a", None, "40"), ("b", first, "30")]


def test_salary_resolution(spark):
    rows = [("u1", "85000", None, None), ("u2", "confidential", "1", "2"), ("u3", None, "100", "200"),
            ("u4", None, "300", "200"), ("u5", None, None, "200"), ("u6", " 70000 ", None, None)]
    df = spark.createDataFrame(rows, "k string, a string, lo string, hi string")
    source, salary = conform.resolved_salary(F.col("k"), F.col("a"), F.col("lo"), F.col("hi"))
    out = df.select(source.alias("s"), salary.alias("v")).collect()
    assert [r.s for r in out] == ["annual", "annual", "range", "range", "default", "annual"]
    assert out[0].v == 85000 and out[1].v == 0 and 100 <= out[2].v <= 200 and out[3].v == 300
    assert out[4].v == 0 and out[5].v == 70000


@pytest.mark.parametrize("value,expected", [(63.85, 63.9), (2.675, 2.7), (0.05, 0.1), (-1.25, -1.3), (70.0, 70.0)])
def test_round_half_up(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(round_half_up(F.col("v"), 1)).first()[0] == expected


def test_pseudonyms_are_stable(spark):
    df = spark.createDataFrame([("100001",), ("100001",), ("x9",)], "k string")
    out = df.select(conform.first_name(F.col("k")).alias("f"), conform.last_name(F.col("k")).alias("l")).collect()
    assert out[0] == out[1]
    assert all(r.f in conform.FIRST_NAMES and r.l in conform.LAST_NAMES for r in out)


def test_feed_columns_under_other_spellings(spark, tmp_path):
    from talentscope.sources.feeds import read_feed

    # made-up learning rows whose columns use alternative spellings and lack some columns
    rows = [("C-1", "u1", "2024-01-01", "3", "COURSE-COMPL")]
    df = spark.createDataFrame(rows, "componentId string, userID string, completion_date string, "
                                     "hoursCompleted string, completion_status string")
    df.write.parquet(str(tmp_path / "learning_feed.parquet"))
    out = read_feed(spark, str(tmp_path), "learning_feed").first()
    assert (out.componentID, out.userId, out.completionDate, out.totalHours, out.completionStatus) == \
        ("C-1", "u1", "2024-01-01", "3", "COURSE-COMPL")
    assert out.learningItemName is None and out.lastModifiedDateTime is None


def test_patch_record(spark):
    from talentscope.operators.complete import patch_record

    df = spark.createDataFrame([("1", "Analyst", 3.0), ("2", "Engineer", 0.0)], "k string, title string, r double")
    out = {r.k: (r.title, r.r) for r in patch_record(df, "k", "2", {"r": 3.5}, F.col("r") <= 0).collect()}
    assert out == {"1": ("Analyst", 3.0), "2": ("Engineer", 3.5)}


def test_latest_usable_reply_explains(spark):
    from talentscope.operators.text import stored_explanations

    # Invented replies: a later failed or blank one never displaces a usable one.
    replies = spark.createDataFrame([
        (1, "a", 1, "ok", "first"), (2, "a", 2, "ok", " second "), (3, "a", 2, "ok", "third"), (3, "a", 2, "ok", "third"),
        (4, "a", 3, "failed", "no"), (5, "a", 4, "ok", " \t\n"), (6, "b", 1, "ok", None), (7, "x", 1, "ok", "left")],
        "reply_id long, employee_id string, replied_at int, status string, reply string")
    talent = spark.createDataFrame([("a", None), ("b", None), ("c", None)], "employee_id string, llm_response string")
    found = {r.employee_id: (r.reply_id, r.llm_response) for r in stored_explanations(talent, replies).collect()}
    assert found == {"a": (3, "third"), "b": (None, None), "c": (None, None)}


def test_lists_of_words_are_found_without_regular_expressions(spark):
    rules = [("data|fin ance", 1), ("^x.z$", 2), ("pm", 3)]
    found = pattern_cascade(F.col("t"), rules, 0)
    assert str(found).upper().count("RLIKE") == 1
    rows = spark.createDataFrame([("big data",), ("a fin ance b",), ("xyz",), ("3pm",), ("axyz",), ("",), (None,)], "t string").select("t", found.alias("r"))
    assert {r.t: r.r for r in rows.collect()} == {"big data": 1, "a fin ance b": 1, "xyz": 2, "3pm": 3, "axyz": 0, "": 0, None: 0}


def test_clean_numbers(spark):
    values = [1.5, -2.0, float("nan"), float("inf"), float("-inf"), None]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, x double").select("i", clean_double(F.col("x")).alias("x"))
    assert [r.x for r in sorted(rows.collect())] == [1.5, -2.0, 0.0, 0.0, 0.0, 0.0]
