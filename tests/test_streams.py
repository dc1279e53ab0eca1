"""Streaming ingest, streaming latest review and incremental merge: order, late rows, repeats, restarts.

The feed rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from talentscope.operators.conform import conform_learning, conform_reviews
from talentscope.operators.features import latest_review
from talentscope.sources.feeds import LEARNING_FEED, REVIEW_FEED, WORKFORCE_FEED
from talentscope.streaming import department_learning, employee_merge, latest_review as latest_stream, learning_ingest

TS = dt.datetime(2024, 1, 1, 12, 0)


def learning_row(user, code, date, minutes):
    return (code, user, None, None, date, "3", "80", "1", "COURSE-COMPL", TS + dt.timedelta(minutes=minutes))


def write_batch(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_learning_ingest_survives_restart_and_repeats(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    source, table, ckpt = (os.path.join(base, p) for p in ("source", "table", "ckpt"))
    first = [learning_row("u1", "C1", "2024-01-01", 1), learning_row("u2", "C2", "2023/05/01", 2),
             learning_row(None, "C3", "2024-01-01", 3)]
    repeated = [learning_row("u1", "C1", "2024-01-01", 1)]
    late = [learning_row("u3", "C9", "2019-01-01", 0), learning_row("u1", "C1", "2024-01-01", 1)]
    write_batch(spark, source, "b1", first, LEARNING_FEED)
    learning_ingest.run_ingest(spark, source + "/*", table, ckpt, max_files_per_trigger=1)
    write_batch(spark, source, "b2", repeated, LEARNING_FEED)
    write_batch(spark, source, "b3", late, LEARNING_FEED)
    learning_ingest.run_ingest(spark, source + "/*", table, ckpt, max_files_per_trigger=1)
    learning_ingest.run_ingest(spark, source + "/*", table, ckpt, max_files_per_trigger=1)
    got = learning_ingest.read_table(spark, table)
    expected = conform_learning(spark.createDataFrame(first + repeated + late, LEARNING_FEED))
    assert got.count() == 3
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def review_row(fid, user, end, rating, minutes):
    start = dt.datetime(end.year - 1, 7, 1)
    return (fid, user, "Annual", start, end, rating, "4", "made-up text", TS + dt.timedelta(minutes=minutes))


def test_latest_review_ignores_late_older_reviews(spark):
    base = tempfile.mkdtemp(prefix="latest-")
    source, table, ckpt = (os.path.join(base, p) for p in ("source", "table", "ckpt"))
    newer = [review_row(2, "u1", dt.date(2024, 6, 30), "4", 1), review_row(3, "u2", dt.date(2023, 6, 30), "3", 2)]
    late_old = [review_row(1, "u1", dt.date(2020, 6, 30), "2", 3), review_row(4, "u2", dt.date(2023, 6, 30), "5", 4),
                review_row(2, "u1", dt.date(2024, 6, 30), "4", 1)]
    write_batch(spark, source, "b1", newer, REVIEW_FEED)
    latest_stream.run_latest_review(spark, source + "/*", table, ckpt)
    write_batch(spark, source, "b2", late_old, REVIEW_FEED)
    latest_stream.run_latest_review(spark, source + "/*", table, ckpt)
    latest_stream.run_latest_review(spark, source + "/*", table, ckpt)
    got = {r.employee_id: r.latest_review_id for r in latest_stream.read_table(spark, table).collect()}
    assert got == {"u1": "2", "u2": "4"}
    expected = latest_review(conform_reviews(spark.createDataFrame(newer + late_old, REVIEW_FEED)))
    assert latest_stream.read_table(spark, table).exceptAll(expected).count() == 0


def workforce_row(user, start, seq, title, minutes):
    return (user, "P" + user, start, seq, "40", "F", "1034", title, "43", "3631", "90000", None, None, "24", "12",
            "A", TS + dt.timedelta(minutes=minutes))


def code_lists(spark):
    return (spark.createDataFrame([(1034, "Engineering")], "code long, department_name string"),
            spark.createDataFrame([(43, "United Kingdom", 1)], "code long, location_name string, entry_no int"))


def test_employee_merge_is_order_independent_and_idempotent(spark):
    batches = [[workforce_row("u1", dt.date(2020, 1, 1), 1, "Analyst", 1)],
               [workforce_row("u1", dt.date(2022, 1, 1), 1, "Senior Analyst", 2),
                workforce_row("u2", None, 1, "Engineer", 3)],
               [workforce_row("u1", dt.date(2022, 1, 1), 2, "Lead Analyst", 4),
                workforce_row("u2", dt.date(2019, 1, 1), 1, "Senior Engineer", 5)]]
    for order in ([0, 1, 2], [2, 0, 1, 1], [1, 2, 0, 2]):
        table = "file://" + os.path.join(tempfile.mkdtemp(prefix="merge-"), "employees")
        for i in order:
            employee_merge.merge_batch(spark, table, spark.createDataFrame(batches[i], WORKFORCE_FEED), 4)
        rows = employee_merge.read_employees(spark, table, *code_lists(spark)).collect()
        assert sorted((r.employee_id, r.job_title) for r in rows) == [("u1", "Lead Analyst"), ("u2", "Senior Engineer")]


def test_employee_merge_rewrites_only_what_changes(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "employees")

    def merge(rows):
        files = {os.path.join(d, f) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}
        changed = employee_merge.merge_batch(spark, table, spark.createDataFrame(rows, WORKFORCE_FEED), 4)
        left = {os.path.join(d, f) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}
        assert len(left - files) == changed
        return changed

    assert employee_merge.read_employees(spark, table, *code_lists(spark)).count() == 0 and merge([]) == 0
    people = [f"u{i}" for i in range(30)]
    first = [workforce_row(p, dt.date(2020, 1, 1), 1, "Analyst", i) for i, p in enumerate(people)]
    assert merge(first) == 4
    # The same person many times over in one batch; only the newest row counts.
    assert merge([workforce_row("u3", dt.date(2021, 1, 1), s, f"Lead {s}", s) for s in range(1, 30)]) == 1
    assert merge(first) == 0 and merge([]) == 0
    titles = {r.employee_id: r.job_title for r in employee_merge.read_employees(spark, table, *code_lists(spark)).collect()}
    assert titles == {p: "Lead 29" if p == "u3" else "Analyst" for p in people}


def test_employee_merge_of_versions_that_differ_in_their_start_date_alone(spark):
    """A missing start date counts as 1900-01-01 and loses against the date itself, whichever comes first."""
    rows = [workforce_row("u1", start, 1, "Analyst", 0) for start in (None, dt.date(1900, 1, 1))]
    for order in (rows, rows[::-1]):
        table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "employees")
        for row in order:
            employee_merge.merge_batch(spark, table, spark.createDataFrame([row], WORKFORCE_FEED), 1)
        assert [r.startDate for r in employee_merge.stored_versions(spark, table).collect()] == [dt.date(1900, 1, 1)]


def test_employee_merge_by_day(spark):
    """Rows without an extraction time are an extract of their own."""
    rows = [workforce_row("u1", dt.date(2020, 1, d), 1, f"Title {d}", -1440 * d) for d in range(1, 6)]
    rows.append((*workforce_row("u2", None, 1, "Engineer", 0)[:-1], None))
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "employees")
    feed = spark.createDataFrame(rows, WORKFORCE_FEED)
    assert employee_merge.merge_feed(spark, table, feed, 1, "day") == 2
    assert employee_merge.merge_feed(spark, table, feed, 1, "day") == 0
    found = employee_merge.read_employees(spark, table, *code_lists(spark)).collect()
    assert sorted((r.employee_id, r.job_title) for r in found) == [("u1", "Title 5"), ("u2", "Engineer")]


def test_department_learning_corrects_earlier_months(spark):
    base = tempfile.mkdtemp(prefix="department-")
    source, table, ckpt = (os.path.join(base, p) for p in ("source", "table", "ckpt"))
    people = spark.createDataFrame([("u1", "Sales"), ("u2", "Legal")], "employee_id string, department_name string")
    first = [learning_row("u1", "C1", "2024-01-05", 1), learning_row("u9", "C2", "2024-02-05", 2)]
    late = [learning_row("u1", "C1", "2024-01-05", 1), learning_row("u1", "C4", "2024-01-31", 3), learning_row("u2", "C1", "2023-12-31", 4)]
    for name, rows in (("b1", first), ("b2", late)):
        write_batch(spark, source, name, rows, LEARNING_FEED)
        for _ in range(2):  # the second run finds nothing new
            department_learning.run_department_learning(spark, source + "/*", people, table, ckpt, max_files_per_trigger=1)
    got = {(r.department_name, str(r.month), r.completions, r.hours) for r in department_learning.read_table(spark, table).collect()}
    assert got == {("Sales", "2024-01-01", 2, 6), ("Unknown", "2024-02-01", 1, 3), ("Legal", "2023-12-01", 1, 3)}


def test_learning_streams_keep_no_rows_in_memory(spark):
    """What is known of earlier batches lies in the table: the streams have no state, and a batch that is repeated after a stop changes nothing."""
    base = tempfile.mkdtemp(prefix="stateless-")
    source, table, ckpt, totals, totals_ckpt = (os.path.join(base, p) for p in ("source", "table", "ckpt", "totals", "totals-ckpt"))
    people = spark.createDataFrame([("u1", "Sales")], "employee_id string, department_name string")

    def run():
        learning_ingest.run_ingest(spark, source + "/*", table, ckpt)
        department_learning.run_department_learning(spark, source + "/*", people, totals, totals_ckpt)

    for i in range(2):
        write_batch(spark, source, f"b{i}", [learning_row("u1", f"C{c}", "2024-01-05", c) for c in range(i + 2)], LEARNING_FEED)
        run()
    for folder in (ckpt, totals_ckpt):
        assert not os.path.exists(os.path.join(folder, "state"))
        for name in ("1", ".1.crc"):  # as if stopped before the second batch was noted as done
            os.remove(os.path.join(folder, "commits", name))
    run()
    assert learning_ingest.read_table(spark, table).count() == 3
    assert [tuple(r)[2:] for r in department_learning.read_table(spark, totals).collect()] == [(3, 9)]
