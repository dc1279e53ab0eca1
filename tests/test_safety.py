"""Jobs that publish or rebuild tables keep what they had when their input is bad; expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from talentscope.operators.conform import AS_OF, months_before
from talentscope.operators.features import latest_review
from talentscope.operators.scoring import adjusted_scores
from talentscope.plans import load
from talentscope.sources.tables import KeyViolation, write_table
from talentscope.streaming.learning_ingest import raw_row_key


def test_failed_key_check_keeps_the_table(spark):
    write_table(spark.createDataFrame([(1,), (2,)], "id int"), "guarded", "safety", key="id")
    with pytest.raises(KeyViolation):
        write_table(spark.createDataFrame([(3,), (3,), (None,)], "id int"), "guarded", "safety", key="id")
    assert sorted(r.id for r in spark.table("safety.guarded").collect()) == [1, 2]


def test_a_table_changes_without_going_away(spark):
    def write(rows, schema, key=None):
        write_table(spark.createDataFrame(rows, schema), "replaced", "safety", key=key)
        properties = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES safety.replaced").collect()}
        assert properties.get("primary_key") == key and properties["row_count"] == str(len(rows))
        return sorted(tuple(r) for r in spark.table("safety.replaced").collect())

    assert write([(1,)], "id int", "id") == [(1,)]
    before = spark.table("safety.replaced")
    assert write([(2,), (2,)], "id int") == [(2,), (2,)]
    assert [r.id for r in before.collect()] == [1]
    assert write([(3, "x")], "id int, name string", "id") == [(3, "x")]


def test_missing_feed_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load.load_employees(spark, str(tmp_path / "mistyped"), schema=None).count()


def test_people_without_a_review_have_medium_potential(spark):
    row = spark.createDataFrame([(None, 60.0, 0.2, 3.0, 70.0, 30, 30, 0.0)],
                                "base_potential double, base_readiness double, base_risk double, performance_rating double, "
                                "engagement_score double, months_in_current_role int, tenure_months int, total_learning_hours double")
    result = adjusted_scores(row).first()
    assert result.potential_probability == 0.5
    assert result.readiness_adjusted == 63.0
    assert result.risk_adjusted == pytest.approx(0.275)


def test_rows_a_microsecond_apart_are_different(spark):
    times = [dt.datetime(2024, 1, 1, 0, 0, 0, n) for n in (1, 8)]
    keys = spark.createDataFrame([(t,) for t in times], "t timestamp").select(raw_row_key(["t"]).alias("k"))
    assert keys.distinct().count() == 2


def test_stand_in_reviews_have_an_order(spark):
    reviews = spark.createDataFrame([("GEN-1", "a", dt.date(2024, 1, 1), 3.0, 3.0, 3.0), ("7", "a", dt.date(2024, 1, 1), 4.0, 4.0, 4.0)],
                                    "review_id string, employee_id string, review_date date, overall_rating double, "
                                    "goals_achievement double, competency_rating double")
    assert latest_review(reviews).first().latest_review_id == "7"


def test_huge_tenure_has_no_start_date(spark):
    row = spark.createDataFrame([(99_999_999,), (2,)], "m int").select(months_before(AS_OF, F.col("m")).alias("d")).collect()
    assert [r.d for r in row] == [None, AS_OF - dt.timedelta(days=60)]


def test_rows_are_stored_once_per_version(spark):
    from talentscope.sources.tables import stored_once

    rows = spark.range(3).withColumn("n", F.col("id") + 1)
    first, again = stored_once(rows, "stored-once", "a"), stored_once(rows, "stored-once", "a")
    assert first.inputFiles() == again.inputFiles() and sorted(r.n for r in again.collect()) == [1, 2, 3]
    assert stored_once(rows, "stored-once", "b").inputFiles() != first.inputFiles()
    assert sorted(r.n for r in stored_once(rows.withColumn("n", F.col("n") + 1), "stored-once", "a").collect()) == [2, 3, 4]
