"""Laws of the gap-filling, upsert and lookup jobs on the smallest data folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from talentscope.operators import complete
from talentscope.plans import load
from talentscope.plans.common import Workforce


def test_complete_reviews_laws(spark, small_dir):
    w = Workforce(spark, small_dir)
    done = complete.complete_reviews(w.reviews, w.employees)
    assert w.employees.join(done, "employee_id", "left_anti").count() == 0
    added = done.filter(F.col("review_id").startswith("GEN-")).collect()
    assert all(1.2 <= r.overall_rating <= 5.0 and 60 <= r.goals_achievement <= 115 for r in added)
    assert all(1.2 <= r.competency_rating <= 5.0 and r.review_period == r.review_date.year for r in added)
    again = complete.complete_reviews(done, w.employees)
    assert again.count() == done.count()
    assert done.select("review_id").distinct().count() == done.count()


def test_complete_learning_laws(spark, small_dir):
    w = Workforce(spark, small_dir)
    employees = w.employees.unionByName(w.employees.limit(1).withColumn("employee_id", F.lit("no-learning-yet")))
    done = complete.complete_learning(w.learning, employees)
    assert employees.join(done, "employee_id", "left_anti").count() == 0
    added = done.filter(F.col("employee_id") == "no-learning-yet").collect()
    assert len(added) == 1 and added[0].course_title == "Onboarding" and added[0].category == "Compliance"
    assert 2 <= added[0].hours_completed <= 8 and 70 <= added[0].score <= 90


def test_upsert_record_laws(spark, small_dir):
    before = load.load_employees(spark, small_dir, schema=None).count()
    once = load.upsert_record(spark, small_dir, schema=None)
    existed = load.load_employees(spark, small_dir, schema=None).filter(F.col("employee_id") == "900001").count()
    assert once.count() == before + (0 if existed else 1)
    assert once.groupBy("employee_id").count().filter(F.col("count") > 1).count() == 0
    row = once.filter(F.col("employee_id") == "900001").first()
    assert row.job_title == "Data Engineer" and row.base_salary == 84500


def test_entity_lookup_fallbacks(spark, small_dir):
    by_id = load.entity_lookup(spark, small_dir, employee_id="100001", person_id="none").collect()
    assert [r.match for r in by_id] == ["id"] and by_id[0].employee_id == "100001"
    person = load.load_employees(spark, small_dir, schema=None).filter(F.col("employee_id") == "100002").first()
    by_person = load.entity_lookup(spark, small_dir, employee_id="none", person_id=person.person_id).first()
    assert by_person.match == "person" and by_person.employee_id == "100002"
    anyone = load.entity_lookup(spark, small_dir, employee_id="none", person_id="none").first()
    first_id = load.load_employees(spark, small_dir, schema=None).agg(F.min("employee_id")).first()[0]
    assert anyone.match == "any" and anyone.employee_id == first_id
