"""Planning stage: who could take over which post, which courses to take next, and who is likely to leave."""

from __future__ import annotations

import os

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import evaluate, models, planning
from talentscope.plans.common import Workforce
from talentscope.plans.history import career_snapshots
from talentscope.plans.scoring import scored
from talentscope.plans.training import default_model_dir
from talentscope.sources import tables

LEAVER_MODEL = "leavers"
LEAVER_FEATURES = ["job_level", "base_salary", "days_since_change", "latest_performance_rating", "courses_completed", "total_learning_hours",
                   "salary_growth_rate"]


def succession_plan(spark: SparkSession, data_dir: str, schema: str = tables.DEFAULT_SCHEMA) -> DataFrame:
    """A successor for every manager as far as the department's candidates reach, written as ``schema.succession_plan``."""
    return tables.write_table(planning.succession_plan(scored(Workforce(spark, data_dir))), "succession_plan", schema, key="holder_id")


def recommend_courses(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Courses that more senior colleagues of the department have completed and the employee has not."""
    w = Workforce(spark, data_dir)
    return planning.recommend_courses(w.active, w.feeds.learning_feed, n)


def train_leaver_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn from past year ends who left within a year, and give everyone's chance for the last two year ends.

    The last year end has no outcome yet; the one before it tests the model,
    and the earlier ones train it. Classes keep their real shares, so that a
    score can be read as a probability. The model is saved with its features
    in order and its test metrics. Raises TrainingRefused when nobody, or
    everybody, left in the training years.
    """
    known = career_snapshots(spark, data_dir).withColumn("year", F.year("snapshot")).fillna(-1, LEAVER_FEATURES) \
        .withColumn("label", F.col("left_within_year").cast("double"))
    last = known.agg(F.max("year")).first()[0] or 0
    train = known.where(F.col("year") < last - 1)
    classes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(classes) < 2:
        raise models.TrainingRefused(f"{LEAVER_MODEL}: the training years have only class {sorted(classes)}")
    inputs = [StringIndexer(inputCol="department_name", outputCol="department_index", handleInvalid="keep", stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCol="department_index", outputCol="department_vector"),
              VectorAssembler(inputCols=[*LEAVER_FEATURES, "department_vector"], outputCol="raw_features")]
    model = models.vector_pipeline("rf", *inputs).fit(models.right_sized(train, sum(classes.values())))
    result = model.transform(known.where(F.col("year") >= last - 1)).select(
        "snapshot", "employee_id", F.col("left_within_year").alias("left"), models.positive_probability().alias("probability"))
    test = result.where(F.col("left").isNotNull()).withColumn("label", F.col("left").cast("int"))
    shares = test.agg(F.count("label"), F.avg("label"), F.avg("probability")).first()
    metrics = {"auc": evaluate.auc(test, "label", "probability").first()["auc"], "rows_train": sum(classes.values()), "rows_test": shares[0],
               "share_left": shares[1], "mean_probability": shares[2]}
    bundle = models.ModelBundle(model, [*LEAVER_FEATURES, "department_name"], [], "rf", metrics)
    models.save_bundle(spark, bundle, os.path.join(model_dir or default_model_dir(spark, data_dir), LEAVER_MODEL))
    return result
