"""Continuously maintained latest review per employee.

The review feed is read as a stream and conformed like the batch load. A
streaming aggregation keeps, per employee, the maximum of (date present,
review date, numeric review id, ratings) - the same order as the batch
``latest_review`` - so state is one row per employee and a late, older
review can never win. Each micro-batch's updated rows are written to a
change log partition named by the batch id (overwritten on a replay, so a
restart after a failure writes the same files again); the table is the
per-employee maximum over the change log, which gives the same answer
whatever the number of batches or restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators.conform import conform_reviews
from talentscope.operators.features import latest_review, review_order
from talentscope.sources.feeds import REVIEW_FEED

LATEST_COLUMNS = ["employee_id", "latest_review_id", "review_date", "latest_performance_rating",
                  "latest_goals_achievement", "latest_competency_rating"]
_PAYLOAD = ["review_id", "review_date", "overall_rating", "goals_achievement", "competency_rating"]


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVIEW_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def latest_struct(df: DataFrame) -> F.Column:
    order = review_order()
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in _PAYLOAD])


def latest_updates(reviews: DataFrame) -> DataFrame:
    """Per employee, the newest review seen so far (a streaming aggregate)."""
    keyed = reviews.filter(F.col("employee_id").isNotNull())
    return keyed.groupBy("employee_id").agg(F.max(latest_struct(keyed)).alias("latest"))


def run_latest_review(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process everything available under ``source`` and stop (available-now trigger)."""
    updates = latest_updates(conform_reviews(review_stream(spark, source, max_files_per_trigger)))
    changes = os.path.join(table_path, "changes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(os.path.join(changes, f"batch_id={batch_id}")))

    query = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest review per employee over all committed changes."""
    changes = spark.read.parquet(os.path.join(table_path, "changes"))
    best = changes.groupBy("employee_id").agg(F.max("latest").alias("latest"))
    return best.select(
        "employee_id", F.col("latest.review_id").alias("latest_review_id"), F.col("latest.review_date").alias("review_date"),
        F.col("latest.overall_rating").alias("latest_performance_rating"),
        F.col("latest.goals_achievement").alias("latest_goals_achievement"),
        F.col("latest.competency_rating").alias("latest_competency_rating"))


def batch_equivalent(review_feed: DataFrame) -> DataFrame:
    """The batch result the stream converges to (for comparison)."""
    return latest_review(conform_reviews(review_feed)).select(*LATEST_COLUMNS)
