"""Monthly learning of each department, kept up to date from the learning feed read as a stream.

The stream counts each distinct feed row once (as the learning ingest does)
and adds the new rows of a batch to the totals before it, so a row that arrives
late still changes its own month. A batch writes the whole result, one row for
each department and month, to a folder named by the batch; readers take the
newest complete one. A batch that is repeated after a stop writes the same again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.streaming.learning_ingest import complete_batches, conformed_learning_stream, learning_stream, store_new_rows

TOTALS = "department_name string, month date, completions bigint, hours bigint"


def monthly_totals(learning: DataFrame, departments: DataFrame) -> DataFrame:
    """``completions`` and ``hours`` of completed courses by department and month; people without a department count as Unknown."""
    month = F.trunc("completion_date", "month").alias("month")
    return learning.where("completion_status = 'Completed'").join(departments, "employee_id", "left") \
        .groupBy(F.coalesce("department_name", F.lit("Unknown")).alias("department_name"), month) \
        .agg(F.count(F.lit(1)).alias("completions"), F.sum("hours_completed").cast("bigint").alias("hours"))


def run_department_learning(spark: SparkSession, source: str, departments: DataFrame, table_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Process everything new under ``source``, then stop; ``departments`` holds each person's department.

    The completed courses counted so far are kept under ``rows`` beside the totals.
    """
    completed = conformed_learning_stream(learning_stream(spark, source, max_files_per_trigger)).where("completion_status = 'Completed'") \
        .select("row_key", "employee_id", "completion_date", "hours_completed", "completion_status")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        new = monthly_totals(store_new_rows(batch, batch_id, os.path.join(table_path, "rows")), departments)
        totals = _totals(batch.sparkSession, table_path, batch_id).union(new).groupBy("department_name", "month") \
            .agg(F.sum("completions").alias("completions"), F.sum("hours").alias("hours"))
        totals.coalesce(1).write.mode("overwrite").parquet(os.path.join(table_path, str(batch_id)))

    completed.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _totals(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    done = complete_batches(spark, table_path, before)
    return spark.read.schema(TOTALS).parquet(os.path.join(table_path, str(done[-1]))) if done else spark.createDataFrame([], TOTALS)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The totals after the last complete batch; none before the first."""
    return _totals(spark, table_path)
