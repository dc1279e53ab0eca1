"""Incremental merge of workforce feed extracts into the employees table.

The stored table keeps each person's newest version as the feed has it. A
merge puts an incoming version in its place only where that is newer, so
extracts may arrive in any order, and merging one again changes nothing. The
conformed employee columns are derived when the table is read.

The table is partitioned by a hash of the person id. A merge reads the
partitions that its extract touches and overwrites those that change, through
Spark's dynamic partition overwrite. A merge that was stopped while it replaced
partitions is mended by merging the extracts of those people again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from talentscope.operators.conform import AS_OF, conform_employee_rows, newest_versions
from talentscope.session import checkpoint_root, path_exists
from talentscope.sources.feeds import WORKFORCE_FEED

MERGE_COLUMNS = ["employee_id", "job_title", "department_name", "location_name", "base_salary",
                 "employment_status", "tenure_months"]
ROWS_PER_PARTITION = 1_000_000


def partitions_for(rows: int) -> int:
    """Partitions for a table that will hold about so many people: the next power of two, so that small growth keeps it."""
    return 1 << (rows // ROWS_PER_PARTITION).bit_length()


def partition_of(user: Column, partitions: int) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(partitions)).cast("int")


def stored_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's rows as the feed had them, and their ``part``; none for a new table."""
    schema = StructType([*WORKFORCE_FEED.fields, StructField("part", IntegerType())])
    return spark.read.schema(schema).parquet(table_path) if path_exists(spark, table_path) else spark.createDataFrame([], schema)


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, partitions: int) -> int:
    """Merge one extract into the table; returns how many partitions changed.

    ``partitions`` stays the same for the life of a table. The numbers of the
    touched partitions are all that reaches the driver.
    """
    checkpoint_root(spark)
    incoming = newest_versions(batch.select(*WORKFORCE_FEED.fieldNames())).withColumn("part", partition_of(F.col("userId"), partitions))
    touched = [r.part for r in incoming.select("part").distinct().collect()]
    stored = stored_versions(spark, table_path).where(F.col("part").isin(touched))
    both = stored.withColumn("is_stored", F.lit(True)).unionByName(incoming.withColumn("is_stored", F.lit(False)))
    merged = newest_versions(both, ["userId", "part"]).checkpoint()
    changed = [r.part for r in merged.where("not is_stored").select("part").distinct().collect()]
    if changed:
        merged.where(F.col("part").isin(changed)).drop("is_stored").repartition(len(changed), "part") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table_path)
    return len(changed)


def merge_feed(spark: SparkSession, table_path: str, feed: DataFrame, partitions: int, period: str = "year") -> int:
    """Merge a feed extract by extract, cut by when its rows were extracted; returns how many partitions were written.

    ``period`` is a unit of ``date_trunc``. Years suit a first load of a long
    history; with "day", each calendar day is an extract of its own.
    """
    cut = feed.withColumn("period", F.date_trunc(period, "lastModifiedDateTime"))
    periods = [r.period for r in cut.select("period").distinct().orderBy("period").collect()]
    return sum(merge_batch(spark, table_path, cut.where(F.col("period").eqNullSafe(F.lit(p))), partitions) for p in periods)


def read_employees(spark: SparkSession, table_path: str, department_codes: DataFrame,
                   location_codes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Conformed employee columns of the current table."""
    current = stored_versions(spark, table_path).drop("part")
    return conform_employee_rows(current, department_codes, location_codes, as_of).select(*MERGE_COLUMNS)
