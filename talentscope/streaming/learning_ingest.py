"""Continuous ingest of the learning feed into the conformed learning table.

Files of the feed are read as a stream with the declared schema. Each raw
row gets a key (SHA-256 of the row as JSON), which is stored with it. A batch
adds the rows whose key no earlier batch has stored, however late or repeated
they arrive, to a folder of its own. A stop at any point and a restart neither
lose nor repeat rows: a batch counts once it is complete, and one that is
repeated compares itself with the batches before it and replaces its folder.

What is known already is read from the table and joined, so no task keeps the
keys of all rows in memory; a batch reads the keys of all earlier ones.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators.conform import AS_OF, LEARNING_COLUMNS, conform_learning_rows
from talentscope.session import folder_entries, path_exists
from talentscope.sources.feeds import LEARNING_FEED


def raw_row_key(columns: list[str]) -> F.Column:
    """Identity of a raw feed row: SHA-256 of all its columns as JSON (NULLs included, timestamps to the microsecond)."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256))


def learning_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files under ``source`` (a folder or a glob) as a streaming DataFrame."""
    reader = spark.readStream.schema(LEARNING_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def conformed_learning_stream(raw: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows with a person, conformed like the batch load, each with the ``row_key`` that repeats share."""
    keyed = raw.filter(F.col("userId").isNotNull()).withColumn("row_key", raw_row_key(LEARNING_FEED.fieldNames()))
    return conform_learning_rows(keyed, as_of, ["row_key"])


def complete_batches(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Numbers of the batches stored whole under ``path``, in order; with ``before``, only of earlier ones."""
    found = sorted(int(b) for b in folder_entries(spark, path) if b.isdigit() and path_exists(spark, os.path.join(path, b, "_SUCCESS")))
    return [b for b in found if before is None or b < before]


def store_new_rows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store each row of a batch whose ``row_key`` is in no earlier one, once, and return these rows."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(["row_key"])
    if earlier := complete_batches(spark, path, batch_id):
        known = spark.read.schema("row_key binary").parquet(*(os.path.join(path, str(b)) for b in earlier))
        new = new.join(known, "row_key", "left_anti")
    own = os.path.join(path, str(batch_id))
    new.select(*batch.columns).write.mode("overwrite").parquet(own)
    return spark.read.schema(batch.schema).parquet(own)


def run_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
               as_of: dt.date = AS_OF, max_files_per_trigger: int | None = None) -> None:
    """Process everything available under ``source`` into the table, then stop.

    Uses the available-now trigger: all files present at start are processed
    in as many micro-batches as ``max_files_per_trigger`` dictates and the
    query stops; calling it again later picks up only new files.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(batch, batch_id, table_path)

    conformed_learning_stream(learning_stream(spark, source, max_files_per_trigger), as_of).writeStream.foreachBatch(store) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The learning table as of the last complete batch; empty before the first."""
    paths = [os.path.join(table_path, str(b)) for b in complete_batches(spark, table_path)]
    empty = conform_learning_rows(spark.createDataFrame([], LEARNING_FEED))
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty
