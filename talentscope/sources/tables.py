"""Writing conformed tables and checking their keys.

Tables are written as Parquet under the session's warehouse folder and
registered in the session catalog, replacing contents and schema on every
run. Reading a written table back is also how the jobs cut long lineages:
later stages start from the stored files, not from the feeds.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.session import folder_entries, path_exists, warehouse_dir

DEFAULT_SCHEMA = "talent"

log = logging.getLogger("talentscope")


class KeyViolation(ValueError):
    """A table's declared key is NULL or repeated."""


def ensure_schema(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> None:
    """Create the target schema if it is missing."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")


def table_location(spark: SparkSession, schema: str, table: str) -> str:
    return os.path.join(warehouse_dir(spark), "talentscope", schema, table)


def key_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """rows, null keys and repeated keys of one table, as one row.

    Counts per key are combined map-side, so a repeated hot key costs one
    partial count per task, not a shuffle of all its rows.
    """
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), F.lit(1))).cast("bigint").alias("repeated_keys"),
    ).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
        "null_keys", "repeated_keys",
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("ok"),
    )


def check_key(df: DataFrame, table_name: str, key: str) -> None:
    """Raise KeyViolation when the key has NULLs or repeats."""
    row = key_report(df, table_name, key).first()
    if row is not None and not row["ok"]:
        raise KeyViolation(f"{table_name}.{key}: {row['null_keys']} null keys, "
                           f"{row['repeated_keys']} repeated keys")


def write_table(df: DataFrame, table: str, schema: str = DEFAULT_SCHEMA,
                key: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as ``schema.table`` (overwrite, schema replaced) and read it back.

    Each write goes to a folder of its own, and the table points to it once it
    is complete and checked. With ``key``, a NULL or repeated key raises
    KeyViolation and the table keeps its previous rows; otherwise the key is
    recorded as the table's primary key in its properties, beside the number
    of rows, which is also logged. While its columns stay the same and it has
    no partitions, the table is there for readers at all times; else it is
    dropped and created anew. Folders of earlier writes stay for the table's
    owner to remove.
    """
    spark = df.sparkSession
    ensure_schema(spark, schema)
    name = f"`{schema}`.`{table}`"
    path = os.path.join(table_location(spark, schema, table), uuid.uuid4().hex)
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    stored = spark.read.parquet(path)
    if key:
        check_key(stored, table, key)
    rows = stored.count()
    log.info("wrote %s.%s: %d rows", schema, table, rows)
    in_place = spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema \
        and not partition_by and not any(c.isPartition for c in spark.catalog.listColumns(name))
    if in_place:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('primary_key', 'not_null')")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(f"{schema}.{table}", path=path, source="parquet")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {name}")
    properties = {"row_count": rows} | ({"primary_key": key, "not_null": key} if key else {})
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in properties.items())})")
    return spark.table(name)


def stored_once(df: DataFrame, kind: str, version: str) -> DataFrame:
    """``df`` as an earlier job with the same plan and input version stored it; written now if there is none.

    Each write has a folder of its own and counts once it is complete, so
    jobs may store the same rows at once and a stopped write does no harm.
    """
    spark = df.sparkSession
    folder = os.path.join(warehouse_dir(spark), "talentscope", kind, f"{version}-{df.semanticHash() % 2**32:08x}")
    complete = [name for name in folder_entries(spark, folder) if path_exists(spark, os.path.join(folder, name, "_SUCCESS"))]
    path = os.path.join(folder, min(complete) if complete else uuid.uuid4().hex)
    if not complete:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_counts(spark: SparkSession, tables: Sequence[str], schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Row count of each table, computed in one job."""
    parts = [spark.table(f"`{schema}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
