"""Exact ranks over large groups without a window over the whole group.

A window ``row_number() over (partition by label order by ...)`` sends each
whole group to one task; with two classes that is half of the data per task.
The helpers here split each group into buckets, count rows per bucket (a
small table), turn the counts into offsets and rank only within a bucket.

* ``hash_rank`` orders by the key hash, so buckets are equal in size by
  construction.
* ``value_rank_offsets`` orders by an arbitrary value using approximate
  quantiles as bucket edges (exact ranks, approximately balanced buckets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.functions.hashing import unit_hash

HASH_BUCKET_BITS = 12  # 4096 buckets of the 28-bit key hash


def hash_order(key: Column) -> Column:
    """The ordering hash of a key: first 7 hex digits of its MD5 as an integer."""
    return unit_hash(key)


def hash_rank(df: DataFrame, key: str, groups: Sequence[str] = (), out: str = "_rank") -> DataFrame:
    """Add the 1-based rank of each row within ``groups`` by (hash(key), key).

    Uses 4096 hash buckets per group: rows per (group, bucket) are counted,
    offsets come from a running sum over that small table, and the final
    row_number runs within (group, bucket) only.
    """
    groups = list(groups)
    shift = 28 - HASH_BUCKET_BITS
    with_h = df.withColumn("_h", hash_order(F.col(key))) \
        .withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = with_h.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w_off = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w_off), F.lit(0))).drop("_cnt")
    w_in = Window.partitionBy(*groups, "_b").orderBy("_h", key)
    ranked = with_h.join(offsets, [*groups, "_b"]) \
        .withColumn(out, (F.col("_off") + F.row_number().over(w_in)).cast("long"))
    return ranked.drop("_h", "_b", "_off")


def ordered_rank(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (), out: str = "_rank",
                 partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based rank of each row within ``groups`` by ``order`` (ascending sort keys).

    The order must be total (end it with a unique key). Rows are
    range-partitioned on (groups, order), so every partition holds a
    contiguous stretch of the order and a large group is cut across many
    partitions; rows per (group, partition) are counted into a small table
    whose running sums give each partition's offset, and rows are numbered
    within their partition only. No task ever holds a whole group.

    The range-partitioned rows are checkpointed (into ``spark.checkpoint.dir``)
    before they are counted and numbered: range bounds come from sampling,
    and both uses must see the same partition of every row.
    """
    from talentscope.session import checkpoint_root

    groups = list(groups)
    keys = [o.alias(f"_ok{i}") for i, o in enumerate(order)]
    key_names = [f"_ok{i}" for i in range(len(order))]
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select("*", *keys).repartitionByRange(n, *groups, *key_names) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w_off = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if groups \
        else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w_off), F.lit(0))).drop("_cnt")
    w_in = Window.partitionBy("_pid", *groups).orderBy(*key_names)
    ranked = ranged.join(offsets, ["_pid", *groups]) \
        .withColumn(out, (F.col("_off") + F.row_number().over(w_in)).cast("long"))
    return ranked.drop("_pid", "_off", *key_names)
