"""Latest row per key, written as a partially aggregated ``max`` over a struct.

``groupBy(key).agg(max(struct(order..., payload...)))`` picks the same row as
``row_number() over (partition by key order by order... desc) = 1`` but lets
Spark combine map-side before the shuffle: a key holding a large share of
the rows (a hot key) is reduced to one candidate per task before it moves,
instead of landing whole in a single sort. Ties are broken by comparing the
payload itself, so exact repeated rows collapse to one and the choice is
always determined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` is a list of ascending-sense expressions (greater wins); NULLs
    inside them compare lowest, so callers coalesce where a specific stand-in
    is wanted. ``columns`` (default: all non-key columns) are returned as
    they were.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    ranked = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in columns],
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(ranked).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])
    )


def latest_two_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       value: Column) -> DataFrame:
    """The value on the greatest and on the second-greatest row per key.

    Returns keys, ``first``, ``second`` and ``n`` (1 or 2: rows kept for the
    key). ``row_number() <= 2`` over a partitioned window is planned by Spark
    as a group limit that already runs before the shuffle, so a hot key sends
    at most two rows per task.
    """
    from pyspark.sql.window import Window

    keys = list(keys)
    order_cols = [F.col(f"_o{i}").desc() for i in range(len(order))]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    top = (
        df.select(*keys, *[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v"))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= 2)
    )
    return top.groupBy(*keys).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("_v"))).alias("first"),
        F.max(F.when(F.col("_rn") == 2, F.col("_v"))).alias("second"),
        F.count(F.lit(1)).alias("n"),
    )
