"""Balanced training rows for each rule label."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import prep
from talentscope.operators.neighbours import rows_between
from talentscope.plans.training import CLASS_LABELS, TrainingData
from talentscope.sources import tables

TABLE = "balanced_training_rows"


def balancing_method(sizes: dict[int, int]) -> str:
    """How a label with so many train rows of class 0 and 1 is balanced."""
    few, many = sorted(sizes.values())
    if few == 0:
        return "refused"
    if 10 * few >= 3 * many:
        return "none"
    return "neighbours" if few >= 2 else "copies"


def _balanced(td: TrainingData, label_name: str) -> tuple[DataFrame, list[tuple]]:
    """A label's train rows with those added, and its two lines of the report."""
    wide, at = prep.by_position(td.matrix)
    x = wide.select(F.col(at["employee_id"]).alias("id"), F.array(*(F.col(at[f]) for f in td.feature_list)).alias("x"))
    train = td.split(label_name).where("split = 'train'").select(F.col("employee_id").alias("id"), F.col("label").cast("int").alias("label"))
    rows = train.join(x, "id").checkpoint()
    sizes = {0: 0, 1: 0} | {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    method, small = balancing_method(sizes), min(sizes, key=sizes.get)
    missing = max(sizes.values()) - sizes[small]
    few = rows.where(F.col("label") == small).select("id", "x")
    given = rows.select("id", F.lit(None).cast("string").alias("neighbour"), "x", "label", F.lit(False).alias("added"))
    if method == "neighbours":
        spread = rows.agg(*(F.stddev_pop(F.element_at("x", i + 1)) for i in range(len(td.feature_list)))).first()
        new = rows_between(few, missing, list(spread))
    elif method == "copies":
        new = few.select("id", F.lit(None).cast("string").alias("neighbour"), "x", F.explode(F.sequence(F.lit(1), F.lit(missing)))).drop("col")
    else:
        new = None
    out = given if new is None else given.union(new.select("id", "neighbour", "x", F.lit(small), F.lit(True)))
    after = {c: max(sizes.values()) if new is not None else n for c, n in sizes.items()}
    return out.withColumn("label_name", F.lit(label_name)), [(label_name, c, sizes[c], after[c], method) for c in (0, 1)]


def _write(spark: SparkSession, data_dir: str, schema: str) -> tuple[DataFrame, list[tuple]]:
    td = TrainingData(spark, data_dir)
    parts = [_balanced(td, name) for name in CLASS_LABELS]
    rows = reduce(DataFrame.unionByName, (p[0] for p in parts)) \
        .select("label_name", F.col("id").alias("employee_id"), "label", "added", F.col("neighbour").alias("neighbour_id"), F.col("x").alias("features"))
    return tables.write_table(rows, TABLE, schema), [line for p in parts for line in p[1]]


def balance_classes(spark: SparkSession, data_dir: str, schema: str = tables.DEFAULT_SCHEMA) -> DataFrame:
    """The train rows of each label, written as ``balanced_training_rows``, with new ones where a class is too small.

    A class with less than 0.3 times the other's rows is filled up to its size
    by rows between it and its neighbours; these are marked ``added`` and name
    both employees. ``features`` are in the order of the models' input list.
    """
    return _write(spark, data_dir, schema)[0]


def balancing_report(spark: SparkSession, data_dir: str, schema: str = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Balance the train rows of each label as ``balance_classes`` does, and report their number per class before and after."""
    return spark.createDataFrame(_write(spark, data_dir, schema)[1],
                                 "label_name string, label int, rows_before bigint, rows_after bigint, method string")
