"""Intermediate results in the shared checkpoint folder, and keys for rows of a document table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators.ranking import ordered_rank
from talentscope.session import checkpoint_root, ship_library


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder; Python workers can import this library from then on."""
    ship_library(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Pack all columns but the ``used`` ones into one, so that no name among them can clash with an operator's own.

    Also returns a function that turns a result back: the columns of ``docs``
    in their order, then those that the result has added, which replace
    columns of the same name.
    """
    others = F.struct(*(c for c in docs.columns if c not in used), F.lit(0).alias("")).alias("set_aside")

    def bring_back(result: DataFrame) -> DataFrame:
        added = [c for c in result.columns if c not in used and c != "set_aside"]
        return result.select(*(F.col(c) if c in used else F.col("set_aside")[c].alias(c) for c in docs.columns if c not in added), *added)

    return docs.select(*dict.fromkeys(used), others), bring_back


def materialise(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and read it back from the folder named by ``spark.checkpoint.dir``.

    The copy is on storage that all executors share, so later steps neither
    repeat the work nor depend on the executors that did it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_document_key(docs: DataFrame, id_col: str, text_col: str, key: str) -> tuple[DataFrame, bool]:
    """Add a long ``key`` that tells documents apart and sorts as ``id_col`` does.

    With an id on every row and no id twice, the key is the id. Otherwise the
    distinct (id, text) pairs are numbered by id, missing ids last; rows equal
    in both are one document and share a key. The flag returned beside the
    DataFrame says whether a key may occur on several rows.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("_id"))
    unclear = ids.groupBy("_id").count().where(F.col("_id").isNull() | (F.col("count") > 1))
    if unclear.isEmpty():
        return docs.withColumn(key, F.col(id_col).cast("long")), False
    pair = [F.col(id_col).cast("long").alias("_id"), F.md5(F.col(text_col).cast("binary")).alias("_digest")]
    pairs = docs.select(*pair).distinct()
    ranked = ordered_rank(pairs, [F.col("_id").isNull(), F.col("_id"), F.col("_digest").isNull(), F.col("_digest")],
                          out=key).select(F.col("_id").alias("_kid"), F.col("_digest").alias("_kdigest"), key)
    keyed = docs.withColumn("_id", pair[0]).withColumn("_digest", pair[1])
    return keyed.join(ranked, keyed["_id"].eqNullSafe(ranked["_kid"])
                      & keyed["_digest"].eqNullSafe(ranked["_kdigest"])) \
        .drop("_id", "_digest", "_kid", "_kdigest"), True
