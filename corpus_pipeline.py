"""Builds a training corpus from raw documents, one written stage after another.

Each stage takes the documents that the stage before it kept; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.llm.bpe import encode_documents
from talentscope.llm.jobs import learned_quality, vocabulary_path
from talentscope.llm.mixing import mix_sources
from talentscope.llm.near_duplicates import drop_near_duplicates
from talentscope.llm.quality import THRESHOLD, score_quality
from talentscope.llm.repeated_passages import remove_repeated_passages
from talentscope.llm.storage import read_table, ship_library
from talentscope.session import fresh_location


def unused_name(docs: DataFrame, name: str) -> str:
    """The name, made longer until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, repeated rows included; null and empty texts are judged like any other."""
    model = learned_quality(docs, read_table(spark, data_dir, "labels"))
    score = unused_name(docs, "score")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= THRESHOLD).drop(score)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; all texts without words, null ones too, are one group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that also stand earlier; a document may end up empty."""
    cut = remove_repeated_passages(docs)
    return cut.select(*(F.col("kept_text").alias("text") if c == "text" else
                        F.length("kept_text").cast("long").alias("n_chars") if c == "n_chars" else F.col(c)
                        for c in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words go."""
    mixed = mix_sources(docs).where("taken > 0")
    copy = unused_name(mixed, "copy")
    return mixed.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("times")))).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the byte offsets at which the tokens end; null and empty texts have none."""
    return encode_documents(docs, vocabulary_path()).select("doc_id", "source", "ids", "ends")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("good_quality", good_quality),
    ("one_of_each", one_of_each),
    ("without_repeated_passages", without_repeated_passages),
    ("mixed_sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written to the shared checkpoint folder."""
    ship_library(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
