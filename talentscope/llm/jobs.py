"""The corpus operators applied to the tables of one data folder."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.llm.benchmark_passages import find_benchmark_passages
from talentscope.llm.bpe import PATTERN, SharedVocabulary, encode_documents
from talentscope.llm.hard_negatives import mine_hard_negatives
from talentscope.llm.mixing import mix_sources
from talentscope.llm.near_duplicates import near_duplicate_groups
from talentscope.llm.packing import pack_documents
from talentscope.llm.quality import THRESHOLD, score_quality, train_quality_model, training_documents
from talentscope.llm.repeated_passages import remove_repeated_passages
from talentscope.llm.source_terms import audit_sources
from talentscope.llm.storage import read_table
from talentscope.llm.top_k import top_inner_products

VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out(id_: Column) -> Column:
    """Whether a document's label is kept for measuring: one in five, by the checksum of its id."""
    return F.pmod(F.crc32(id_.cast("string").cast("binary")), F.lit(5)) == 0


def learned_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The quality model of the labels that aren't held out."""
    return train_quality_model(training_documents(docs, labels.where(~held_out(F.col("doc_id")))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, and whether it passes."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, learned_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes, what repeated passages took from it, and a digest of the rest."""
    docs = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, a digest of their ids, and a digest of what they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = encode_documents(docs, vocabulary_path(), decoded=True)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, encoded by the tiktoken library, as rows of token ids of equal length, ready for training."""
    vocabulary = SharedVocabulary(spark, vocabulary_path())

    def coder() -> Callable[[str], np.ndarray]:
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary.open().ranks,
                                 special_tokens={}).encode_to_numpy

    return pack_documents(read_table(spark, data_dir, "documents"), tokens_col="text", encode=coder)


def whole_numbered(vector: Column) -> Column:
    """A vector in whole steps of 1/256, so that inner products are exact; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector.cast("array<double>"), lambda x: F.floor(x * 256).cast("double")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product, in steps of 1/256."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    found = top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in ten-word passages of benchmark items, and whose passages they are.

    ``n_near`` counts the items whose words stand close together without being there word for word.
    """
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
                        F.size(F.array_except("near", "items")).cast("long").alias("n_near"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each apart."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding and its five positives, up to ten rows of other labels that score 0.3 to 0.9 times as high.

    One label in seven is moved on by one, as if annotators had erred: negatives must also hold where labels are noisy.
    """
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", whole_numbered(F.col("embedding")).alias("vector"), noisy.alias("label"))
    found = mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"),
                        F.col("negative_score").cast("long").alias("negative_score"))
