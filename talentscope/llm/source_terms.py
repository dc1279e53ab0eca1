"""Comparing the words of sources: which terms set a source apart from its language, and how far sources are from each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.llm.storage import materialise, ship_library
from talentscope.llm.words import in_portions, occurrences, split_words, word_bytes

#: A term is kept if so many documents of its language hold it.
MIN_DOCUMENTS = 30
#: Added to every count, so that no share is zero.
PSEUDO_COUNT = 5
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
TOP_TERMS = 50
#: Terms and sources compared in one task at a time.
TERMS_AT_ONCE, SOURCES_AT_ONCE = 8192, 256


def count_terms(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """Occurrences ``n`` of each term in each (lang, source), and the number of ``documents`` that hold it.

    Terms are counted within each portion of texts before anything is sent.
    Each source also gets a row with a null term, so that those without terms are known.
    """
    ship_library(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_bytes(digits=False)
        for batch in batches:
            # Documents of a source stand together, so that its part of each term's list does, too.
            groups = pa.Table.from_batches([batch]).select(["lang", "source"])
            batch = batch.take(pc.sort_indices(groups, sort_keys=[("lang", "ascending"), ("source", "ascending")]))
            for part in in_portions(batch, "text", 1 << 24):
                words, sizes = split_words(part.column("text"), table)
                langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                change = np.append(True, group[1:] != group[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").filter(pa.array(change)), part.column("source").filter(pa.array(change)),
                     pa.nulls(int(change.sum()), pa.string()), *[pa.array(np.zeros(change.sum(), np.int64))] * 2],
                    names=["lang", "source", "term", "n", "documents"])
                if not len(words):
                    continue
                terms, bounds, places = occurrences(words)
                term = np.repeat(np.arange(len(terms)), np.diff(bounds))
                document = np.repeat(np.arange(part.num_rows), sizes)[places]
                new_document = np.append(True, (term[1:] != term[:-1]) | (document[1:] != document[:-1]))
                new_group = np.append(True, (term[1:] != term[:-1]) | (group[document[1:]] != group[document[:-1]]))
                at = np.flatnonzero(new_group)
                owner = pa.array(document[at])
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(owner), part.column("source").take(owner),
                     terms.cast(pa.string()).take(pa.array(term[at])), pa.array(np.diff(np.append(at, len(term)))),
                     pa.array(np.add.reduceat(new_document.astype(np.int64), at))],
                    names=["lang", "source", "term", "n", "documents"])

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    return texts.mapInArrow(counted, "lang string, source string, term string, n long, documents long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: str, total: str, terms: str) -> Column:
    """SQL for a term's smoothed share of a group's words, as a whole number from 1; decimals keep it exact at any size."""
    return F.expr(f"1 + (CAST({n} + {PSEUDO_COUNT} AS DECIMAL(20, 0)) * {UNIT}) "
                  f"div nullif(CAST({total} + {PSEUDO_COUNT} * {terms} AS DECIMAL(20, 0)), 0)")


def keep_terms(counts: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Groups with their sizes, and the counts of the terms that each language keeps.

    Groups: ``lang``, ``source``, ``total`` (occurrences of kept terms),
    ``terms`` (kept in the language), ``least`` (the share of a term that does
    not occur). Terms: ``lang``, ``source``, ``term``, ``n``, ``lang_n``, and
    the shares ``p`` in the group and ``q`` in the language.
    """
    anywhere = Window.partitionBy("lang", "term")
    known = materialise(counts.withColumn("lang_n", F.sum("n").over(anywhere))
                        .withColumn("documents", F.sum("documents").over(anywhere))
                        .where((F.col("documents") >= min_documents) | F.col("term").isNull()).drop("documents"))
    kept = known.where("term is not null")
    per_lang = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")) \
        .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = known.where("term is null").select("lang", "source").join(per_lang, "lang", "left") \
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left") \
        .fillna(0, ["terms", "lang_total", "total"]).withColumn("least", F.coalesce(share("0", "total", "terms"), F.lit(0)))
    groups = materialise(groups)
    rated = kept.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms")) \
        .withColumn("q", share("lang_n", "lang_total", "terms"))
    return groups, materialise(rated.select("lang", "source", "term", "n", "lang_n", "p", "q"))


def telling_terms(terms: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The ``top`` terms of each group whose share exceeds the language's by most.

    The excess depends on a term's two counts only, so it is found once for
    each pair of counts. The pairs are ranked by the number of terms before
    them, those with equal excess as one, and only pairs that reach the top
    are turned back into terms, equal ones in the order of their UTF-8 bytes.
    """
    group = ["lang", "source"]
    above = terms.where("p > q").withColumn("value", F.col("p") - F.col("q"))
    cells = above.groupBy(*group, "n", "lang_n").agg(F.first("value").alias("value"), F.count(F.lit(1)).alias("terms"))
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    by_value = Window.partitionBy(*group).orderBy(F.desc("value"))
    reached = values.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top) \
        .withColumn("before", F.coalesce(F.sum("terms").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .where(F.col("before") < top).select(*group, "value", "before")
    among = Window.partitionBy(*group, "value").orderBy("term")
    return above.join(reached, [*group, "value"]).withColumn("place", F.row_number().over(among)).where(F.col("place") <= top) \
        .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= top) \
        .select(*group, F.col("term").alias("item"), "value", "rank")


def compare_block(key: tuple, terms: pa.Table, heads: pa.Table) -> pa.Table:
    """Summed differences of the shares of some terms, for each pair of sources from two blocks of them."""
    heads = heads.sort_by("source").combine_chunks()
    low, high = key[1].as_py(), key[2].as_py()
    coded = terms.column("term").combine_chunks().dictionary_encode()
    least = heads.column("least").to_numpy()
    shares = np.tile(least, (len(coded.dictionary), 1))
    shares[coded.indices.to_numpy(), pc.index_in(terms.column("source"), value_set=heads.column("source")).to_numpy()] = \
        terms.column("p").to_numpy()
    block = heads.column("block").to_numpy()
    right = np.flatnonzero(block == high)
    a, b, apart = [], [], []
    for i in np.flatnonzero(block == low):
        others = right[right != i]
        a.append(np.full(len(others), i))
        b.append(others)
        apart.append(np.abs(shares[:, others] - shares[:, i:i + 1]).sum(0))
    a, b, apart = (np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (a, b, apart))
    if low != high:
        a, b, apart = np.append(a, b), np.append(b, a), np.append(apart, apart)
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": heads.column("source").take(pa.array(a)),
                     "item": heads.column("source").take(pa.array(b)), "apart": apart,
                     "least_apart": np.abs(least[a] - least[b]), "seen": np.full(len(a), len(coded.dictionary))})


def source_distances(groups: DataFrame, terms: DataFrame, terms_at_once: int = TERMS_AT_ONCE,
                     sources_at_once: int = SOURCES_AT_ONCE) -> DataFrame:
    """For each two sources of a language, the summed difference of their shares over all kept terms, most different first.

    Terms and sources are dealt to blocks, so that a task holds a table of
    bounded size. Terms that none of a block's sources has are added as one.
    """
    order = Window.partitionBy("lang").orderBy("source")
    numbered = groups.withColumn("block", F.floor((F.row_number().over(order) - 1) / sources_at_once)) \
        .withColumn("blocks", F.floor((F.count(F.lit(1)).over(Window.partitionBy("lang")) - 1) / sources_at_once) + 1) \
        .withColumn("parts", F.greatest(F.ceil(F.col("terms") / terms_at_once), F.lit(1)))

    def in_blocks(df: DataFrame) -> DataFrame:
        return df.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    heads = in_blocks(numbered).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .select("lang", "low", "high", "part", "source", "least", "block")
    rows = in_blocks(terms.join(numbered.select("lang", "source", "block", "blocks", "parts"), ["lang", "source"])) \
        .withColumn("part", F.pmod(F.xxhash64("term"), F.col("parts"))).select("lang", "low", "high", "part", "source", "term", "p")
    key = ["lang", "low", "high", "part"]
    heads = heads.toDF(*heads.columns)  # columns of its own: both sides come from the same groups
    sums = rows.groupBy(*key).cogroup(heads.groupBy(*key)).applyInArrow(
        compare_block, "lang string, source string, item string, apart long, least_apart long, seen long")
    total = sums.groupBy("lang", "source", "item").agg(F.sum("apart").alias("apart"), F.max("least_apart").alias("least_apart"), F.sum("seen").alias("seen")) \
        .join(groups.select("lang", "source", "terms"), ["lang", "source"]) \
        .withColumn("value", F.col("apart") + F.coalesce((F.col("terms") - F.col("seen")) * F.col("least_apart"), F.lit(0)))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return total.select("lang", "source", "item", "value", ranked.alias("rank"))


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks the other sources of the language by the summed
    difference of term shares; part ``term`` ranks the terms that the source
    uses more than its language does. Terms are runs of ASCII letters and all
    characters beyond ASCII, A-Z in lower case; those in fewer than
    ``min_documents`` documents of the language don't count. Ties go by the
    UTF-8 bytes of the item.

    A null language, source or text counts as empty text, so documents without
    a source form one. Repeated rows count as often as they occur. A source
    without terms is compared like any other; where a language keeps no terms,
    all distances are 0. Other columns are ignored. No documents, no rows.
    """
    groups, terms = keep_terms(count_terms(docs, lang_col, source_col, text_col), min_documents)
    pairs = source_distances(groups, terms).withColumn("part", F.lit("pair"))
    return pairs.unionByName(telling_terms(terms, top).withColumn("part", F.lit("term"))) \
        .select("lang", "source", "part", "item", "value", "rank")
