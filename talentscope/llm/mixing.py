"""Mixing sources to target weights: how often each document is taken so that sources reach their share of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.llm.storage import materialise, set_aside

#: Weights of the sources in their order, repeated.
WEIGHTS = (1, 2, 3)
#: No source is taken more often than this.
MOST_EPOCHS = 3
#: Parts of a source's order whose words are summed first; only one of them is ever sorted.
SLICES = 4096
#: Up to so many sources, what is known of them is sent to all tasks; with more, each source is dealt to so many parts.
MOST_SENT, PARTS = 10_000, 64

WORD = r"[^\x20\x09-\x0D]+"
#: ASCII signs that running text rarely has.
SIGN = r"[\x21-\x26\x28-\x2B\x2F\x3C-\x40\x5B-\x60\x7B-\x7E]"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """From 1 for running text towards 0 for text full of signs."""
    return size / (size + F.coalesce(F.regexp_count(text, F.lit(SIGN)), F.lit(0)) + F.lit(1e-9)) + F.lit(1e-3)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size`` and ``target``.

    Sources in the order of their code points, a missing one last, have the
    given weights in turn and share the words of all sources by them. No
    target is above ``most`` times the source's size; what is over goes to the
    rest by weight. The sources that end at their limit are those with the
    smallest limit for their weight, so one pass over that order finds them.
    There is one row for each source here, not for each document.
    """
    every = Window.partitionBy()
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(listed) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")) \
        .withColumn("limit", F.col("source_size").cast("double") * most)
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    full = weighed.withColumn("full", F.col("limit") * weight_left <= left * F.col("weight"))
    open_words = F.sum("source_size").over(every) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    return full.select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                       .otherwise(F.col("weight") * F.try_divide(open_words, open_weight)).alias("target"))


def beside_source(rows: DataFrame, rules: DataFrame, few: bool) -> DataFrame:
    """Rows with ``source`` and ``id``, each beside its source's rule (``of`` names the source).

    A few rules are sent to all tasks. Of many, each is repeated for so many
    parts of its source that no source lies in one task.
    """
    same = F.col("source").eqNullSafe(F.col("of"))
    if few:
        return rows.join(F.broadcast(rules), same).drop("of")
    dealt = rules.withColumn("to_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", F.pmod(F.xxhash64("id", "order"), F.lit(PARTS))).join(dealt, same & (F.col("part") == F.col("to_part"))) \
        .drop("of", "part", "to_part")


def filling_sizes(sizes: Column, gap: Column) -> Column:
    """Which document sizes fill a gap: from the largest down, as many as there are and fit, as (size, number).

    Each size that is used leaves less than half of the gap, so there are few of them.
    """
    def take(state: Column, entry: Column) -> Column:
        number = F.least(entry["number"], F.floor(state["gap"] / entry["size"]))
        used = F.concat(state["used"], F.array(F.struct(entry["size"].alias("size"), number.alias("number"))))
        return F.struct((state["gap"] - number * entry["size"]).alias("gap"), F.when(number > 0, used).otherwise(state["used"]).alias("used"))

    start = F.struct(gap.alias("gap"), F.array().cast("array<struct<size:bigint,number:bigint>>").alias("used"))
    return F.aggregate(F.reverse(F.array_sort(sizes)), start, take, lambda state: state["used"])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most_sent: int = MOST_SENT) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``times`` and ``taken`` to every row.

    ``times`` says how often the mix takes a document: every document of a
    source as often as its target holds the whole source, then some once more.
    These are drawn without replacement with chances by quality: each document
    gets an exponential random number divided by its quality weight, and the
    smallest are taken while they fit the rest of the target. What is then
    still free is less than a document; it is filled with smaller documents,
    from the largest that fits down. So a source falls short of its target by
    less than its smallest unused document that has words, and never exceeds
    it. The numbers come from a hash of id and text, so reruns agree.

    Sizes are words, 0 for null and empty texts. Documents without a source
    form a source of their own. Repeated rows count as often as they occur;
    rows equal in id and text are taken or left together where both fit.
    Other columns stay, columns of the five names are replaced.
    """
    packed, bring_back = set_aside(docs.drop("size", "source_size", "target", "times", "taken"))
    given = F.col("set_aside")
    measured = packed.select("set_aside", given[source_col].alias("source"), given[id_col].alias("id"), given[text_col].alias("text")) \
        .withColumn("size", word_count(F.col("text")))
    draw = (F.pmod(F.xxhash64("id", "text"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    measured = measured.withColumn("order", -F.log(draw) / quality_weight(F.col("text"), F.col("size"))) \
        .withColumn("slice", F.floor(-F.expm1(-F.col("order")) * SLICES).cast("int")).drop("text")
    rows = materialise(measured.drop("set_aside"))
    slices = materialise(rows.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights) \
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int")) \
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = materialise(targets.withColumnRenamed("source", "of"))
    few = targets.count() <= most_sent

    # The slice in which the rest of a source's target runs out, and the last document taken in it.
    along = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = slices.join(targets.select("of", "rest"), F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("before", F.coalesce(F.sum("words").over(along), F.lit(0))).where("before <= rest and before + words > rest") \
        .groupBy("of").agg(F.min_by(F.struct(F.col("slice").alias("last_slice"), "before", "rest"), "slice").alias("at")).select("of", "at.*")
    last = materialise(last)
    inside = Window.partitionBy("source").orderBy("order", "id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = beside_source(rows, last, few).where("slice = last_slice").withColumn("sum", F.col("before") + F.sum("size").over(inside)) \
        .where("sum <= rest").groupBy("source").agg(F.max(F.struct("order", "id")).alias("cut"), F.max("sum").alias("sum"))
    rules = last.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left") \
        .select("of", "last_slice", "cut", F.floor(F.col("rest") - F.coalesce("sum", "before")).alias("gap"))
    rules = materialise(rules)

    # Documents that fill what is left.
    place = F.struct(F.col("order"), F.col("id"))
    drawn = (F.col("slice") < F.col("last_slice")) | ((F.col("slice") == F.col("last_slice")) & F.coalesce(place <= F.col("cut"), F.lit(False)))
    unused = beside_source(rows, rules, few).where(~drawn & F.col("size").between(1, F.col("gap")))
    wanted = unused.groupBy("source", "gap", "size").agg(F.count(F.lit(1)).alias("number")) \
        .groupBy("source", "gap").agg(F.collect_list(F.struct("size", "number")).alias("sizes")) \
        .select(F.col("source").alias("of"), F.explode(filling_sizes(F.col("sizes"), F.col("gap"))).alias("fill"))
    by_size = Window.partitionBy("source", "size").orderBy("order", "id")
    filled = beside_source(unused, materialise(wanted), few).where("size = fill.size").withColumn("place", F.row_number().over(by_size)) \
        .where("place <= fill.number").groupBy("source", "size").agg(F.max(F.struct("order", "id")).alias("up_to")) \
        .groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("size", "up_to"))).alias("fills"))
    all_rules = targets.join(rules.withColumnRenamed("of", "drawn_of"), F.col("of").eqNullSafe(F.col("drawn_of")), "left") \
        .join(filled, F.col("of").eqNullSafe(F.col("source")), "left") \
        .select("of", "source_size", "target", "epochs", "last_slice", "cut", "fills")
    once_more = F.coalesce(drawn, F.lit(False)) | F.coalesce(place <= F.try_element_at("fills", F.col("size")), F.lit(False))
    return bring_back(beside_source(measured, materialise(all_rules), few).withColumn("times", F.col("epochs") + once_more.cast("int"))
                      .select("set_aside", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken")))
