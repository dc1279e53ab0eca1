"""Formatting tool calls in chats: calls linked to results, ordered, checked against schemas, written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.storage import materialise

#: What a parameter type of a schema admits, as Spark names the types of JSON values.
JSON_TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "DECIMAL"],
              "boolean": ["BOOLEAN"], "object": ["OBJECT"], "array": ["ARRAY"]}


#: Pieces of a JSON text: strings, numbers and what lies between them. A lone quote or sign stays a piece, so nothing is lost.
JSON_PIECES = r'(?s)"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+\-]*+|[^"\-0-9]++|["\-]'
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+\-]?[0-9]+)?$"

#: Lengths of chains stop growing here, so that calls in a circle can't overflow them.
LONGEST_CHAIN = 1 << 40


def plain_numbers(json: Column) -> Column:
    """JSON text in which equal numbers look alike: 100, 100.0 and 1e2 become 100, and 0.50 becomes 0.5.

    Numbers that 19 digits on either side of the point can't hold are written as doubles.
    """
    def plain(piece: Column) -> Column:
        exact, double = piece.try_cast("decimal(38,19)"), piece.try_cast("double")
        return F.when(~piece.rlike(JSON_NUMBER), piece) \
            .when(exact.cast("double") == double, F.call_function("format_number", exact, F.lit("0." + "#" * 19))) \
            .otherwise(double.cast("string"))

    return F.array_join(F.transform(F.regexp_extract_all(json, F.lit(JSON_PIECES), F.lit(0)), plain), "")


def read_json(json: Column) -> Column:
    """The value of a JSON text, which ``to_json`` writes with keys in order, no spaces and one spelling for each number; null if it can't be read."""
    return F.try_parse_json(plain_numbers(json))


def argument_errors(arguments: Column, parameters: Column, required: Column) -> Column:
    """What is wrong with a map of arguments, given the types of all parameters and the names of the required ones."""
    allowed = F.create_map(*(x for k, v in JSON_TYPES.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))

    def mistyped(entry: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(entry["value"]), r"^\w+", 0)
        return F.map_contains_key(parameters, entry["key"]) & ~F.coalesce(
            F.array_contains(F.try_element_at(allowed, F.try_element_at(parameters, entry["key"])), kind), F.lit(False))

    return F.array_sort(F.concat(
        F.transform(F.array_except(required, F.map_keys(arguments)), lambda n: F.concat(F.lit("missing: "), n)),
        F.transform(F.array_except(F.map_keys(arguments), F.map_keys(parameters)), lambda n: F.concat(F.lit("unknown: "), n)),
        F.transform(F.filter(F.map_entries(arguments), mistyped), lambda e: F.concat(F.lit("wrong type: "), e["key"]))))


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: 0 for calls that need no other, else one more than the last they need.

    Each round replaces a need that is settled by its step, and one that waits
    for a single other call by that call, so the distance covered doubles: a
    chain of n calls takes about log2(n) rounds. Needs that name no call of
    the conversation are ignored; calls in a circle, and those that need them,
    have a null step.
    """
    keys = ["conv_id", "call_id"]
    known = calls.select(*keys).distinct()
    needs = calls.select(*keys, F.explode("needs").alias("need")).distinct() \
        .join(known.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"])
    # A call comes ``length`` steps after ``need``, or after the start where that is null.
    links = materialise(known.select(*keys, F.lit(None).cast("string").alias("need"), F.lit(0).cast("long").alias("length"))
                        .union(needs.select(*keys, "need", F.lit(1).cast("long"))))
    settled = 0
    while True:
        ends = links.groupBy(*keys).agg(
            F.count("need").alias("open"), F.max(F.when(F.col("need").isNull(), F.col("length"))).alias("step"),
            F.min("need").alias("next"), F.max(F.when(F.col("need").isNotNull(), F.col("length"))).alias("ahead"))
        total, now = ends.agg(F.count("*"), F.count_if(F.col("open") == 0)).first()
        if now in (total, settled):
            return ends.select(*keys, F.when(F.col("open") == 0, F.col("step")).cast("int").alias("step"))
        settled = now
        links = materialise(follow_links(links, ends))


def follow_links(links: DataFrame, ends: DataFrame) -> DataFrame:
    """The links with each need replaced by what it waits for itself, where that is at most one call."""
    def link(need: Column, length: Column) -> Column:
        return F.struct(need.cast("string").alias("need"), F.least(length, F.lit(LONGEST_CHAIN)).alias("length"))

    length, start = F.col("length"), F.lit(None)
    further = F.when(F.col("open") == 0, F.array(link(start, length + F.col("step")))) \
        .when(F.col("open") == 1, F.array(link(start, length + F.col("step")), link(F.col("next"), length + F.col("ahead")))) \
        .otherwise(F.array(link(F.col("need"), length)))
    followed = links.where("need is not null").join(ends.withColumnRenamed("call_id", "need"), ["conv_id", "need"]) \
        .select("conv_id", "call_id", F.inline(further))
    return links.where("need is null").select(*followed.columns).union(followed) \
        .groupBy("conv_id", "call_id", "need").agg(F.max("length").alias("length"))


def format_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each tool call, and each result that is not a call's first: ``conv_id``, ``call_id``, ``turn``, ``step``, ``result_turn``, ``errors``, ``record``.

    ``messages`` has conv_id, turn, call_id, tool, arguments (JSON text),
    needs (ids of calls whose results it uses) and text. A row with a tool is
    a call; one with a call_id alone is the result of that call, text and all.
    ``tools`` has one row for each tool with ``parameters`` (names to types)
    and ``required``. Sorting a conversation by (step, turn, call_id) puts
    every call after those it needs.

    ``record`` is canonical JSON of arguments, id, name and result: keys in
    order, no spaces, one spelling for each number. Unreadable arguments stay
    in it as text. The result of a call is that of the earliest turn (ties:
    the smaller text); without one, ``result_turn`` is null. Every other
    result has a row of its own with neither turn nor step, and "later result"
    or, if its call is missing, "no call" in ``errors``; repeated rows of a
    result count once. Calls with unreadable arguments, an unknown tool or
    arguments that break its schema have ``errors``, in order; calls in a
    circle, and those that need them, have "circular" there and a null
    ``step``. Repeated rows of a call stay. Rows without conv_id or call_id
    are no calls. Other columns are ignored.
    """
    keys = ["conv_id", "call_id"]
    linked = messages.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    calls = linked.where("tool is not null").select(*keys, "turn", "tool", "arguments", "needs")
    results = linked.where("tool is null").select(*keys, F.struct("turn", "text").alias("result")).distinct()
    first = results.groupBy(*keys).agg(F.min("result").alias("result"))
    schemas = tools.select("tool", "parameters", "required").dropDuplicates(["tool"]).withColumn("known", F.lit(True))
    joined = calls.join(first.hint("shuffle_hash"), keys, "left").join(call_steps(calls).hint("shuffle_hash"), keys, "left") \
        .join(schemas, "tool", "left").withColumn("value", read_json(F.col("arguments"))) \
        .withColumn("named", F.try_variant_get("value", "$", "map<string,variant>"))
    errors = F.when(F.col("named").isNull(), F.array(F.lit("unreadable arguments"))) \
        .when(F.col("known").isNull(), F.array(F.lit("unknown tool"))) \
        .otherwise(argument_errors(F.col("named"), F.col("parameters"), F.col("required")))
    circle = F.when(F.col("step").isNull(), F.array(F.lit("circular"))).otherwise(F.array().cast("array<string>"))

    def record(arguments: str) -> Column:
        return F.to_json(F.struct(F.col(arguments).alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
                                  F.col("result.text").alias("result")))

    called = calls.select(*keys).distinct().withColumn("problem", F.lit("later result"))
    others = results.join(first.withColumnRenamed("result", "first").hint("shuffle_hash"), keys) \
        .join(called.hint("shuffle_hash"), keys, "left").where("problem is null or result != first") \
        .select(*keys, F.lit(None).alias("turn"), F.lit(None).alias("step"), F.col("result.turn").alias("result_turn"),
                F.array(F.coalesce("problem", F.lit("no call"))).alias("errors"),
                F.to_json(F.struct(F.col("call_id").alias("id"), F.col("result.text").alias("result"))).alias("record"))
    return joined.select(*keys, "turn", "step", F.col("result.turn").alias("result_turn"), F.concat(circle, errors).alias("errors"),
                         F.when(F.col("value").isNull(), record("arguments")).otherwise(record("value")).alias("record")).union(others)
