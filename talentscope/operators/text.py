"""Prompt-ready text built from workforce tables.

Text blocks that summarise many employees are assembled from a bounded
number of rows (at most 20 or 15 members are listed); counts over the whole
group are separate aggregates. Per-employee text is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.functions.rules import round_half_up
from talentscope.operators.latest import latest_per_key

ENGINEERING_WORDS_IN_TITLE = ["engineer", "developer", "software"]
ENGINEERING_WORD_IN_DEPARTMENT = "engineering"
TEAM_LISTED = 20
DEPARTMENT_LISTED = 15

DEFAULT_INSTRUCTION = (
    "Prepare a manager for a career talk. List the two strongest values and the weakest value of the record below, "
    "then suggest one next step. Do not use facts that the record lacks.\n"
)


def record_prompt(df: DataFrame, instruction: str = DEFAULT_INSTRUCTION, key: str = "employee_id") -> DataFrame:
    """Instruction text followed by the row as a JSON object (NULL fields omitted)."""
    return df.select(key, F.concat(F.lit(instruction), F.to_json(F.struct(*[F.col(c) for c in df.columns])))
                     .alias("prompt"))


def keyword_search(enriched: DataFrame) -> DataFrame:
    """Employees whose department or title mentions engineering work (any case)."""
    dept, title = F.lower(F.col("department_name")), F.lower(F.col("job_title"))
    cond = F.coalesce(dept.contains(ENGINEERING_WORD_IN_DEPARTMENT), F.lit(False))
    for word in ENGINEERING_WORDS_IN_TITLE:
        cond = cond | F.coalesce(title.contains(word), F.lit(False))
    return enriched.filter(cond)


def _fmt(pattern: str, *cols: Column) -> Column:
    return F.format_string(pattern, *cols)


def team_summary(members: DataFrame, title: str = "Engineering Team Analysis", listed: int = TEAM_LISTED) -> DataFrame:
    """One text block: member count, the first ``listed`` members by id, and how many are not listed.

    ``members`` needs employee_id, first_name, last_name, job_title,
    job_level, performance_rating, months_in_role, potential_score and
    leadership_readiness.
    """
    line = F.concat(
        _fmt("• %s %s - %s (%s)\n", F.col("first_name"), F.col("last_name"),
             F.coalesce(F.col("job_title"), F.lit("Unknown")), F.col("job_level").cast("string")),
        _fmt("  Performance: %.1f/5, Months in Role: %d, Potential: %.0f%%, Leadership: %.0f%%\n",
             F.col("performance_rating"), F.col("months_in_role"), F.col("potential_score"),
             F.col("leadership_readiness")))
    top = members.orderBy("employee_id").limit(listed).select(F.struct("employee_id", line.alias("line")).alias("s"))
    lines = top.agg(F.array_sort(F.collect_list("s")).alias("s")).select(
        F.array_join(F.transform("s", lambda x: x["line"]), "").alias("body"), F.lit(1).alias("_one"))
    count = members.agg(F.count(F.lit(1)).alias("members")).withColumn("_one", F.lit(1))
    joined = count.join(lines, "_one", "left")
    listed_n = F.least(F.col("members"), F.lit(listed)).cast("bigint")
    more = (F.col("members") - listed_n).cast("bigint")
    summary = F.concat(_fmt(f"{title} (%d members):\n\n", F.col("members")), F.coalesce(F.col("body"), F.lit("")),
                       F.when(more > 0, _fmt("\n... and %d more team members\n", more)).otherwise(F.lit("")))
    return joined.select("members", listed_n.alias("listed"), more.alias("more"), summary.alias("summary"))


def department_summaries(members: DataFrame, listed: int = DEPARTMENT_LISTED) -> DataFrame:
    """A text block per department: its size, the first ``listed`` members by id, and how many more there are.

    ``members`` needs employee_id, department_name, first_name, last_name,
    job_title, performance_rating and potential_score. Spark keeps only the
    first rows of each department before it shuffles them.
    """
    first = Window.partitionBy("department_name").orderBy("employee_id")
    line = _fmt("\n• %s %s - %s\n Performance: %.1f/5, Potential: %.0f%%", F.col("first_name"), F.col("last_name"),
                F.coalesce("job_title", F.lit("Unknown")), F.col("performance_rating"), F.col("potential_score"))
    top = members.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= listed)
    lines = top.groupBy("department_name").agg(F.array_sort(F.collect_list(F.struct("_n", line.alias("line")))).alias("_lines"))
    sizes = members.groupBy("department_name").agg(F.count(F.lit(1)).alias("members"))
    shown = F.least(F.col("members"), F.lit(listed))
    more = F.col("members") - shown
    return sizes.join(lines, "department_name").select(
        "department_name", "members", shown.alias("listed"), more.alias("more"),
        F.concat(_fmt("%s Team (%d members):", F.col("department_name"), F.col("members")), F.array_join("_lines.line", ""),
                 F.when(more > 0, _fmt("\n... and %d more team members", more)).otherwise("")).alias("summary"))


def candidate_summary(candidates: DataFrame) -> DataFrame:
    """Numbered text of ranked candidates (rank, names, role, department and scores)."""
    block = F.concat(
        _fmt("%d. %s %s\n", F.col("rank"), F.col("first_name"), F.col("last_name")),
        _fmt("   Current Role: %s in %s\n", F.coalesce(F.col("job_title"), F.lit("Unknown")),
             F.coalesce(F.col("department_name"), F.lit("Unknown"))),
        _fmt("   Performance: %.1f/5, Potential: %.0f%%, Leadership: %.0f%%, Tenure: %d months\n\n",
             F.col("performance_rating"), F.col("potential_score"), F.col("leadership_readiness"),
             F.col("months_in_role")))
    agg = candidates.agg(F.count(F.lit(1)).alias("candidates"),
                         F.array_sort(F.collect_list(F.struct("rank", block.alias("b")))).alias("s"))
    return agg.select(F.col("candidates").cast("bigint"),
                      F.concat(_fmt("Top Internal Candidates (%d ranked):\n\n", F.col("candidates")),
                               F.array_join(F.transform("s", lambda x: x["b"]), "")).alias("summary"))


def profile_text(employees: DataFrame, learning: DataFrame, goals: DataFrame, latest: DataFrame) -> DataFrame:
    """Per-employee learning hours, distinct courses, mean goal achievement and a profile line."""
    learn = learning.groupBy("employee_id").agg(
        F.sum(F.col("hours_completed").cast("bigint")).alias("total_hours"),
        F.countDistinct("course_title").alias("distinct_courses"))
    goal = goals.groupBy("employee_id").agg(F.avg("achievement_percentage").alias("mean_goal_achievement"))
    joined = employees.select("employee_id", "job_title", "department_name") \
        .join(learn, "employee_id", "left").join(goal, "employee_id", "left") \
        .join(latest.select("employee_id", "latest_performance_rating"), "employee_id", "left")
    hours = F.coalesce(F.col("total_hours"), F.lit(0).cast("bigint"))
    courses = F.coalesce(F.col("distinct_courses"), F.lit(0).cast("bigint"))
    goal_text = F.when(F.col("mean_goal_achievement").isNull(), F.lit("no goals recorded")) \
        .otherwise(_fmt("mean goal achievement %.1f%%", round_half_up(F.col("mean_goal_achievement"), 1)))
    rating_text = F.when(F.col("latest_performance_rating").isNull(), F.lit("no review yet")) \
        .otherwise(_fmt("latest rating %.1f/5", F.col("latest_performance_rating")))
    text = F.concat(F.coalesce(F.col("job_title"), F.lit("Unknown role")), F.lit(" in "),
                    F.coalesce(F.col("department_name"), F.lit("Unknown")),
                    _fmt(": %d learning hours over %d distinct courses, ", hours, courses),
                    goal_text, F.lit(", "), rating_text, F.lit("."))
    return joined.select("employee_id", hours.alias("total_hours"), courses.alias("distinct_courses"),
                         "mean_goal_achievement", text.alias("profile_text"))


def stored_explanations(talent: DataFrame, replies: DataFrame) -> DataFrame:
    """Fill ``llm_response`` from stored replies and add ``reply_id``; both are NULL without a usable reply.

    Usable replies have status 'ok' and some text. The latest one of an
    employee counts, among equal times the one with the higher id.
    """
    usable = replies.where((F.col("status") == "ok") & F.col("reply").rlike(r"(?U)\S"))
    latest = latest_per_key(usable, ["employee_id"], [F.col("replied_at"), F.col("reply_id")], ["reply_id", "reply"])
    return talent.drop("llm_response").join(latest, "employee_id", "left").withColumnRenamed("reply", "llm_response")


def explain_rows(talent: DataFrame, answer: Callable[[list[str]], list[str]],
                 instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """Fill ``llm_response`` by sending each row's prompt to a language-model client.

    ``answer`` receives a batch of prompts and returns one answer per prompt;
    it runs inside the executors on Arrow batches (``mapInPandas``), so the
    table is never gathered on the driver and the client can batch its
    requests. The client itself (endpoint, credentials, retries) belongs to
    the caller.
    """
    import pandas as pd

    prompts = record_prompt(talent.drop("llm_response"), instruction)
    with_prompt = talent.drop("llm_response").join(prompts, "employee_id")
    schema = with_prompt.drop("prompt").schema.add("llm_response", "string")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf.drop(columns=["prompt"])
            out["llm_response"] = list(answer(pdf["prompt"].tolist())) if len(pdf) else []
            yield out

    return with_prompt.mapInPandas(run, schema)
