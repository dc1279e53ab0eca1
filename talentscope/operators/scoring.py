"""Scoring the whole workforce: adjusted scores, talent score and category,
the published talent table and the review lists drawn from it.

Everything is column arithmetic over one row per employee; top-N lists use
bounded sorts (``orderBy().limit(n)`` with n at most 60).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.functions.rules import clamp, first_match, round_half_up

# Talent categories, checked in this order (boundaries inclusive).
READY_FOR_PROMOTION = "Ready for Promotion"
HIGH_POTENTIAL = "High Potential"
STEADY_PERFORMER = "Steady Performer"
TOP_PERFORMER = "Top Performer"
DEVELOPING = "Developing"
NEEDS_DEVELOPMENT = "Needs Development"

TALENT_COLUMNS = ["employee_id", "name", "department", "department_name", "current_level",
                  "performance_rating", "engagement_score", "potential_score", "leadership_readiness",
                  "months_in_role", "flight_risk", "talent_category", "talent_score",
                  "high_potential_score", "promotion_readiness", "ml_model_used", "llm_response"]


def scoring_inputs(master: DataFrame) -> DataFrame:
    """Feature rows with the enriched metrics and the rule base scores, by projection only.

    Everything the adjusted scores, the talent table and the role rules read
    is a function of one feature-table row (the enriched metrics come from the
    same latest rating, 3.5 when there is none), so no join is needed.
    """
    from talentscope.operators import features, labels

    r = F.coalesce(F.col("latest_performance_rating"), F.lit(features.ENRICHED_DEFAULT_RATING))
    metrics = features.rating_metrics(r)
    return master.select(
        "*",
        r.alias("performance_rating"),
        F.coalesce(F.col("latest_competency_rating"), F.lit(features.ENRICHED_DEFAULT_RATING)).alias("competency_rating"),
        F.col("job_level").alias("current_level"),
        F.col("months_in_current_role").alias("months_in_role"),
        *[metrics[n].alias(n) for n in ("engagement_score", "potential_score", "leadership_readiness", "flight_risk")],
        metrics["performance_trend"].alias("rating_trend"),
        *[c.alias("base_" + n) for c, n in [
            (labels.potential_columns()[0], "potential"), (labels.readiness_columns()[0], "readiness"),
            (labels.flight_risk_columns()[0], "risk")]],
        labels.readiness_columns()[0],
    )


def adjusted_scores(inputs: DataFrame) -> DataFrame:
    """Normalise base scores and adjust readiness and risk.

    ``inputs`` carries base_potential (0-1, capped at 1; 0.5 if NULL), base_readiness
    (0-100; a value <= 1 is read as a share) and base_risk (clamped to 0-1),
    with performance_rating, engagement_score, months_in_current_role,
    tenure_months and total_learning_hours. Adds potential_probability,
    readiness_adjusted and risk_adjusted.
    """
    p_raw, b_raw, k_raw = F.col("base_potential"), F.col("base_readiness"), F.col("base_risk")
    p = F.when(p_raw.isNull(), 0.5).otherwise(F.least(F.lit(1.0), p_raw))
    b = F.when(b_raw <= 1, b_raw * 100).otherwise(b_raw)
    k = clamp(k_raw, 0.0, 1.0)
    r, e, m = F.col("performance_rating"), F.col("engagement_score"), F.col("months_in_current_role")
    t = F.when(F.col("tenure_months") == 0, F.lit(12)).otherwise(F.col("tenure_months"))
    h = F.col("total_learning_hours")
    step = F.when(m < 12, -5).when(m < 24, 5).when(m < 36, 3).otherwise(-3)
    readiness = clamp(b + 8 * (r - 3) + F.least(F.lit(10.0), h / 5) + step, 35.0, 95.0)
    tenure_term = F.when(t < 6, 10).when(t > 60, 8).otherwise(0)
    risk = clamp(k + (0.25 * (100 - e) + F.greatest(F.lit(0.0), 8 * (3 - r)) + tenure_term) / 100, 0.0, 0.85)
    return inputs.select("*", p.alias("potential_probability"), readiness.alias("readiness_adjusted"),
                         risk.alias("risk_adjusted"))


def talent_score(p: Column, a: Column, k: Column, r: Column, e: Column) -> Column:
    return clamp(35 * p + 30 * a / 100 + 25 * (1 - k) + 5 * (r - 3) + 0.15 * (e - 70), 30.0, 100.0)


def talent_category(p: Column, a: Column, r: Column, e: Column) -> Column:
    return first_match([
        ((a >= 80) & (p >= 0.75), READY_FOR_PROMOTION),
        ((p >= 0.75) & (a >= 70), HIGH_POTENTIAL),
        (a >= 75, STEADY_PERFORMER),
        ((r >= 4) & (e >= 80), TOP_PERFORMER),
        (r >= 3.5, DEVELOPING),
    ], NEEDS_DEVELOPMENT)


def talent_scores(adjusted: DataFrame) -> DataFrame:
    """Adds talent_score and first-match talent_category."""
    p, a, k = F.col("potential_probability"), F.col("readiness_adjusted"), F.col("risk_adjusted")
    r, e = F.col("performance_rating"), F.col("engagement_score")
    return adjusted.select("*", talent_score(p, a, k, r, e).alias("talent_score"),
                           talent_category(p, a, r, e).alias("talent_category"))


def talent_table(scored: DataFrame, ml_model_used: bool = False) -> DataFrame:
    """The published talent table from scored feature rows (names are the employees' pseudonyms)."""
    from talentscope.operators.conform import first_name, last_name

    eid, dept_text = F.col("employee_id"), F.col("department")
    dept = F.when(dept_text.rlike("^[0-9]+$"), dept_text.try_cast("bigint"))
    return scored.select(
        "employee_id",
        F.concat_ws(" ", first_name(eid), last_name(eid)).alias("name"),
        F.coalesce(dept, F.lit(0).cast("bigint")).alias("department"),
        "department_name", "current_level", "performance_rating", "engagement_score", "potential_score",
        "leadership_readiness", "months_in_role",
        (F.col("risk_adjusted") * 100).alias("flight_risk"),
        "talent_category",
        round_half_up(F.col("talent_score"), 1).alias("talent_score"),
        round_half_up(F.col("potential_probability") * 100, 1).alias("high_potential_score"),
        round_half_up(F.col("readiness_adjusted"), 1).alias("promotion_readiness"),
        F.lit("Yes" if ml_model_used else "No").alias("ml_model_used"),
        F.lit(None).cast("string").alias("llm_response"),
    )


def talent_summary(scores: DataFrame) -> DataFrame:
    """Head-count and score range per talent category."""
    return scores.groupBy("talent_category").agg(
        F.count(F.lit(1)).alias("employees"), F.min("talent_score").alias("min_score"),
        F.max("talent_score").alias("max_score"), F.avg("talent_score").alias("avg_score"))


def risk_display(talent: DataFrame) -> DataFrame:
    """Display risk that stays informative when the stored risks are flat.

    The flatness test needs two global figures (min and max risk); they are
    computed as one aggregate row and applied as literals.
    """
    stats = talent.agg(F.min("flight_risk").alias("lo"), F.max("flight_risk").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    flat = lo is not None and (lo == hi or hi < 5)
    risk = F.col("flight_risk")
    if flat:
        floor = 0.3 * (100 - F.col("engagement_score")) + F.when(F.col("performance_rating") < 3.5, 15.0).otherwise(0.0)
        display = F.greatest(risk, floor)
    else:
        display = risk
    return talent.select("employee_id", "flight_risk", display.alias("display_risk"))


def ranked_top(df: DataFrame, n: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first n rows by ``order`` with rank 1..n (bounded sort, n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("rank", *columns)


def top_talent(scores: DataFrame, n: int = 10) -> DataFrame:
    """The n employees with the highest talent score."""
    return ranked_top(scores, n, [F.col("talent_score").desc(), F.col("employee_id").asc()],
                      ["employee_id", "talent_score", "talent_category"])


def meets_promotion_bars() -> Column:
    """Whether a scored employee reaches the potential, leadership, rating and tenure that a promotion asks for."""
    return ((F.col("potential_score") >= 70) & (F.col("leadership_readiness") >= 60)
            & (F.col("performance_rating") >= 3.5) & (F.col("months_in_role") >= 12))


def candidate_shortlist(enriched: DataFrame, n: int = 15) -> DataFrame:
    """The strongest promotion candidates meeting the potential, leadership, rating and tenure bars."""
    return ranked_top(enriched.filter(meets_promotion_bars()), n, [F.col("potential_score").desc(), F.col("performance_rating").desc(),
                                    F.col("employee_id").asc()],
                      ["employee_id", "potential_score", "performance_rating"])


def stratified_pool(enriched_active: DataFrame, pool: int = 60, departments: int = 15) -> DataFrame:
    """A review pool spread over the largest departments, half by rating, half by engagement.

    Department sizes are one grouped count; the kept departments (at most
    ``departments`` rows) fix the per-department quota. Picks per department
    use ``row_number() <= quota`` windows, which Spark limits per task before
    the shuffle, so a very large department sends only its top rows.
    """
    sizes = enriched_active.groupBy("department_name").agg(F.count(F.lit(1)).alias("_size"))
    kept = sizes.orderBy(F.col("_size").desc(), F.col("department_name").asc()).limit(departments)
    k = kept.count()
    if k == 0:
        return enriched_active.select("employee_id", "department_name", F.lit("fill").alias("reason")).limit(0)
    quota = max(2, pool // k)
    by_rating, by_engagement = quota // 2, quota - quota // 2
    members = enriched_active.join(kept.select("department_name"), "department_name", "left_semi")
    w1 = Window.partitionBy("department_name").orderBy(F.col("performance_rating").desc(),
                                                       F.col("potential_score").desc(), F.col("employee_id").asc())
    first = members.withColumn("_rn", F.row_number().over(w1)).filter(F.col("_rn") <= by_rating) \
        .select("employee_id", "department_name", F.lit("rating").alias("reason"))
    rest = members.join(first.select("employee_id"), "employee_id", "left_anti")
    w2 = Window.partitionBy("department_name").orderBy(F.col("engagement_score").desc(),
                                                       F.col("performance_rating").desc(), F.col("employee_id").asc())
    second = rest.withColumn("_rn", F.row_number().over(w2)).filter(F.col("_rn") <= by_engagement) \
        .select("employee_id", "department_name", F.lit("engagement").alias("reason"))
    picked = first.unionByName(second)
    fill = enriched_active.join(picked.select("employee_id"), "employee_id", "left_anti") \
        .orderBy(F.col("performance_rating").desc(), F.col("employee_id").asc()).limit(pool) \
        .select("employee_id", "department_name", F.lit("fill").alias("reason"),
                F.lit(1).alias("_prio"), F.col("performance_rating").alias("_r"))
    ordered = picked.select("*", F.lit(0).alias("_prio"), F.lit(None).cast("double").alias("_r")).unionByName(fill)
    return ordered.orderBy("_prio", F.col("_r").desc(), "employee_id").limit(pool) \
        .select("employee_id", "department_name", "reason")
