"""Rule scores and labels on the feature table, and data checks against the
rule bands the project assumes (pay increases, bonus, goals, learning).

Scores are plain column arithmetic; the optional noise of the original rules
is off, so every label is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.functions.rules import first_match

LABELS = {
    # label name: (score column, label column)
    "promotion_ready": ("career_success_score", "promotion_ready"),
    "high_flight_risk": ("flight_risk_score", "high_flight_risk"),
    "high_potential": ("potential_score", "high_potential"),
}

# Window (days) within which a review counts as the one behind a pay change,
# and within which a job start counts as a promotion.
REVIEW_MATCH_DAYS = 180
PROMOTION_MATCH_DAYS = 90

# Pay increase bands: (minimum rating, low, high), checked in order; promotion band apart.
PROMOTION_INCREASE_BAND = (0.10, 0.20)
RATING_INCREASE_BANDS = [(4.5, 0.08, 0.12), (4.0, 0.06, 0.09), (3.5, 0.04, 0.06), (3.0, 0.02, 0.04)]
LOWEST_INCREASE_BAND = (0.0, 0.02)

# Bonus (percent) and equity bands by job level: (minimum level, bonus low/high, equity low/high).
LEVEL_PAY_BANDS = [(3, 15, 30, 10000, 80000), (2, 10, 20, 0, 30000)]
LOWEST_LEVEL_PAY_BAND = (0, 15, 0, 0)


def _c(name: str) -> Column:
    return F.col(name)


def success_columns() -> list[Column]:
    """Career success score and promotion-ready label."""
    r, g, h, a = _c("latest_performance_rating"), _c("salary_growth_rate"), _c("total_learning_hours"), _c("avg_goal_achievement")
    score = (F.lit(0.4) * r / 5 + F.lit(0.25) * 10 * F.greatest(g, F.lit(0.0))
             + F.lit(0.2) * F.least(h / 100, F.lit(1.0)) + F.lit(0.15) * a / 100)
    score = F.when(r.isNotNull(), score)
    ready = F.when((score >= 0.5) & (r >= 2.5) & (_c("months_in_current_role") >= 3)
                   & (_c("performance_trend") != F.lit("Declining")), 1).otherwise(0)
    return [score.alias("career_success_score"), ready.alias("promotion_ready")]


def flight_risk_columns() -> list[Column]:
    """Rule-factor retention risk score and high-flight-risk label (a NULL test adds 0)."""
    def factor(cond: Column, weight: float) -> Column:
        return F.when(cond, F.lit(weight)).otherwise(F.lit(0.0))
    score = (factor(_c("latest_performance_rating") < 3, 0.3)
             + factor(_c("months_in_current_role") > 36, 0.25)
             + factor(_c("salary_growth_rate") < 0.02, 0.2)
             + factor(_c("total_learning_hours") < 10, 0.15)
             + factor(_c("avg_goal_achievement") < 60, 0.1))
    return [score.alias("flight_risk_score"), F.when(score > 0.5, 1).otherwise(0).alias("high_flight_risk")]


def potential_columns() -> list[Column]:
    """Potential score and high-potential label."""
    r, c, a = _c("latest_performance_rating"), _c("learning_categories_count"), _c("avg_goal_achievement")
    g, h = _c("salary_growth_rate"), _c("total_learning_hours")
    score = (F.lit(0.3) * r / 5 + F.lit(0.25) * F.least(c / 5, F.lit(1.0)) + F.lit(0.2) * a / 100
             + F.lit(0.15) * F.greatest(g * 10, F.lit(0.0)) + F.lit(0.1) * F.least(h / 50, F.lit(1.0)))
    score = F.when(r.isNotNull(), score)
    label = F.when((score >= 0.6) & (r >= 3) & (_c("performance_trend") != F.lit("Declining")), 1).otherwise(0)
    return [score.alias("potential_score"), label.alias("high_potential")]


def readiness_raw() -> Column:
    """Unclamped readiness from rating, time in role, learning, goals and growth."""
    r, m, h = _c("latest_performance_rating"), _c("months_in_current_role"), _c("total_learning_hours")
    a, g = _c("avg_goal_achievement"), _c("salary_growth_rate")
    tenure_part = F.when((m >= 12) & (m <= 36), F.lit(25.0) - F.lit(0.5) * F.abs(m - 24)).otherwise(F.lit(10.0))
    return (F.lit(30.0) * r / 5 + tenure_part + F.lit(20.0) * F.least(h / 40, F.lit(1.0))
            + F.lit(15.0) * a / 100 + F.lit(10.0) * F.greatest(g * 500, F.lit(0.0)))


def readiness_columns() -> list[Column]:
    """Promotion readiness 0-100 (NULL raw saturates to 100 as least/greatest skip NULL)."""
    return [F.greatest(F.least(readiness_raw(), F.lit(100.0)), F.lit(0.0)).alias("readiness_score")]


def success_score(master: DataFrame) -> DataFrame:
    return master.select("employee_id", *success_columns())


def flight_risk_score(master: DataFrame) -> DataFrame:
    return master.select("employee_id", *flight_risk_columns())


def potential_score(master: DataFrame) -> DataFrame:
    return master.select("employee_id", *potential_columns())


def readiness_score(master: DataFrame) -> DataFrame:
    return master.select("employee_id", *readiness_columns())


def rule_labels(master: DataFrame) -> DataFrame:
    """All rule scores and labels of the feature table in one projection."""
    return master.select("employee_id", *success_columns(), *flight_risk_columns(),
                         *potential_columns(), *readiness_columns())


def label_long(labels: DataFrame) -> DataFrame:
    """(label_name, employee_id, score, label) rows for the three classification labels.

    One ``explode`` over a three-element array: a single pass over the input.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("label_name"), F.col(score).cast("double").alias("score"),
                                 F.col(label).alias("label"))
                        for name, (score, label) in LABELS.items()])
    return labels.select("employee_id", F.explode(entries).alias("_e")).select(
        "_e.label_name", "employee_id", "_e.score", "_e.label")


def top_decile_labels(labels: DataFrame, share: float = 0.1) -> DataFrame:
    """Each label as is when it has a positive; else the top share by score marked 1.

    Per-label row and positive counts are one three-row aggregate. Labels
    with a positive pass through unchanged; a label without one is ranked
    (score descending, NULLs last, ties by employee_id) with the distributed
    exact rank of ``ordered_rank``, and its first max(1, floor(share * n))
    rows are marked, so a label's rows are never gathered in one task.
    """
    from talentscope.operators.ranking import ordered_rank

    long = label_long(labels)
    stats = {r["label_name"]: (r["n"], r["pos"] or 0) for r in long.groupBy("label_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).collect()}
    fallback = [name for name, (n, pos) in stats.items() if n > 0 and pos == 0]
    out = long.filter(~F.col("label_name").isin(fallback)) \
        .select("label_name", "employee_id", F.col("label").alias("label_value"))
    for name in fallback:
        quota = max(1, int(share * stats[name][0]))
        rows = long.filter(F.col("label_name") == F.lit(name))
        ranked = ordered_rank(rows, [F.col("score").isNull(), -F.col("score"), F.col("employee_id")], out="_rk")
        out = out.unionByName(ranked.select("label_name", "employee_id",
                                            F.when(F.col("_rk") <= quota, 1).otherwise(0).alias("label_value")))
    return out.select("label_name", "employee_id", F.col("label_value").cast("int"))


def class_distribution(labels: DataFrame) -> DataFrame:
    """Rows and share of each value of each classification label."""
    counts = label_long(labels).groupBy("label_name", "label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("label_name"))
    return counts.select("label_name", F.col("label").cast("int"), "rows",
                         (F.col("rows") / total).alias("share"))


def expected_performance(active: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest rating against the rating expected from level and tenure."""
    expected = F.least(F.lit(5.0), F.greatest(F.lit(2.0), F.lit(2.5) + F.lit(0.4) * F.col("job_level")
                                              + F.least(F.lit(0.5), F.lit(0.3) * F.col("tenure_months") / 36)))
    joined = active.select("employee_id", "job_level", "tenure_months").join(
        latest.select("employee_id", "latest_performance_rating"), "employee_id", "left")
    return joined.select("employee_id", expected.alias("expected_rating"),
                         F.col("latest_performance_rating").alias("actual_rating"),
                         (F.col("latest_performance_rating") - expected).alias("rating_gap"))


def performance_band(rating: Column) -> Column:
    return F.when(rating >= 4, F.lit("high")).when(rating >= 3.5, F.lit("good")).otherwise(F.lit("lower"))


def band_profile(learning: DataFrame, latest: DataFrame) -> DataFrame:
    """Completion status mix and mean score of learning rows per performance band."""
    joined = learning.select("employee_id", "completion_status", "score").join(
        latest.select("employee_id", "latest_performance_rating"), "employee_id")
    counts = joined.groupBy(performance_band(F.col("latest_performance_rating")).alias("band"),
                            "completion_status").agg(F.count(F.lit(1)).alias("rows"),
                                                     F.avg("score").alias("avg_score"))
    total = F.sum("rows").over(Window.partitionBy("band"))
    return counts.select("band", "completion_status", "rows", (F.col("rows") / total).alias("share"),
                         "avg_score")


def goal_band_profile(goals: DataFrame) -> DataFrame:
    """Goal status shares per achievement band."""
    a = F.col("achievement_percentage")
    band = F.when(a >= 100, F.lit("full")).when(a >= 80, F.lit("good")).otherwise(F.lit("low"))
    counts = goals.groupBy(band.alias("band"), "status").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("band"))
    return counts.select("band", "status", "rows", (F.col("rows") / total).alias("share"))


def nearest_review(pay: DataFrame, reviews: DataFrame, days: int = REVIEW_MATCH_DAYS) -> DataFrame:
    """For each pay row, the earliest review of the person within ``days`` of it.

    A range join written as an equi-join: both sides carry a time bucket of
    width ``days``; a pay row meets reviews of its own and the two adjacent
    buckets only, then the exact distance test applies. The earliest review
    (then smallest numeric review id) is picked with a combined ``min``.
    Returns comp_id, match_rating (NULL when there is no such review).
    """
    bucket = lambda d: F.floor(F.unix_date(d) / F.lit(days)).cast("bigint")
    r = reviews.filter(F.col("employee_id").isNotNull() & F.col("review_date").isNotNull()).select(
        F.col("employee_id").alias("_emp"), F.col("review_date").alias("_rdate"),
        F.col("review_id").try_cast("bigint").alias("_rid"), F.col("overall_rating").alias("_rating"),
        bucket(F.col("review_date")).alias("_bucket"))
    p = pay.select("comp_id", "employee_id", "effective_date",
                   F.explode(F.array(*[bucket(F.col("effective_date")) + F.lit(k) for k in (-1, 0, 1)])).alias("_bucket"))
    matched = p.join(r, (p["employee_id"] == r["_emp"]) & (p["_bucket"] == r["_bucket"])) \
        .filter(F.abs(F.datediff(F.col("_rdate"), F.col("effective_date"))) < days)
    best = matched.groupBy("comp_id").agg(F.min(F.struct("_rdate", "_rid", "_rating")).alias("_m"))
    return best.select("comp_id", F.col("_m._rating").alias("match_rating"), F.lit(True).alias("has_review"))


def _promotion_flag(pay: DataFrame, employees: DataFrame, days: int = PROMOTION_MATCH_DAYS) -> DataFrame:
    starts = employees.select(F.col("employee_id").alias("_emp"), "current_job_start_date")
    joined = pay.join(starts, pay["employee_id"] == starts["_emp"], "left")
    within = F.abs(F.datediff(F.col("current_job_start_date"), F.col("effective_date"))) < days
    return joined.withColumn("promotion", F.coalesce(within, F.lit(False))).drop("_emp", "current_job_start_date")


def previous_pay(pay: DataFrame) -> DataFrame:
    """Each pay row with the base salary of the person's previous row (NULL for the first).

    Rows are numbered per person by (effective_date, comp_id) with the
    distributed exact rank and matched to the row numbered one lower by an
    equi-join, so a person with a very long history is not sorted in one
    task.
    """
    from talentscope.operators.ranking import ordered_rank

    numbered = ordered_rank(pay.filter(F.col("employee_id").isNotNull()),
                            [F.col("effective_date"), F.col("comp_id")], ["employee_id"], out="_rn")
    prev = numbered.select("employee_id", (F.col("_rn") + 1).alias("_rn"), F.col("base_salary").alias("_prev"))
    return numbered.join(prev, ["employee_id", "_rn"], "left")


def pay_band_check(pay: DataFrame, reviews: DataFrame, employees: DataFrame) -> DataFrame:
    """Each pay increase against the band its nearest review rating (or promotion) implies."""
    seq = previous_pay(pay)
    changes = seq.filter((F.col("_rn") > 1) & F.col("_prev").isNotNull() & (F.col("_prev") != 0)
                         & F.col("base_salary").isNotNull())
    changes = changes.withColumn("increase", F.col("base_salary").cast("double") / F.col("_prev") - 1)
    with_rating = changes.join(nearest_review(changes, reviews), "comp_id", "left")
    flagged = _promotion_flag(with_rating, employees)
    rating, promo = F.col("match_rating"), F.col("promotion")
    low = first_match([(promo, PROMOTION_INCREASE_BAND[0])]
                      + [(rating >= t, lo) for t, lo, _ in RATING_INCREASE_BANDS], LOWEST_INCREASE_BAND[0])
    high = first_match([(promo, PROMOTION_INCREASE_BAND[1])]
                       + [(rating >= t, hi) for t, _, hi in RATING_INCREASE_BANDS], LOWEST_INCREASE_BAND[1])
    return flagged.select(
        "comp_id", "employee_id", "increase", rating.alias("rating"), promo.alias("promotion"),
        low.cast("double").alias("band_low"), high.cast("double").alias("band_high"),
        ((F.col("increase") >= low) & (F.col("increase") <= high)).alias("in_band"))


def adjustment_reason(pay: DataFrame, reviews: DataFrame, employees: DataFrame) -> DataFrame:
    """Reason of each pay change by rule, compared with the recorded reason.

    The person's first change is found with a combined ``min`` per person
    joined back (no window), so a person with very many changes is reduced
    map-side.
    """
    firsts = pay.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.min(F.struct("effective_date", "comp_id")).alias("_first")) \
        .select(F.col("_first.comp_id").alias("comp_id"), F.lit(True).alias("_is_first"))
    joined = pay.join(firsts, "comp_id", "left").join(nearest_review(pay, reviews), "comp_id", "left")
    flagged = _promotion_flag(joined, employees)
    derived = first_match([
        (F.col("_is_first").isNotNull(), "Initial Hire"),
        (F.col("promotion"), "Promotion"),
        (F.col("has_review").isNull() | (F.col("match_rating") >= 3), "Annual Review"),
    ], "Merit Increase")
    recorded = F.col("adjustment_reason")
    return flagged.select("comp_id", "employee_id", derived.alias("derived_reason"),
                          recorded.alias("recorded_reason"),
                          F.when(recorded.isNotNull(), derived == recorded).alias("agrees"))


def bonus_band_check(employees: DataFrame, pay_feats: DataFrame) -> DataFrame:
    """Current bonus target and equity against the band of the job level."""
    joined = employees.select("employee_id", "job_level").join(
        pay_feats.select("employee_id", "current_bonus_target", "current_equity_value"), "employee_id")
    lvl = F.col("job_level")
    def band(i: int, default: int) -> Column:
        return first_match([(lvl >= b[0], b[i]) for b in LEVEL_PAY_BANDS], default)
    b, e = F.col("current_bonus_target"), F.col("current_equity_value")
    b_lo, b_hi = band(1, LOWEST_LEVEL_PAY_BAND[0]), band(2, LOWEST_LEVEL_PAY_BAND[1])
    e_lo, e_hi = band(3, LOWEST_LEVEL_PAY_BAND[2]), band(4, LOWEST_LEVEL_PAY_BAND[3])
    return joined.select("employee_id", "job_level", "current_bonus_target", "current_equity_value",
                         ((b >= b_lo) & (b <= b_hi)).alias("bonus_ok"),
                         ((e >= e_lo) & (e <= e_hi)).alias("equity_ok"))


