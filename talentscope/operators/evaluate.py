"""Model and score evaluation: threshold sweep, AUC, classification and
regression metrics. All are aggregations; nothing is collected row-wise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SWEEP_FIRST, SWEEP_LAST = 10, 89  # thresholds k/100 for k = 10..89
AUC_BUCKETS = 64


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def threshold_bin(p: Column) -> Column:
    """Largest k in [9, 89] with p >= k/100 (9 meaning below every threshold).

    floor(100 p) is corrected by one step either way so that the result
    agrees with the direct double comparison p >= k/100.
    """
    k0 = F.floor(p * 100).cast("int")
    k = F.when(p >= (k0 + 1) / F.lit(100.0), k0 + 1).when(p < k0 / F.lit(100.0), k0 - 1).otherwise(k0)
    return F.least(F.greatest(k, F.lit(SWEEP_FIRST - 1)), F.lit(SWEEP_LAST))


def threshold_sweep(scored: DataFrame, label: str = "y", score: str = "p") -> DataFrame:
    """Precision, recall and F1 at thresholds 0.10 .. 0.89, best F1 flagged.

    Each row falls in the bin of the highest threshold it reaches; counts per
    (bin, label) form a table of at most 162 rows, and cumulative sums over
    it give the confusion counts at every threshold in one pass.
    """
    y = F.col(label)
    p = F.coalesce(F.col(score).cast("double"), F.lit(0.0))
    bins = scored.groupBy(threshold_bin(p).alias("k")).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).alias("pos"), F.sum(F.when(y == 1, 0).otherwise(1)).alias("neg"))
    spark = scored.sparkSession
    ks = spark.range(SWEEP_FIRST - 1, SWEEP_LAST + 1).select(F.col("id").cast("int").alias("k"))
    # Both tables below hold at most 81 rows: the windows without a
    # partition run on that small table only.
    w = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = ks.join(bins, "k", "left").fillna(0, ["pos", "neg"]) \
        .withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w)) \
        .withColumn("P", F.sum("pos").over(everything)).filter(F.col("k") >= SWEEP_FIRST)
    prec = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _safe_div(F.col("tp"), F.col("P"))
    out = cum.select((F.col("k") / F.lit(100.0)).alias("threshold"), prec.alias("precision"), rec.alias("recall"))
    out = out.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))
    best = Window.orderBy(F.col("f1").desc(), F.col("threshold").asc())
    return out.withColumn("best", F.row_number().over(best) == 1)


def auc(scored: DataFrame, label: str = "y", score: str = "p", groups: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties 1/2.

    Scores are grouped by value (pos / neg counts per distinct score); the
    negatives below each score come from bucket offsets plus a running sum
    inside the bucket, with bucket edges from approximate quantiles, so no
    single task sorts all scores. Returns groups + auc (NULL when a class is
    missing).
    """
    caller_groups = list(groups)
    groups = caller_groups or ["_all"]
    if not caller_groups:
        scored = scored.withColumn("_all", F.lit(1))
    y, p = F.col(label), F.col(score).cast("double")
    per_value = scored.groupBy(*groups, p.alias("_p")).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).alias("_pos"), F.sum(F.when(y == 1, 0).otherwise(1)).alias("_neg"))
    edges = per_value.groupBy(*groups).agg(
        F.percentile_approx("_p", [i / AUC_BUCKETS for i in range(1, AUC_BUCKETS)], 1000).alias("_edges"))
    bucketed = per_value.join(edges, groups, "left")
    bucketed = bucketed.withColumn("_b", F.size(F.filter("_edges", lambda e: e < F.col("_p")))).drop("_edges")
    per_bucket = bucketed.groupBy(*groups, "_b").agg(F.sum("_neg").alias("_bneg"))
    w_off = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bneg").over(w_off), F.lit(0))).drop("_bneg")
    w_in = Window.partitionBy(*groups, "_b").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(offsets, [*groups, "_b"]) \
        .withColumn("_below", F.col("_off") + F.coalesce(F.sum("_neg").over(w_in), F.lit(0)))
    agg = ranked.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_num"),
        F.sum("_pos").alias("_np"), F.sum("_neg").alias("_nn"))
    value = F.when((F.col("_np") > 0) & (F.col("_nn") > 0), F.col("_num") / (F.col("_np") * F.col("_nn")))
    return agg.select(*caller_groups, value.alias("auc"))


def classification_metrics(scored: DataFrame, label: str = "y", score: str = "p", threshold: float = 0.5) -> DataFrame:
    """AUC, accuracy, precision, recall and F1 of a score against a 0/1 label (one row)."""
    y = F.col(label)
    p = F.coalesce(F.col(score).cast("double"), F.lit(0.0))
    pred = p >= threshold
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(pred & (y == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when(pred & (y != 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred & (y == 1), 1).otherwise(0)).alias("fn"),
        F.sum(F.when(~pred & (y != 1), 1).otherwise(0)).alias("tn"))
    a = auc(scored.select(y.alias("y"), p.alias("p"), F.lit(1).alias("_one")), groups=["_one"])
    prec = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.withColumn("_one", F.lit(1)).join(a, "_one", "left").select(
        "auc", _safe_div(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        prec.alias("precision"), rec.alias("recall"))
    return out.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                          F.col("precision") + F.col("recall")))


def regression_metrics(pairs: DataFrame, target: str = "y", prediction: str = "q") -> DataFrame:
    """RMSE, R squared (NULL when the target is constant), MAE and pair count."""
    y, q = F.col(target).cast("double"), F.col(prediction).cast("double")
    agg = pairs.agg(F.count(F.lit(1)).alias("rows"), F.avg((q - y) * (q - y)).alias("_mse"),
                    F.avg(F.abs(q - y)).alias("mae"), F.var_pop(y).alias("_var"))
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var"))
    return agg.select(F.sqrt("_mse").alias("rmse"), r2.alias("r2"), "mae", "rows")
