"""Preparing the feature table for models: clean numeric matrix, outlier,
variance and drift checks, the stratified split, one-hot encoding, feature
alignment, standardisation and class balancing.

Statistics over the whole table are single aggregates (one row of a few
dozen numbers); per-feature results are produced by unpivoting that row, so
no step shuffles the matrix by feature name (which would send all values of
a feature to one task).
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.functions.hashing import HASH_RANGE, unit_hash
from talentscope.operators.features import NUMERIC_FEATURES
from talentscope.operators.ranking import hash_rank

# Categorical columns one-hot encoded, with the number of values kept for each.
ONE_HOT_CAPS = {"gender": 10, "department": 8, "location": 5, "employment_type": 3, "performance_trend": 3}
# Extra model input that is not in the feature table (filled with 0.0 when aligned).
CROSS_FUNCTIONAL_FEATURE = "is_cross_functional"

TEST_SHARE = 0.2
OUTLIER_SIGMAS = 3.0
LOW_VARIANCE_LIMIT = 0.01
DRIFT_SIGMAS = 2.0
# Oversample the minority class when it is below this share of the majority.
BALANCE_BELOW = 0.3


def clean_double(c: Column) -> Column:
    """The value as a double; NULL, NaN and infinities become 0.0.

    One comparison tells them all, as Spark orders NaN above infinity; with dozens of columns in a row, shorter code runs much faster.
    """
    d = c.cast("double")
    return F.when(F.abs(d) < float("inf"), d).otherwise(F.lit(0.0))


def numeric_matrix(master: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """employee_id plus every numeric feature as a clean double (wide form)."""
    return master.select("employee_id", *[clean_double(F.col(f)).alias(f) for f in features])


def by_position(wide: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with numbered columns, and the number of each name: names may differ in case alone or hold dots."""
    numbered = [f"_c{i}" for i in range(len(wide.columns))]
    return wide.toDF(*numbered), dict(zip(wide.columns, numbered))


def to_long(wide: DataFrame, features: Sequence[str], name: str = "feature", value: str = "value",
            ids: Sequence[str] = ("employee_id",)) -> DataFrame:
    """Unpivot feature columns into (ids..., feature, value) rows."""
    rows, at = by_position(wide)
    structs = [F.struct(F.lit(f).alias(name), F.col(at[f]).alias(value)) for f in features]
    return rows.select(*[F.col(at[i]).alias(i) for i in ids], F.explode(F.array(*structs)).alias("_r")).select(*ids, "_r.*")


def _single_row_to_rows(row_df: DataFrame, features: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns like f'{prefix}{feature}' into one row per feature."""
    structs = [F.struct(F.lit(f).alias("feature"),
                        *[F.col(f"{prefix}{f}").alias(out) for out, prefix in fields.items()])
               for f in features]
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def outlier_counts(x: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Values beyond 3 population standard deviations per feature, plus an 'ALL' total."""
    stats = x.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                  *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    counts = x.agg(*[
        F.count(F.when((F.lit(stats[f"s_{f}"] or 0.0) > 0)
                       & (F.abs(F.col(f) - F.lit(stats[f"m_{f}"])) > OUTLIER_SIGMAS * F.lit(stats[f"s_{f}"])), 1))
        .alias(f"o_{f}") for f in features])
    with_stats = counts.select("*", *[F.lit(stats[f"m_{f}"]).cast("double").alias(f"m_{f}") for f in features],
                               *[F.lit(stats[f"s_{f}"]).cast("double").alias(f"s_{f}") for f in features])
    rows = _single_row_to_rows(with_stats, features, {"mean": "m_", "std": "s_", "outliers": "o_"})
    total = rows.agg(F.sum("outliers").alias("outliers")).select(
        F.lit("ALL").alias("feature"), F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("std"), F.col("outliers").cast("bigint"))
    return rows.select("feature", "mean", "std", F.col("outliers").cast("bigint")).unionByName(total)


def low_variance(x: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Population variance per feature and whether it is at most 0.01."""
    agg = x.agg(*[F.var_pop(f).alias(f"v_{f}") for f in features])
    rows = _single_row_to_rows(agg, features, {"variance": "v_"})
    return rows.select("feature", "variance", (F.col("variance") <= LOW_VARIANCE_LIMIT).alias("low_variance"))


def stratified_split(labelled: DataFrame, label: str = "label", test_share: float = TEST_SHARE) -> DataFrame:
    """80/20 split stratified on the label, ordered by the hash of employee_id.

    Within each class the first ceil(share * n_c) rows by (hash, id) are the
    test split; if a class has fewer than two members the split is made over
    all rows with the same order. Ranks come from ``hash_rank`` (bucketed, no
    window over a whole class).
    """
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    stratify = len(sizes) > 0 and all(n >= 2 for n in sizes.values())
    if stratify:
        ranked = hash_rank(labelled, "employee_id", [label])
        limit = None
        for k, n in sizes.items():
            cond, c = F.col(label) == F.lit(k), math.ceil(test_share * n)
            limit = F.when(cond, F.lit(c)) if limit is None else limit.when(cond, F.lit(c))
    else:
        ranked = hash_rank(labelled, "employee_id")
        limit = F.lit(math.ceil(test_share * sum(sizes.values())))
    split = F.when(F.col("_rank") <= limit, F.lit("test")).otherwise(F.lit("train"))
    return ranked.select("employee_id", F.col(label).alias("label"), split.alias("split"))


def split_drift(x: DataFrame, split: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Train and test means per feature and a drift flag (gap above 2 train sigmas)."""
    joined = x.join(split.select("employee_id", "split"), "employee_id")
    tr, te = F.col("split") == "train", F.col("split") == "test"
    agg = joined.agg(*[F.avg(F.when(tr, F.col(f))).alias(f"a_{f}") for f in features],
                     *[F.avg(F.when(te, F.col(f))).alias(f"b_{f}") for f in features],
                     *[F.stddev_pop(F.when(tr, F.col(f))).alias(f"s_{f}") for f in features])
    rows = _single_row_to_rows(agg, features, {"train_mean": "a_", "test_mean": "b_", "train_std": "s_"})
    drift = F.coalesce(F.abs(F.col("train_mean") - F.col("test_mean")) > DRIFT_SIGMAS * F.col("train_std"),
                       F.lit(False))
    return rows.select("feature", "train_mean", "test_mean", "train_std", drift.alias("drift"))


def one_hot_name(column: str, value: str) -> str:
    """Column name of a one-hot indicator: spaces, '-' and '/' become '_'."""
    return re.sub(r"[ \-/]", "_", f"{column}_{value}")


def one_hot_values(master: DataFrame, caps: dict[str, int] = ONE_HOT_CAPS) -> list[tuple[str, str]]:
    """The kept (column, value) pairs in encoding order, most frequent first.

    The counting is one grouped aggregate over the unpivoted categorical
    columns; only the kept values (at most the sum of the caps) reach the
    driver, as they become column names.
    """
    from pyspark.sql.window import Window

    cols = list(caps)
    long = master.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column", "value") \
        .filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("_rk", F.row_number().over(
        Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())))
    cap = None
    for c, k in caps.items():
        cond = F.col("column") == F.lit(c)
        cap = F.when(cond, F.lit(k)) if cap is None else cap.when(cond, F.lit(k))
    kept = ranked.filter(F.col("_rk") <= cap).select("column", "value", "_rk").collect()
    order = {c: i for i, c in enumerate(cols)}
    kept = sorted(kept, key=lambda r: (order[r["column"]], r["_rk"]))
    return [(r["column"], r["value"]) for r in kept]


def one_hot_columns(values: list[tuple[str, str]]) -> list[Column]:
    """Indicator columns (1.0 when equal, else 0.0; NULL gives 0.0)."""
    return [F.when(F.col(c).cast("string") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(one_hot_name(c, v))
            for c, v in values]


def default_feature_list(values: list[tuple[str, str]]) -> list[str]:
    """Numeric features, then one-hot names, then the cross-functional flag."""
    return list(NUMERIC_FEATURES) + [one_hot_name(c, v) for c, v in values] + [CROSS_FUNCTIONAL_FEATURE]


def model_matrix(master: DataFrame, values: list[tuple[str, str]]) -> DataFrame:
    """employee_id, clean numeric features and one-hot indicators (wide)."""
    return master.select("employee_id", *[clean_double(F.col(f)).alias(f) for f in NUMERIC_FEATURES],
                         *one_hot_columns(values))


def align(wide: DataFrame, names: Sequence[str], keep: Sequence[str] = ("employee_id",)) -> DataFrame:
    """Columns of ``names`` in that order; missing ones 0.0, extras dropped."""
    rows, at = by_position(wide)
    cols = [(clean_double(F.col(at[n])) if n in at else F.lit(0.0)).alias(n) for n in names]
    return rows.select(*[F.col(at[k]).alias(k) for k in keep], *cols)


def align_long(aligned: DataFrame, names: Sequence[str]) -> DataFrame:
    """(employee_id, position, feature, value) rows of an aligned matrix."""
    rows, at = by_position(aligned)
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("feature"), F.col(at[n]).alias("value"))
               for i, n in enumerate(names)]
    return rows.select(F.col(at["employee_id"]).alias("employee_id"), F.explode(F.array(*structs)).alias("_r")).select(
        "employee_id", "_r.position", "_r.feature", "_r.value")


def standardise(x: DataFrame, split: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """z-scores with the train split's mean and population standard deviation (long form)."""
    train = x.join(split.filter(F.col("split") == "train").select("employee_id"), "employee_id", "left_semi")
    stats = train.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                      *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    cols = []
    for f in features:
        m, s = stats[f"m_{f}"] or 0.0, stats[f"s_{f}"] or 0.0
        cols.append((F.lit(0.0) if s == 0 else (F.col(f) - F.lit(m)) / F.lit(s)).alias(f))
    return to_long(x.select("employee_id", *cols), features, "feature", "z")


def oversample(train: DataFrame, label: str = "label", below: float = BALANCE_BELOW,
               sizes: dict | None = None) -> tuple[DataFrame, str]:
    """Balance a training split by replicating minority rows; returns (rows, method).

    Only when the minority class is below ``below`` times the majority: each
    minority row is repeated floor(r) or floor(r)+1 times (r = majority /
    minority, the extra copy decided by the row's key hash), so the result is
    deterministic and needs no sampling. Replicas carry ``_copy`` > 0.
    ``sizes`` (class -> rows) may be passed when already known.
    """
    if sizes is None:
        sizes = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    base = train.withColumn("_copy", F.lit(0))
    if len(sizes) < 2:
        return base, "none"
    (minor, n_min), (_, n_max) = sorted(sizes.items(), key=lambda kv: kv[1])[0], \
        sorted(sizes.items(), key=lambda kv: kv[1])[-1]
    if n_min >= below * n_max:
        return base, "none"
    ratio = n_max / n_min
    whole, frac = int(math.floor(ratio)), ratio - math.floor(ratio)
    extra = F.when(unit_hash(F.col("employee_id"), ":oversample") < F.lit(int(frac * HASH_RANGE)), 1).otherwise(0)
    copies = F.lit(whole) + extra
    minority = train.filter(F.col(label) == F.lit(minor)).withColumn("_n", copies) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n") \
        .filter(F.col("_copy") >= 1)
    replicas = minority.filter(F.col("_copy") > 1).withColumn("_copy", F.col("_copy") - 1)
    return base.unionByName(replicas), "oversample"
