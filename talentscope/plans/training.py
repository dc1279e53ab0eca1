"""Training stage: model inputs, validation, four models, evaluation and scoring.

The feature table is computed once per job and checkpointed into the shared
checkpoint folder (``spark.checkpoint.dir``), so the several passes of
validation and training read stored rows instead of re-deriving features
from the feeds.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import evaluate, explain, labels, models, prep
from talentscope.operators.features import NUMERIC_FEATURES
from talentscope.operators.ranking import hash_rank
from talentscope.plans.common import Workforce
from talentscope.session import checkpoint_root, ship_library, warehouse_dir
from talentscope.sources import tables
from talentscope.sources.feeds import data_version

CLASS_LABELS = list(labels.LABELS)


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the models fitted on one data folder as it is now, under the warehouse (shared storage on a cluster)."""
    return os.path.join(warehouse_dir(spark), "talentscope", "models", data_version(spark, data_dir))


class TrainingData:
    """Feature table, labels, encodings and splits of one data folder, built once."""

    def __init__(self, spark: SparkSession, data_dir: str, master: DataFrame | None = None):
        self.spark = spark
        self.workforce = Workforce(spark, data_dir)
        self._stored_master = master
        checkpoint_root(spark)
        ship_library(spark)

    @cached_property
    def master(self) -> DataFrame:
        """The stored feature table, or the copy that was given."""
        return self.workforce.master if self._stored_master is None else self._stored_master

    @cached_property
    def rule_labels(self) -> DataFrame:
        return labels.rule_labels(self.master)

    @cached_property
    def top_decile(self) -> DataFrame:
        return labels.top_decile_labels(self.rule_labels).checkpoint()

    def labelled(self, label_name: str) -> DataFrame:
        return self.top_decile.filter(F.col("label_name") == F.lit(label_name)) \
            .select("employee_id", F.col("label_value").alias("label"))

    def split(self, label_name: str) -> DataFrame:
        return prep.stratified_split(self.labelled(label_name))

    @cached_property
    def x(self) -> DataFrame:
        return prep.numeric_matrix(self.master)

    @cached_property
    def one_hot(self) -> list[tuple[str, str]]:
        return prep.one_hot_values(self.master)

    @cached_property
    def feature_list(self) -> list[str]:
        return prep.default_feature_list(self.one_hot)

    @cached_property
    def matrix(self) -> DataFrame:
        return prep.align(prep.model_matrix(self.master, self.one_hot), self.feature_list)

    @property
    def readiness(self) -> DataFrame:
        """The readiness score as a label."""
        return labels.readiness_score(self.master).select("employee_id", F.col("readiness_score").alias("label"))

    def readiness_split(self) -> DataFrame:
        """Unstratified 80/20 split by the hash order of employee_id."""
        ids = self.master.select("employee_id", F.lit(0).alias("label"))
        return prep.stratified_split(ids).select("employee_id", "split")


# ------------------------------------------------------------------ preparation

def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 numeric features as clean doubles, one row per employee and feature."""
    x = prep.numeric_matrix(Workforce(spark, data_dir).master)
    return prep.to_long(x, NUMERIC_FEATURES)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond three standard deviations per feature and in total (two passes over a checkpointed matrix)."""
    checkpoint_root(spark)
    return prep.outlier_counts(prep.numeric_matrix(Workforce(spark, data_dir).master).checkpoint())


def low_variance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance per feature and the low-variance flag."""
    return prep.low_variance(prep.numeric_matrix(Workforce(spark, data_dir).master))


def stratified_split(spark: SparkSession, data_dir: str, label_name: str = "promotion_ready") -> DataFrame:
    """80/20 train/test split stratified on one label."""
    return TrainingData(spark, data_dir).split(label_name)


def split_drift(spark: SparkSession, data_dir: str, label_name: str = "promotion_ready") -> DataFrame:
    """Features whose mean differs strongly between train and test."""
    td = TrainingData(spark, data_dir)
    return prep.split_drift(td.x, td.split(label_name))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot indicators of the capped categorical values, one row per employee and column."""
    master = Workforce(spark, data_dir).master
    values = prep.one_hot_values(master)
    wide = master.select("employee_id", *prep.one_hot_columns(values))
    return prep.to_long(wide, [prep.one_hot_name(c, v) for c, v in values], "column_name", "value")


def align_features(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Feature values in the order of a model's input list (missing features 0.0)."""
    master = Workforce(spark, data_dir).master
    values = prep.one_hot_values(master)
    names = names or prep.default_feature_list(values)
    aligned = prep.align(prep.model_matrix(master, values), names)
    return prep.align_long(aligned, names)


def standardise_features(spark: SparkSession, data_dir: str, label_name: str = "promotion_ready") -> DataFrame:
    """z-scores with the train split's statistics."""
    td = TrainingData(spark, data_dir)
    return prep.standardise(td.x, td.split(label_name))


def validate_training_data(spark: SparkSession, data_dir: str, td: TrainingData | None = None) -> DataFrame:
    """Validation gate per label: balance, outliers, low variance, drift, trainability."""
    td = td or TrainingData(spark, data_dir)
    outlier_total = prep.outlier_counts(td.x).filter(F.col("feature") == "ALL").first()["outliers"]
    low = prep.low_variance(td.x).filter(F.col("low_variance")).count()
    rows = []
    for name in CLASS_LABELS:
        split = td.split(name).checkpoint()
        stats = split.agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("pos"),
                          F.countDistinct(F.when(F.col("split") == "train", F.col("label"))).alias("train_classes")).first()
        drifting = prep.split_drift(td.x, split).filter(F.col("drift")).count()
        rows.append((name, stats["rows"], int(stats["pos"] or 0), int(outlier_total or 0), low, drifting,
                     stats["train_classes"] >= 2))
    return spark.createDataFrame(rows, "label_name string, rows bigint, positives bigint, outlier_total bigint, "
                                       "low_variance bigint, drifting bigint, trainable boolean")


def require_trainable(report: DataFrame, label_name: str) -> None:
    """Stop with TrainingRefused when the validation report marks a label untrainable."""
    row = report.filter(F.col("label_name") == F.lit(label_name)).first()
    if row is None or not row["trainable"]:
        raise models.TrainingRefused(f"{label_name}: a class is missing from the training split")


# ------------------------------------------------------------------ evaluation

def _success_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    master = Workforce(spark, data_dir).master
    return labels.success_score(master).select(F.col("promotion_ready").alias("y"),
                                               F.col("career_success_score").alias("p"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the success score at thresholds 0.10-0.89."""
    return evaluate.threshold_sweep(_success_scored(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy, precision, recall, F1 of the success score against its label."""
    checkpoint_root(spark)
    return evaluate.classification_metrics(_success_scored(spark, data_dir).checkpoint())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, R squared and MAE of adjusted readiness against the readiness score."""
    from talentscope.plans.scoring import adjusted_scores
    w = Workforce(spark, data_dir)
    target = labels.readiness_score(w.master)
    pairs = target.join(adjusted_scores(spark, data_dir), "employee_id")
    return evaluate.regression_metrics(pairs, "readiness_score", "readiness_adjusted")


# ------------------------------------------------------------------ training

def _train_label(td: TrainingData, label_name: str, model_dir: str, kind: str | None = None,
                 **params) -> models.TrainingResult:
    name, default_kind = models.CLASSIFIER_FOR_LABEL[label_name]
    result = models.train_classifier(name, kind or default_kind, td.matrix, td.feature_list, td.one_hot,
                                     td.split(label_name), **params)
    models.save_bundle(td.spark, result.bundle, os.path.join(model_dir, name))
    return result


def _train_readiness(td: TrainingData, model_dir: str, **params) -> models.TrainingResult:
    result = models.train_regressor(models.READINESS_MODEL, td.matrix, td.feature_list, td.one_hot, td.readiness,
                                    td.readiness_split(), **params)
    models.save_bundle(td.spark, result.bundle, os.path.join(model_dir, models.READINESS_MODEL))
    return result


def _classifier_rows(result: models.TrainingResult) -> DataFrame:
    return result.test_predictions.select("employee_id", "label", F.col("score").alias("probability"))


def train_success_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the career-success classifier; test employees with probabilities."""
    td = TrainingData(spark, data_dir)
    return _classifier_rows(_train_label(td, "promotion_ready", model_dir or default_model_dir(spark, data_dir)))


def train_retention_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the retention-risk classifier; test employees with probabilities."""
    td = TrainingData(spark, data_dir)
    return _classifier_rows(_train_label(td, "high_flight_risk", model_dir or default_model_dir(spark, data_dir)))


def train_potential_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the high-potential classifier; test employees with probabilities."""
    td = TrainingData(spark, data_dir)
    return _classifier_rows(_train_label(td, "high_potential", model_dir or default_model_dir(spark, data_dir)))


def train_readiness_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the readiness regressor; test employees with actual and predicted readiness."""
    td = TrainingData(spark, data_dir)
    return _train_readiness(td, model_dir or default_model_dir(spark, data_dir)).test_predictions


def train_all_models(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                     schema: str = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Features, labels, validation, four models trained, evaluated and saved; one metric row per model."""
    model_dir = model_dir or default_model_dir(spark, data_dir)
    stored = tables.write_table(Workforce(spark, data_dir).master, "master_features", schema, key="employee_id")
    td = TrainingData(spark, data_dir, master=stored)
    report = validate_training_data(spark, data_dir, td)
    for label_name in CLASS_LABELS:
        require_trainable(report, label_name)
    # Shared inputs are built once here; the four fits then run side by side
    # (each is a chain of small Spark jobs, bound by job latency, not cores).
    td.top_decile, td.matrix, td.feature_list
    tasks = [lambda name=name: _train_label(td, name, model_dir) for name in CLASS_LABELS]
    tasks.append(lambda: _train_readiness(td, model_dir))
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        results = [f.result() for f in [pool.submit(t) for t in tasks]]
    rows = [(r.name, r.metric, r.value, r.rows_train, r.rows_test) for r in results]
    return spark.createDataFrame(rows, "model string, metric string, value double, rows_train bigint, rows_test bigint")


def _bundles(td: TrainingData, model_dir: str, names: list[str], train_missing: bool = True) -> list[models.ModelBundle]:
    """Saved models by name; absent ones are trained side by side on the same training data, or raise ModelNotFound."""
    labels_of = {name: label for label, (name, _) in models.CLASSIFIER_FOR_LABEL.items()}

    def saved(name: str) -> models.ModelBundle | None:
        try:
            return models.load_bundle(td.spark, os.path.join(model_dir, name))
        except models.ModelNotFound:
            if not train_missing:
                raise
            return None

    found = {name: saved(name) for name in names}
    missing = [name for name in names if found[name] is None]
    if missing:
        td.top_decile, td.matrix, td.feature_list  # shared inputs are built once, before the fits start
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            fits = {name: pool.submit(_train_readiness, td, model_dir) if name == models.READINESS_MODEL else
                    pool.submit(_train_label, td, labels_of[name], model_dir) for name in missing}
            found.update({name: fit.result().bundle for name, fit in fits.items()})
    return [found[name] for name in names]


def score_workforce(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                    train_missing: bool = True, td: TrainingData | None = None) -> DataFrame:
    """Score every active employee with the saved potential, readiness and retention models.

    With ``train_missing`` absent models are trained first; otherwise a
    missing model raises ModelNotFound.
    """
    model_dir = model_dir or default_model_dir(spark, data_dir)
    td = td or TrainingData(spark, data_dir)
    columns = {"high_potential": "potential_probability", models.READINESS_MODEL: "readiness_predicted",
               "retention": "retention_probability"}
    return _scores(td, dict(zip(columns.values(), _bundles(td, model_dir, list(columns), train_missing))))


def _for_both_kinds_of_role(inputs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Model inputs of each employee for a role in the own department and for one elsewhere."""
    flag = prep.CROSS_FUNCTIONAL_FEATURE
    rows = inputs.withColumn(flag, F.explode(F.array(F.lit(False), F.lit(True))))
    return rows.withColumn(models.safe_names(len(features))[list(features).index(flag)], F.col(flag).cast("double")) if flag in features else rows


def _scores(td: TrainingData, bundles: dict[str, models.ModelBundle], by_kind_of_role: bool = False) -> DataFrame:
    """One score column per model; models with the same inputs score the same rows one after another, without a join.

    With ``by_kind_of_role`` an employee has two rows, told apart by ``is_cross_functional``.
    """
    keys = ["employee_id", *[prep.CROSS_FUNCTIONAL_FEATURE] * by_kind_of_role]
    sharing: dict = {}
    for column, bundle in bundles.items():
        sharing.setdefault((tuple(bundle.features), tuple(bundle.one_hot)), {})[column] = bundle
    parts = []
    for group in sharing.values():
        first = next(iter(group.values()))
        rows = first.inputs(td.master)
        if by_kind_of_role:
            rows = _for_both_kinds_of_role(rows, first.features)
        for column, bundle in group.items():
            rows = bundle.score_inputs(rows, rows.columns).withColumnRenamed("score", column)
        parts.append(rows.select(*keys, *group))
    return reduce(lambda a, b: a.join(b, keys), parts).select(*keys, *bundles)


def compare_models(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = ("gbt", "rf", "logistic"),
                   folds: int = 5, parallelism: int = 8) -> DataFrame:
    """Cross-validated AUC of each candidate model kind per label; the best is chosen.

    Folds are stratified: within each class of the train split rows are
    numbered by the hash order of employee_id (bucketed rank) and dealt to
    folds in turn. ``parallelism`` fits run side by side; each reads the stored
    rows, and nothing is fitted beyond what the folds are judged by.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    td = TrainingData(spark, data_dir)
    data_by_label = {}
    for label_name in CLASS_LABELS:
        split = td.split(label_name).filter(F.col("split") == "train")
        folded = hash_rank(split, "employee_id", ["label"]).withColumn(
            "fold", (F.col("_rank") % folds).cast("int")).drop("_rank", "split")
        data = models.positional(td.matrix.join(folded, "employee_id"), td.feature_list,
                                 ["employee_id", "label", "fold"]).withColumn("label", F.col("label").cast("double"))
        data_by_label[label_name] = data = models.right_sized(data).checkpoint()
        if data.select("fold").distinct().count() < folds:
            raise ValueError(f"{label_name}: too few train rows for {folds} folds")

    def held_out_auc(label_name: str, kind: str, k: int) -> float:
        data = data_by_label[label_name]
        model = models.fit(data.where(F.col("fold") != k), len(td.feature_list), kind)
        return BinaryClassificationEvaluator().evaluate(model.transform(data.where(F.col("fold") == k)))

    # Each fit is a chain of small jobs.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = {(label_name, kind): [pool.submit(held_out_auc, label_name, kind, k) for k in range(folds)]
                for label_name in CLASS_LABELS for kind in kinds}
        rows = [(*job, sum(f.result() for f in found) / folds) for job, found in fits.items()]
    df = spark.createDataFrame(rows, "label_name string, candidate string, cv_auc double")
    from pyspark.sql.window import Window
    best = Window.partitionBy("label_name").orderBy(F.col("cv_auc").desc(), F.col("candidate").asc())
    return df.withColumn("chosen", F.row_number().over(best) == 1)


def recursive_feature_elimination(spark: SparkSession, data_dir: str, keep_share: float = 0.8,
                                  minimum: int = 10, label_name: str = "promotion_ready") -> DataFrame:
    """Drop the least important feature one at a time, refitting each round.

    A boosted-tree classifier is fitted on the train split; the feature with
    the lowest importance (ties: last in order) is dropped, until
    max(minimum, int(keep_share * n)) remain. One row per round.
    """
    td = TrainingData(spark, data_dir)
    names = list(td.feature_list)
    target_count = max(minimum, int(keep_share * len(names)))
    split = td.split(label_name).filter(F.col("split") == "train")
    base = models.right_sized(td.matrix.join(split.select("employee_id", "label"), "employee_id")
                              .withColumn("label", F.col("label").cast("double"))).checkpoint()
    rows, round_no = [], 0
    while len(names) > target_count:
        round_no += 1
        data = models.positional(base, names, ["employee_id", "label"])
        model = models.fit(data, len(names), "gbt", maxIter=20)
        imp = model.stages[-1].featureImportances.toArray()
        idx = min(range(len(names)), key=lambda i: (imp[i], -i))
        rows.append((round_no, names[idx], float(imp[idx]), len(names) - 1))
        names.pop(idx)
    return spark.createDataFrame(rows, "round int, dropped_feature string, importance double, remaining int")


def _folded(td: TrainingData, label_name: str, folds: int) -> DataFrame:
    """Model inputs of the train split with a fold number, each class dealt evenly."""
    ranked = hash_rank(td.split(label_name).where("split = 'train'"), "employee_id", ["label"])
    folded = ranked.select("employee_id", F.col("label").cast("double").alias("label"), (F.col("_rank") % folds).cast("int").alias("fold"))
    return models.right_sized(models.positional(td.matrix.join(folded, "employee_id"), td.feature_list,
                                                ["employee_id", "label", "fold"])).checkpoint()


STACKED = {"rf": {"numTrees": 100, "maxDepth": 8}, "gbt": {"maxIter": 100, "maxDepth": 6}, "logistic": {}}


def stacked_model(spark: SparkSession, data_dir: str, label_name: str = "promotion_ready",
                  folds: int = 3, model_dir: str | None = None) -> DataFrame:
    """Stack forest, boosted trees and logistic regression under a logistic meta-model; the better way is saved.

    The meta-model learns from out-of-fold predictions of the train split and
    is judged by the same folds. If its AUC beats the best single model, the
    three models and the meta-model are saved under ``stacked`` in the model
    folder, else the best single model alone. One row per candidate.
    """
    td = TrainingData(spark, data_dir)
    data = _folded(td, label_name, folds)
    name, _ = models.CLASSIFIER_FOR_LABEL[label_name]
    # The fits on all train rows don't depend on the folds' outcome; side by side they take no longer than the folds.
    with ThreadPoolExecutor(max_workers=2 * len(STACKED)) as pool:
        whole = {kind: pool.submit(models.train_classifier, name, kind, td.matrix, td.feature_list, td.one_hot,
                                   td.split(label_name), **settings) for kind, settings in STACKED.items()}
        scored = list(pool.map(lambda kind: models.out_of_fold(data, len(td.feature_list), kind, folds, **STACKED[kind])
                               .withColumnRenamed("score", kind), STACKED))
    oof = scored[0]
    for more in scored[1:]:
        oof = oof.join(more.drop("label", "fold"), "employee_id")
    oof = VectorAssembler(inputCols=list(STACKED), outputCol="features").transform(oof.checkpoint())
    meta = LogisticRegression(featuresCol="features", labelCol="label")
    judged = [meta.fit(oof.where(F.col("fold") != k)).transform(oof.where(F.col("fold") == k))
              .select("label", models.positive_probability().alias("stacked")) for k in range(folds)]
    aucs = {kind: evaluate.auc(oof, "label", kind).first()["auc"] for kind in STACKED}
    aucs["stacked"] = evaluate.auc(reduce(DataFrame.unionByName, judged), "label", "stacked").first()["auc"]
    kept = max(aucs, key=lambda c: (aucs[c] or 0.0, c != "stacked"))
    folder = os.path.join(model_dir or default_model_dir(spark, data_dir), "stacked", label_name)
    for kind in STACKED if kept == "stacked" else [kept]:
        models.save_bundle(spark, whole[kind].result().bundle, os.path.join(folder, kind, name))
    if kept == "stacked":
        meta.fit(oof).write().overwrite().save(os.path.join(folder, "meta"))
    return spark.createDataFrame([(label_name, c, a, c == kept) for c, a in aucs.items()],
                                 "label_name string, candidate string, cv_auc double, kept boolean")


def calibrate_probabilities(spark: SparkSession, data_dir: str, model_dir: str | None = None, folds: int = 5) -> DataFrame:
    """The success model's test probabilities, calibrated by an isotonic fit on out-of-fold scores of the train split.

    Equal scores are merged into one weighted point before the fit.
    """
    td = TrainingData(spark, data_dir)
    kind = models.CLASSIFIER_FOR_LABEL["promotion_ready"][1]
    result = _train_label(td, "promotion_ready", model_dir or default_model_dir(spark, data_dir))
    scores = models.out_of_fold(_folded(td, "promotion_ready", folds), len(td.feature_list), kind, folds)
    points = scores.groupBy("score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("rows"))
    iso = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="rows", predictionCol="calibrated").fit(points)
    return iso.transform(result.test_predictions).select("employee_id", "label", F.col("score").alias("raw"), "calibrated")


DISPLAY_PREFIXES = ["gender_", "department_", "location_", "employment_type_", "performance_trend_"]


def display_name(feature: F.Column) -> F.Column:
    """Readable feature name: one-hot prefix dropped, underscores to spaces, words capitalised."""
    pattern = "^(" + "|".join(p for p in DISPLAY_PREFIXES) + ")"
    return F.initcap(F.regexp_replace(F.regexp_replace(feature, pattern, ""), "_", " "))


def feature_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None, top: int = 15) -> DataFrame:
    """The most important inputs of the saved success model, with display names."""
    [bundle] = _bundles(TrainingData(spark, data_dir), model_dir or default_model_dir(spark, data_dir), ["success"])
    pairs = models.feature_importances(bundle)
    df = spark.createDataFrame(pairs, "feature string, importance double")
    from pyspark.sql.window import Window
    ranked = df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("rank", "feature", display_name(F.col("feature")).alias(
        "display_name"), "importance")


def permutation_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           seed: int = models.SEED) -> DataFrame:
    """Drop in test AUC when each feature's values are permuted among the test rows.

    The permutation pairs the i-th test row by hash(employee_id) with the
    i-th by hash(employee_id, seed); ranks are exact bucketed ranks. All
    features are scored in one job: the test rows are repeated once per
    feature with only that feature replaced, the model scores them together
    and the AUC is computed per feature.
    """
    model_dir = model_dir or default_model_dir(spark, data_dir)
    td = TrainingData(spark, data_dir)
    [bundle] = _bundles(td, model_dir, ["success"])
    names = bundle.features
    test = td.split("promotion_ready").filter(F.col("split") == "test").select("employee_id", "label")
    matrix = prep.align(prep.model_matrix(td.master, bundle.one_hot), names)
    rows = models.positional(matrix.join(test, "employee_id"), names, ["employee_id", "label"])
    rows = hash_rank(rows, "employee_id", out="_pos")
    donors = hash_rank(rows.withColumn("_pkey", F.concat(F.col("employee_id"), F.lit(f":perm:{seed}"))),
                       "_pkey", out="_pos").select("_pos", *[F.col(s).alias(f"d_{s}") for s in models.safe_names(len(names))])
    paired = rows.join(donors, "_pos").checkpoint()
    safe = models.safe_names(len(names))
    variants = F.explode(F.array(F.lit(-1), *[F.lit(i) for i in range(len(names))])).alias("_which")
    expanded = paired.select("*", variants).select(
        "employee_id", "label", "_which",
        *[F.when(F.col("_which") == i, F.col(f"d_{s}")).otherwise(F.col(s)).alias(s) for i, s in enumerate(safe)])
    scored = bundle.model.transform(expanded).select("_which", "label", models.positive_probability().alias("p"))
    aucs = evaluate.auc(scored, "label", "p", groups=["_which"])
    base = aucs.filter(F.col("_which") == -1).select(F.col("auc").alias("base_auc"), F.lit(1).alias("_one"))
    perm = aucs.filter(F.col("_which") >= 0).withColumn("_one", F.lit(1))
    names_df = spark.createDataFrame(list(enumerate(names)), "_which int, feature string")
    out = perm.join(base, "_one").join(names_df, "_which")
    return out.select("feature", "base_auc", F.col("auc").alias("permuted_auc"),
                      (F.col("base_auc") - F.col("auc")).alias("importance"))


def ml_talent_table(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                    train_missing: bool = True) -> DataFrame:
    """The talent table with model scores as base instead of the rule scores.

    Potential is the high-potential model's probability, readiness the
    readiness model's prediction and risk the retention model's probability;
    the same adjustments, talent score and category follow, and the rows are
    marked ml_model_used = 'Yes'.
    """
    from talentscope.operators import scoring

    td = TrainingData(spark, data_dir)
    scores = score_workforce(spark, data_dir, model_dir, train_missing, td)
    # Both sides have a row for each employee, too many to send whole to every executor.
    inputs = scoring.scoring_inputs(td.master) \
        .drop("base_potential", "base_readiness", "base_risk").hint("merge") \
        .join(scores.select("employee_id", F.col("potential_probability").alias("base_potential"),
                            F.col("readiness_predicted").alias("base_readiness"),
                            F.col("retention_probability").alias("base_risk")), "employee_id")
    scored = scoring.talent_scores(scoring.adjusted_scores(inputs))
    return scoring.talent_table(scored, ml_model_used=True)


def ml_career_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          schema: str | None = tables.DEFAULT_SCHEMA) -> DataFrame:
    """Candidate roles ranked by the saved success model, their timeline from the saved readiness model.

    Written as ``schema.ml_career_predictions``; a missing model is trained first.
    """
    from talentscope.operators import roles, scoring
    from talentscope.plans.roles import ROLE_INPUTS

    model_dir = model_dir or default_model_dir(spark, data_dir)
    td = TrainingData(spark, data_dir)
    success, readiness_model = _bundles(td, model_dir, ["success", models.READINESS_MODEL])
    people = scoring.scoring_inputs(td.master).select(*[c for c in ROLE_INPUTS if c != "readiness_score"])
    scores = _scores(td, {"success_probability": success, "readiness_score": readiness_model}, by_kind_of_role=True)
    candidates = roles.next_roles(people).join(scores, ["employee_id", prep.CROSS_FUNCTIONAL_FEATURE]).withColumn("multiplier", roles.compatibility_multiplier()) \
        .withColumn("penalty", roles.skill_gap_penalty()) \
        .withColumn("fit", F.col("success_probability") * F.col("multiplier"))
    readiness, timeline = roles.readiness_timeline()
    out = roles.role_probability(candidates, "fit").select(
        "employee_id", "role_title", "success_probability", "multiplier", "role_rank", "probability", "confidence",
        F.col("readiness_score").alias("base_readiness"), readiness.alias("readiness"), timeline.alias("timeline"))
    return tables.write_table(out, "ml_career_predictions", schema) if schema else out


def explain_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None, top: int = 15) -> DataFrame:
    """The features that raise or lower each employee's retention-risk score most, by the saved retention model.

    ``base_value`` is the mean score of the forest's roots; with the listed
    contributions and the ``rest`` it adds up to the score. A missing model is trained first.
    """
    model_dir = model_dir or default_model_dir(spark, data_dir)
    td = TrainingData(spark, data_dir)
    [bundle] = _bundles(td, model_dir, ["retention"])
    trees = explain.forest_nodes(spark, os.path.join(model_dir, "retention"))
    return explain.explain_rows(bundle.inputs(td.master), bundle.features, trees, top)
