"""Training, evaluating, saving and scoring Spark ML models on the feature table.

A model is a ``PipelineModel`` (vector assembly, optional scaling, estimator)
stored together with its ordered feature list, the one-hot definitions used
to build its inputs and its test metrics. Inputs enter the pipeline under
positional names (``f000``, ``f001`` ...), so feature names built from data
values never clash with column-name syntax.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import prep
from talentscope.operators.evaluate import auc, regression_metrics

SEED = 42

# Which estimator serves which label by default.
CLASSIFIER_FOR_LABEL = {
    "promotion_ready": ("success", "gbt"),
    "high_flight_risk": ("retention", "rf"),
    "high_potential": ("high_potential", "logistic"),
}
READINESS_MODEL = "readiness"


class TrainingRefused(ValueError):
    """The training split lacks a class; no model is trained."""


class ModelNotFound(FileNotFoundError):
    """No saved model at the expected location."""


ROWS_PER_PARTITION = 50_000


def right_sized(df: DataFrame, rows: int | None = None, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition model input to about ``rows_per_partition`` rows per partition.

    Spark ML makes several passes per tree level or boosting round; on small
    inputs the cost is task overhead, so few partitions (and several fits
    running side by side) are faster, while large inputs keep one partition
    per ~50k rows.
    """
    rows = df.count() if rows is None else rows
    n = max(1, -(-rows // rows_per_partition))
    if "employee_id" in df.columns:
        # Hash placement and a fixed order inside each partition keep fits reproducible run to run.
        return df.repartition(n, "employee_id").sortWithinPartitions("employee_id")
    return df.repartition(n)


def safe_names(n: int) -> list[str]:
    return [f"f{i:03d}" for i in range(n)]


def estimator(kind: str, seed: int = SEED, **params):
    """A classifier or regressor of the given kind reading ``features`` / ``label``."""
    common = {"featuresCol": "features", "labelCol": "label"}
    if kind == "gbt":
        return GBTClassifier(seed=seed, maxIter=params.get("maxIter", 40), maxDepth=params.get("maxDepth", 5),
                             stepSize=params.get("stepSize", 0.2),
                             subsamplingRate=params.get("subsamplingRate", 1.0), **common)
    if kind == "rf":
        return RandomForestClassifier(seed=seed, numTrees=params.get("numTrees", 60),
                                      maxDepth=params.get("maxDepth", 8),
                                      subsamplingRate=params.get("subsamplingRate", 1.0), **common)
    if kind == "logistic":
        return LogisticRegression(maxIter=params.get("maxIter", 100), regParam=params.get("regParam", 0.0),
                                  elasticNetParam=params.get("elasticNetParam", 0.0), **common)
    if kind == "gbt_regressor":
        return GBTRegressor(seed=seed, maxIter=params.get("maxIter", 60), maxDepth=params.get("maxDepth", 5),
                            stepSize=params.get("stepSize", 0.2),
                            subsamplingRate=params.get("subsamplingRate", 1.0), **common)
    if kind == "rf_regressor":
        return RandomForestRegressor(seed=seed, numTrees=params.get("numTrees", 60), maxDepth=params.get("maxDepth", 8), **common)
    if kind == "linear":
        return LinearRegression(regParam=params.get("regParam", 1e-4), **common)
    raise ValueError(f"unknown model kind {kind}")


def pipeline(n_features: int, est) -> Pipeline:
    """Vector assembly over positional inputs, scaling for linear models, then the estimator."""
    stages = [VectorAssembler(inputCols=safe_names(n_features), outputCol="raw_features", handleInvalid="keep")]
    if isinstance(est, LogisticRegression):
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    else:
        stages[0].setOutputCol("features")
    return Pipeline(stages=stages + [est])


def vector_pipeline(kind: str, *before) -> Pipeline:
    """An estimator with default settings on the vectors in ``raw_features``, which linear models get scaled; ``before`` may make them."""
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    est = estimator(kind)
    return Pipeline(stages=[*before, scaler, est] if kind in ("logistic", "linear") else [*before, est.setFeaturesCol("raw_features")])


def positional(aligned: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rename aligned feature columns to their positional input names."""
    rows, at = prep.by_position(aligned)
    return rows.select(*[F.col(at[k]).alias(k) for k in keep], *[F.col(at[n]).alias(s) for n, s in zip(names, safe_names(len(names)))])


def positive_probability() -> F.Column:
    """Probability of class 1 from a classifier's probability vector."""
    return F.element_at(vector_to_array(F.col("probability")), 2)


@dataclass
class ModelBundle:
    """A fitted pipeline and what is needed to build its inputs."""
    model: PipelineModel
    features: list[str]
    one_hot: list[tuple[str, str]]
    kind: str
    metrics: dict = field(default_factory=dict)

    def inputs(self, master: DataFrame, keep: Sequence[str] = ("employee_id",)) -> DataFrame:
        """Positional model inputs for feature-table rows (scoring needs nothing else)."""
        wide = prep.model_matrix(master.select("*"), self.one_hot) if self.one_hot else \
            prep.numeric_matrix(master)
        extra = [k for k in keep if k != "employee_id"]
        if extra:
            wide = wide.join(master.select("employee_id", *extra), "employee_id")
        aligned = prep.align(wide, self.features, keep)
        return positional(aligned, self.features, keep)

    def score(self, master: DataFrame, keep: Sequence[str] = ("employee_id",)) -> DataFrame:
        """Rows of ``keep`` plus ``score``: class-1 probability or regression prediction."""
        return self.score_inputs(self.inputs(master, keep), keep)

    def score_inputs(self, inputs: DataFrame, keep: Sequence[str] = ("employee_id",)) -> DataFrame:
        """Score rows already holding this model's positional inputs."""
        out = self.model.transform(inputs)
        value = F.col("prediction") if self.kind == "gbt_regressor" else positive_probability()
        return out.select(*keep, value.cast("double").alias("score"))


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> None:
    """Save the pipeline and, beside it, the ordered feature list, one-hot definitions and metrics."""
    bundle.model.write().overwrite().save(os.path.join(path, "model"))
    meta = {"features": bundle.features, "one_hot": [list(p) for p in bundle.one_hot], "kind": bundle.kind,
            "metrics": bundle.metrics}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite") \
        .json(os.path.join(path, "meta"))


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load a saved model bundle; raise ModelNotFound when there is none."""
    try:
        meta_row = spark.read.json(os.path.join(path, "meta")).first()
        model = PipelineModel.load(os.path.join(path, "model"))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or isinstance(err, FileNotFoundError):
            raise ModelNotFound(f"no saved model at {path}") from err
        raise
    if meta_row is None:
        raise ModelNotFound(f"no saved model at {path}")
    meta = json.loads(meta_row["meta"])
    return ModelBundle(model, meta["features"], [tuple(p) for p in meta["one_hot"]], meta["kind"], meta["metrics"])


@dataclass
class TrainingResult:
    name: str
    bundle: ModelBundle
    test_predictions: DataFrame  # employee_id, label, score
    metric: str
    value: float | None
    rows_train: int
    rows_test: int


def fit(train: DataFrame, n_features: int, kind: str, **params) -> PipelineModel:
    return pipeline(n_features, estimator(kind, **params)).fit(train)


def out_of_fold(data: DataFrame, n_features: int, kind: str, folds: int, **params) -> DataFrame:
    """Class-1 probability (``score``) of every row from a model fitted on the other folds.

    ``data`` holds employee_id, positional inputs, label and ``fold`` (0 to ``folds`` - 1).
    """
    def held_out(k: int) -> DataFrame:
        balanced, _ = prep.oversample(data.where(F.col("fold") != k), "label")
        scored = fit(balanced.drop("_copy"), n_features, kind, **params).transform(data.where(F.col("fold") == k))
        return scored.select("employee_id", "label", "fold", positive_probability().alias("score"))

    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(held_out, range(folds)))
    return reduce(DataFrame.unionByName, parts)


def stored_inputs(matrix: DataFrame, labelled: DataFrame, features: Sequence[str], by: Sequence[str]) -> tuple[DataFrame, dict]:
    """Model inputs of the labelled employees, stored in partitions of the right size, and their number by the columns in ``by``.

    ``labelled`` holds employee_id, label and split. Only these narrow rows are stored to be counted; the wide ones are written once.
    """
    labelled = labelled.select("employee_id", F.col("label").cast("double").alias("label"), "split").checkpoint()
    found = matrix.select("employee_id").join(labelled, "employee_id").groupBy(*by).count().collect()
    counts = {tuple(r[c] for c in by): r["count"] for r in found}
    data = positional(matrix.join(labelled, "employee_id"), features, ["employee_id", "label", "split"])
    return right_sized(data, sum(counts.values())).checkpoint(), counts


def train_classifier(name: str, kind: str, matrix: DataFrame, features: list[str], one_hot: list,
                     split: DataFrame, **params) -> TrainingResult:
    """Fit a classifier on the train split (balanced when needed) and score the test split.

    ``matrix`` holds employee_id and aligned feature columns; ``split`` holds
    employee_id, label and split. Raises TrainingRefused when the train split
    has a single class.
    """
    data, counts = stored_inputs(matrix, split, features, ["split", "label"])
    train_sizes = {lbl: n for (part, lbl), n in counts.items() if part == "train"}
    if len(train_sizes) < 2:
        raise TrainingRefused(f"{name}: the training split has only class {sorted(train_sizes)}")
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    balanced, _ = prep.oversample(train, "label", sizes=train_sizes)
    model = fit(balanced.drop("_copy"), len(features), kind, **params)
    bundle = ModelBundle(model, list(features), list(one_hot), kind)
    pred = model.transform(test).select("employee_id", F.col("label").cast("int").alias("label"),
                                        positive_probability().alias("score"))
    value = auc(pred, "label", "score").first()["auc"]
    rows_train = sum(train_sizes.values())
    rows_test = sum(n for (part, _), n in counts.items() if part == "test")
    bundle.metrics = {"auc": value, "rows_train": rows_train, "rows_test": rows_test}
    return TrainingResult(name, bundle, pred, "auc", value, rows_train, rows_test)


def train_regressor(name: str, matrix: DataFrame, features: list[str], one_hot: list, target: DataFrame,
                    split: DataFrame, **params) -> TrainingResult:
    """Fit the readiness regressor on the train split and predict the test split."""
    data, counts = stored_inputs(matrix, target.join(split, "employee_id"), features, ["split"])
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    model = fit(train, len(features), "gbt_regressor", **params)
    bundle = ModelBundle(model, list(features), list(one_hot), "gbt_regressor")
    pred = model.transform(test).select("employee_id", F.col("label").alias("actual"),
                                        F.col("prediction").alias("predicted"))
    r2 = regression_metrics(pred, "actual", "predicted").first()["r2"]
    rows_train, rows_test = counts.get(("train",), 0), counts.get(("test",), 0)
    bundle.metrics = {"r2": r2, "rows_train": rows_train, "rows_test": rows_test}
    return TrainingResult(name, bundle, pred, "r2", r2, rows_train, rows_test)


def feature_importances(bundle: ModelBundle) -> list[tuple[str, float]]:
    """(feature, importance) of a tree model, importances summing to 1."""
    est = bundle.model.stages[-1]
    if not hasattr(est, "featureImportances"):
        raise ValueError(f"{bundle.kind} models carry no feature importances")
    vec = est.featureImportances.toArray()
    return [(name, float(vec[i]) if i < len(vec) else 0.0) for i, name in enumerate(bundle.features)]
