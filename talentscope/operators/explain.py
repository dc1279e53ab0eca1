"""What each feature adds to a person's score, read from the split paths of a saved forest."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.session import folder_entries

NODE = ["id", "leftChild", "rightChild"]


def forest_nodes(spark: SparkSession, path: str) -> list[dict[str, np.ndarray]]:
    """The trees of a random-forest classifier saved under ``path``: features, cuts, children and share of class 1 by node.

    A forest has as many nodes as its settings allow, whatever the number of rows it learnt from.
    """
    stages = os.path.join(path, "model", "stages")
    forest = next((s for s in folder_entries(spark, stages) if "RandomForestClassifier" in s), None)
    if forest is None:
        raise ValueError(f"{path} holds no random forest")
    counts = F.col("nodeData.impurityStats")
    rows = spark.read.parquet(os.path.join(stages, forest, "data")).select(
        "treeID", *(f"nodeData.{c}" for c in NODE), F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("cut"),
        (F.element_at(counts, 2) / F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)).alias("value")).orderBy("treeID", "id").toPandas()
    return [{"feature": np.where(t["leftChild"] >= 0, t["feature"], -1).astype(int), "cut": t["cut"].to_numpy(float),
             "left": t["leftChild"].to_numpy(), "right": t["rightChild"].to_numpy(), "value": t["value"].to_numpy()} for _, t in rows.groupby("treeID")]


def path_contributions(trees: list[dict[str, np.ndarray]], x: np.ndarray) -> tuple[np.ndarray, float]:
    """Contributions (rows x features) and the base value; a row's contributions and the base add up to its score.

    Each split on a row's way moves the share of class 1 from that of the node
    to that of the child; the move counts for the feature that the split asks for.
    """
    moved = np.zeros(x.shape)
    for tree in trees:
        at = np.zeros(len(x), int)
        while len(rows := np.flatnonzero(tree["feature"][at] >= 0)):
            node = at[rows]
            feature = tree["feature"][node]
            at[rows] = np.where(x[rows, feature] <= tree["cut"][node], tree["left"][node], tree["right"][node])
            moved[rows, feature] += tree["value"][at[rows]] - tree["value"][node]
    return moved / len(trees), float(np.mean([t["value"][0] for t in trees]))


def explain_rows(rows: DataFrame, features: list[str], trees: list[dict[str, np.ndarray]], top: int) -> DataFrame:
    """The ``top`` features of each row by absolute contribution; ``rows`` holds ``employee_id`` and the features in order."""
    sent = rows.sparkSession.sparkContext.broadcast((np.array(features), trees))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, forest = sent.value
        by_name = np.argsort(np.argsort(names))
        k = min(top, len(names))
        for batch in batches:
            x = np.stack([c.to_numpy() for c in batch.columns[1:]], 1)
            moved, base = path_contributions(forest, x)
            # Rounded, so that sums in another order don't decide on ties.
            first = np.lexsort((np.broadcast_to(by_name, moved.shape), -np.abs(moved).round(12)))[:, :k]
            listed = np.take_along_axis(moved, first, 1)
            score = np.clip(base + moved.sum(1), 0, 1)
            values = {"employee_id": batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                      "rank": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), "feature": pa.array(names[first.ravel()], pa.string()),
                      "feature_value": np.take_along_axis(x, first, 1).ravel(), "contribution": listed.ravel(),
                      "base_value": np.full(len(x) * k, base), "rest": np.repeat(moved.sum(1) - listed.sum(1), k), "score": np.repeat(score, k)}
            yield pa.RecordBatch.from_pydict(values)

    return rows.mapInArrow(work, "employee_id string, rank int, feature string, feature_value double, contribution double, "
                                 "base_value double, rest double, score double")
