"""SQL statements of the model-preparation and evaluation results, for cross-checking the Spark jobs."""

from talentscope.operators.features import NUMERIC_FEATURES
from talentscope.operators.prep import ONE_HOT_CAPS
from talentscope.plans.base_sql import WITH_LABELS, u, with_ctes
from talentscope.plans.scoring_sql import SCORED

_CLEAN = ", ".join(f"CASE WHEN CAST({f} AS DOUBLE) IS NULL OR isnan(CAST({f} AS DOUBLE)) OR isinf(CAST({f} AS DOUBLE)) "
                   f"THEN 0.0 ELSE CAST({f} AS DOUBLE) END AS {f}" for f in NUMERIC_FEATURES)
X_WIDE = f"SELECT employee_id, {_CLEAN} FROM master"
X_LONG = f"UNPIVOT x_wide ON {', '.join(NUMERIC_FEATURES)} INTO NAME feature VALUE value"
_FEATURE_ORDER = "CASE feature " + " ".join(f"WHEN '{f}' THEN {i + 1}" for i, f in enumerate(NUMERIC_FEATURES)) + " END"

PREP = WITH_LABELS + [("x_wide", X_WIDE), ("x", X_LONG)]

COERCE_NUMERIC_SQL = with_ctes(PREP, "SELECT employee_id, feature, value FROM x")

OUTLIER_COUNTS_SQL = with_ctes(PREP + [("stats", "SELECT feature, avg(value) AS mean, stddev_pop(value) AS std FROM x "
                                                 "GROUP BY feature")], """
SELECT * FROM (
  SELECT s.feature, s.mean, s.std,
         count(*) FILTER (WHERE s.std > 0 AND abs(x.value - s.mean) > 3 * s.std) AS outliers
  FROM x JOIN stats s USING (feature) GROUP BY s.feature, s.mean, s.std)
UNION ALL
SELECT 'ALL', NULL, NULL, count(*) FROM x JOIN stats s USING (feature)
WHERE s.std > 0 AND abs(x.value - s.mean) > 3 * s.std""")

LOW_VARIANCE_FEATURES_SQL = with_ctes(PREP, """
SELECT feature, var_pop(value) AS variance, var_pop(value) <= 0.01 AS low_variance FROM x GROUP BY feature""")

LABELLED = """
SELECT employee_id, promotion_ready AS label FROM labels"""

SPLIT = f"""
SELECT employee_id, label,
  CASE WHEN (SELECT min(c) FROM (SELECT count(*) AS c FROM labelled GROUP BY label)) >= 2
       THEN CASE WHEN rk_class <= ceil(0.2 * n_class) THEN 'test' ELSE 'train' END
       ELSE CASE WHEN rk_all <= ceil(0.2 * n_all) THEN 'test' ELSE 'train' END END AS split
FROM (SELECT employee_id, label,
        row_number() OVER (PARTITION BY label ORDER BY {u('employee_id')}, employee_id) AS rk_class,
        count(*) OVER (PARTITION BY label) AS n_class,
        row_number() OVER (ORDER BY {u('employee_id')}, employee_id) AS rk_all,
        count(*) OVER () AS n_all
      FROM labelled)"""

SPLIT_CTES = PREP + [("labelled", LABELLED), ("split", SPLIT)]

STRATIFIED_SPLIT_SQL = with_ctes(SPLIT_CTES, "SELECT employee_id, label, split FROM split")

SPLIT_DRIFT_SQL = with_ctes(SPLIT_CTES, """
SELECT feature, train_mean, test_mean, train_std,
       coalesce(abs(train_mean - test_mean) > 2 * train_std, false) AS drift
FROM (SELECT x.feature, avg(x.value) FILTER (WHERE s.split = 'train') AS train_mean,
             avg(x.value) FILTER (WHERE s.split = 'test') AS test_mean,
             stddev_pop(x.value) FILTER (WHERE s.split = 'train') AS train_std
      FROM x JOIN split s USING (employee_id) GROUP BY x.feature)""")

STANDARDISE_FEATURES_SQL = with_ctes(SPLIT_CTES + [("tstats", """
SELECT x.feature, avg(x.value) AS mean, stddev_pop(x.value) AS std FROM x JOIN split s USING (employee_id)
WHERE s.split = 'train' GROUP BY x.feature""")], """
SELECT x.employee_id, x.feature, CASE WHEN t.std = 0 THEN 0.0 ELSE (x.value - t.mean) / t.std END AS z
FROM x JOIN tstats t USING (feature)""")

_CAT_COLS = list(ONE_HOT_CAPS)
_CAPS = "CASE column_name " + " ".join(f"WHEN '{c}' THEN {k}" for c, k in ONE_HOT_CAPS.items()) + " END"
_COL_ORDER = "CASE column_name " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_CAT_COLS)) + " END"
CAT_LONG = ("SELECT employee_id, column_name, cat_value FROM (UNPIVOT (SELECT employee_id, "
            + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _CAT_COLS)
            + f" FROM master) ON {', '.join(_CAT_COLS)} INTO NAME column_name VALUE cat_value)")
KEPT = f"""
SELECT column_name, cat_value, rk, {_COL_ORDER} AS col_order,
       regexp_replace(column_name || '_' || cat_value, '[ /-]', '_', 'g') AS hot_name
FROM (SELECT column_name, cat_value, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cat_value) AS rk
      FROM cat_long WHERE cat_value IS NOT NULL GROUP BY column_name, cat_value)
WHERE rk <= {_CAPS}"""
HOT = """
SELECT m.employee_id, k.hot_name AS column_name,
       CASE WHEN c.cat_value = k.cat_value THEN 1.0 ELSE 0.0 END AS value, k.col_order, k.rk
FROM (SELECT employee_id FROM master) m CROSS JOIN kept k
LEFT JOIN cat_long c ON c.employee_id = m.employee_id AND c.column_name = k.column_name"""

HOT_CTES = SPLIT_CTES + [("cat_long", CAT_LONG), ("kept", KEPT), ("hot", HOT)]

ONE_HOT_ENCODE_SQL = with_ctes(HOT_CTES, "SELECT employee_id, column_name, value FROM hot")

ALIGN_FEATURES_SQL = with_ctes(HOT_CTES, f"""
SELECT employee_id, CAST({_FEATURE_ORDER} AS INTEGER) AS position, feature, value FROM x
UNION ALL
SELECT employee_id, CAST({len(NUMERIC_FEATURES)} + row_number() OVER (PARTITION BY employee_id ORDER BY col_order, rk)
       AS INTEGER), column_name, value FROM hot
UNION ALL
SELECT employee_id, CAST({len(NUMERIC_FEATURES)} + (SELECT count(*) FROM kept) + 1 AS INTEGER), 'is_cross_functional', 0.0
FROM master""")

_SCORED_SUCCESS = "SELECT promotion_ready AS y, coalesce(career_success_score, 0.0) AS p FROM labels"

THRESHOLD_SWEEP_SQL = with_ctes(WITH_LABELS + [("scored", _SCORED_SUCCESS), ("sweep", """
SELECT k / 100.0 AS threshold,
  count(*) FILTER (WHERE p >= k / 100.0 AND y = 1) AS tp, count(*) FILTER (WHERE p >= k / 100.0 AND y <> 1) AS fp,
  count(*) FILTER (WHERE p < k / 100.0 AND y = 1) AS fn
FROM scored CROSS JOIN range(10, 90) t(k) GROUP BY k"""), ("pr", """
SELECT threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM sweep""")], """
SELECT threshold, precision, recall, f1, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS best
FROM (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM pr)""")

CLASSIFICATION_METRICS_SQL = with_ctes(WITH_LABELS + [("scored", _SCORED_SUCCESS), ("ranked", """
SELECT y, p, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS avg_rank FROM scored"""),
    ("counts", """
SELECT count(*) AS n, count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y <> 1) AS fp,
       count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p < 0.5 AND y <> 1) AS tn,
       count(*) FILTER (WHERE y = 1) AS npos, count(*) FILTER (WHERE y <> 1) AS nneg,
       (SELECT sum(avg_rank) FROM ranked WHERE y = 1) AS rank_sum FROM scored""")], """
SELECT CASE WHEN npos > 0 AND nneg > 0 THEN (rank_sum - npos * (npos + 1) / 2.0) / (npos * nneg) END AS auc,
       (tp + tn) / n AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM counts)""")

REGRESSION_METRICS_SQL = with_ctes(SCORED, """
SELECT sqrt(avg((a.readiness_adjusted - l.readiness_score) ^ 2)) AS rmse,
       CASE WHEN var_pop(l.readiness_score) > 0
            THEN 1 - avg((a.readiness_adjusted - l.readiness_score) ^ 2) / var_pop(l.readiness_score) END AS r2,
       avg(abs(a.readiness_adjusted - l.readiness_score)) AS mae, count(*) AS rows
FROM labels l JOIN adjusted a USING (employee_id)""")
