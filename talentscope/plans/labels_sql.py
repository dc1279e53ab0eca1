"""SQL statements of the label-stage results, for cross-checking the Spark jobs."""

from talentscope.plans.base_sql import FEATURES, WITH_LABELS, with_ctes

SUCCESS_LABEL_SQL = with_ctes(WITH_LABELS, "SELECT employee_id, career_success_score, promotion_ready FROM labels")
FLIGHT_RISK_LABEL_SQL = with_ctes(WITH_LABELS, "SELECT employee_id, flight_risk_score, high_flight_risk FROM labels")
POTENTIAL_LABEL_SQL = with_ctes(WITH_LABELS, "SELECT employee_id, potential_score, high_potential FROM labels")
READINESS_SCORE_SQL = with_ctes(WITH_LABELS, "SELECT employee_id, readiness_score FROM labels")

_LONG = """
SELECT 'promotion_ready' AS label_name, employee_id, career_success_score AS score, promotion_ready AS label FROM labels
UNION ALL SELECT 'high_flight_risk', employee_id, flight_risk_score, high_flight_risk FROM labels
UNION ALL SELECT 'high_potential', employee_id, potential_score, high_potential FROM labels"""

TOP_DECILE_LABEL_SQL = with_ctes(WITH_LABELS + [("long", _LONG)], """
SELECT label_name, employee_id,
  CAST(CASE WHEN pos > 0 THEN label
       WHEN rk <= greatest(1, CAST(floor(0.1 * n) AS BIGINT)) THEN 1 ELSE 0 END AS INTEGER) AS label_value
FROM (SELECT *, sum(label) OVER (PARTITION BY label_name) AS pos, count(*) OVER (PARTITION BY label_name) AS n,
             row_number() OVER (PARTITION BY label_name ORDER BY score DESC NULLS LAST, employee_id) AS rk
      FROM long)""")

CLASS_DISTRIBUTION_SQL = with_ctes(WITH_LABELS + [("long", _LONG)], """
SELECT label_name, label, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY label_name) AS share
FROM long GROUP BY label_name, label""")

EXPECTED_PERFORMANCE_SQL = with_ctes(FEATURES, """
SELECT a.employee_id,
  least(5.0, greatest(2.0, 2.5 + 0.4 * a.job_level + least(0.5, 0.3 * a.tenure_months / 36))) AS expected_rating,
  lr.latest_performance_rating AS actual_rating,
  lr.latest_performance_rating
    - least(5.0, greatest(2.0, 2.5 + 0.4 * a.job_level + least(0.5, 0.3 * a.tenure_months / 36))) AS rating_gap
FROM active a LEFT JOIN latest_review lr USING (employee_id)""")

BAND_PROFILE_SQL = with_ctes(FEATURES, """
SELECT band, completion_status, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY band) AS share,
       avg(score) AS avg_score
FROM (SELECT l.completion_status, l.score,
             CASE WHEN lr.latest_performance_rating >= 4 THEN 'high' WHEN lr.latest_performance_rating >= 3.5 THEN 'good'
                  ELSE 'lower' END AS band
      FROM learning l JOIN latest_review lr USING (employee_id))
GROUP BY band, completion_status""")

GOAL_BAND_PROFILE_SQL = with_ctes(FEATURES, """
SELECT band, status, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY band) AS share
FROM (SELECT status, CASE WHEN achievement_percentage >= 100 THEN 'full' WHEN achievement_percentage >= 80 THEN 'good'
                          ELSE 'low' END AS band FROM goals)
GROUP BY band, status""")

_NEAREST = """
SELECT comp_id, rating, has_review FROM (
  SELECT c.comp_id, r.overall_rating AS rating, r.review_id IS NOT NULL AS has_review,
         row_number() OVER (PARTITION BY c.comp_id ORDER BY r.review_date, CAST(r.review_id AS BIGINT)) AS _rn
  FROM compensation c LEFT JOIN reviews r
    ON r.employee_id = c.employee_id AND r.review_date IS NOT NULL AND abs(r.review_date - c.effective_date) < 180)
WHERE _rn = 1"""

_PROMOTION = """
SELECT c.comp_id, coalesce(abs(e.current_job_start_date - c.effective_date) < 90, false) AS promotion
FROM compensation c LEFT JOIN employees e ON e.employee_id = c.employee_id"""

PAY_BAND_CHECK_SQL = with_ctes(FEATURES + [("nearest", _NEAREST), ("promo", _PROMOTION)], """
SELECT comp_id, employee_id, increase, rating, promotion, band_low, band_high,
       increase >= band_low AND increase <= band_high AS in_band
FROM (
  SELECT s.comp_id, s.employee_id, CAST(s.base_salary AS DOUBLE) / s.prev - 1 AS increase, n.rating, p.promotion,
    CASE WHEN p.promotion THEN 0.10 WHEN n.rating >= 4.5 THEN 0.08 WHEN n.rating >= 4 THEN 0.06
         WHEN n.rating >= 3.5 THEN 0.04 WHEN n.rating >= 3 THEN 0.02 ELSE 0.0 END AS band_low,
    CASE WHEN p.promotion THEN 0.20 WHEN n.rating >= 4.5 THEN 0.12 WHEN n.rating >= 4 THEN 0.09
         WHEN n.rating >= 3.5 THEN 0.06 WHEN n.rating >= 3 THEN 0.04 ELSE 0.02 END AS band_high
  FROM (SELECT *, lag(base_salary) OVER w AS prev, row_number() OVER w AS rn FROM compensation
        WHERE employee_id IS NOT NULL WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date, comp_id)) s
  JOIN nearest n USING (comp_id) JOIN promo p USING (comp_id)
  WHERE s.rn > 1 AND s.prev IS NOT NULL AND s.prev <> 0 AND s.base_salary IS NOT NULL)""")

ADJUSTMENT_REASON_SQL = with_ctes(FEATURES + [("nearest", _NEAREST), ("promo", _PROMOTION)], """
SELECT comp_id, employee_id, derived_reason, adjustment_reason AS recorded_reason,
       CASE WHEN adjustment_reason IS NOT NULL THEN derived_reason = adjustment_reason END AS agrees
FROM (
  SELECT c.*, CASE WHEN f.first_id IS NOT NULL THEN 'Initial Hire' WHEN p.promotion THEN 'Promotion'
                   WHEN NOT n.has_review OR n.rating >= 3 THEN 'Annual Review' ELSE 'Merit Increase' END AS derived_reason
  FROM compensation c
  LEFT JOIN (SELECT comp_id AS first_id FROM (
               SELECT comp_id, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date, comp_id) AS _rn
               FROM compensation WHERE employee_id IS NOT NULL) WHERE _rn = 1) f ON f.first_id = c.comp_id
  JOIN nearest n USING (comp_id) JOIN promo p USING (comp_id))""")

BONUS_BAND_CHECK_SQL = with_ctes(FEATURES, """
SELECT e.employee_id, e.job_level, p.current_bonus_target, p.current_equity_value,
  p.current_bonus_target >= CASE WHEN e.job_level >= 3 THEN 15 WHEN e.job_level >= 2 THEN 10 ELSE 0 END
    AND p.current_bonus_target <= CASE WHEN e.job_level >= 3 THEN 30 WHEN e.job_level >= 2 THEN 20 ELSE 15 END AS bonus_ok,
  p.current_equity_value >= CASE WHEN e.job_level >= 3 THEN 10000 ELSE 0 END
    AND p.current_equity_value <= CASE WHEN e.job_level >= 3 THEN 80000 WHEN e.job_level >= 2 THEN 30000 ELSE 0 END
    AS equity_ok
FROM employees e JOIN pay_features p USING (employee_id)""")
