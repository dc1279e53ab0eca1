"""SQL statements of the feature-stage results, for cross-checking the Spark jobs."""

from talentscope.plans.base_sql import FEATURES, WITH_LABELS, with_ctes

LATEST_REVIEW_SQL = with_ctes(FEATURES, "SELECT * FROM latest_review")
REVIEW_TREND_SQL = with_ctes(FEATURES, "SELECT * FROM review_trend")
PAY_FEATURES_SQL = with_ctes(FEATURES, "SELECT * FROM pay_features")
LEARNING_FEATURES_SQL = with_ctes(FEATURES, "SELECT * FROM learning_features")
GOAL_FEATURES_SQL = with_ctes(FEATURES, "SELECT * FROM goal_features")
DEPARTMENT_STATS_SQL = with_ctes(FEATURES, "SELECT * FROM department_stats")
MONTHS_SINCE_REVIEW_SQL = with_ctes(FEATURES, "SELECT employee_id, months_since_last_review FROM master")
RATIO_FEATURES_SQL = with_ctes(FEATURES, """
SELECT employee_id, salary_to_dept_avg, tenure_to_dept_avg, learning_hours_per_month, salary_per_month_tenure,
       performance_x_tenure, performance_x_salary_growth FROM master""")
MASTER_FEATURES_SQL = with_ctes(FEATURES, "SELECT * FROM master")
ENRICHED_EMPLOYEES_SQL = with_ctes(FEATURES, "SELECT * EXCLUDE (employment_status) FROM enriched")

FEATURE_PREVIEW_SQL = with_ctes(WITH_LABELS, """
SELECT m.employee_id, m.department_name, m.location_name, m.job_title, m.job_level, m.latest_performance_rating,
       m.performance_trend, m.total_learning_hours, m.salary_growth_rate, l.career_success_score, l.promotion_ready,
       l.flight_risk_score, l.high_flight_risk, l.potential_score, l.high_potential, l.readiness_score
FROM (SELECT * FROM master ORDER BY employee_id LIMIT 10) m JOIN labels l USING (employee_id)""")
