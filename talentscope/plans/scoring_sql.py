"""SQL statements of the scoring-stage results, for cross-checking the Spark jobs."""

from talentscope.plans.base_sql import WITH_LABELS, with_ctes

ADJUSTED = """
SELECT l.employee_id, CASE WHEN l.potential_score IS NULL THEN 0.5 ELSE least(1.0, l.potential_score) END AS potential_probability,
  least(greatest(CASE WHEN l.readiness_score <= 1 THEN l.readiness_score * 100 ELSE l.readiness_score END
                 + 8 * (en.performance_rating - 3) + least(10.0, m.total_learning_hours / 5.0)
                 + CASE WHEN m.months_in_current_role < 12 THEN -5 WHEN m.months_in_current_role < 24 THEN 5
                        WHEN m.months_in_current_role < 36 THEN 3 ELSE -3 END, 35.0), 95.0) AS readiness_adjusted,
  least(greatest(least(greatest(l.flight_risk_score, 0.0), 1.0)
                 + (0.25 * (100 - en.engagement_score) + greatest(0.0, 8 * (3 - en.performance_rating))
                    + CASE WHEN (CASE WHEN m.tenure_months = 0 THEN 12 ELSE m.tenure_months END) < 6 THEN 10
                           WHEN (CASE WHEN m.tenure_months = 0 THEN 12 ELSE m.tenure_months END) > 60 THEN 8
                           ELSE 0 END) / 100, 0.0), 0.85) AS risk_adjusted,
  en.performance_rating, en.engagement_score
FROM labels l LEFT JOIN enriched en USING (employee_id) LEFT JOIN master m USING (employee_id)"""

TALENT = """
SELECT employee_id, potential_probability, readiness_adjusted, risk_adjusted, performance_rating, engagement_score,
  least(greatest(35 * potential_probability + 30 * readiness_adjusted / 100 + 25 * (1 - risk_adjusted)
                 + 5 * (performance_rating - 3) + 0.15 * (engagement_score - 70), 30.0), 100.0) AS talent_score,
  CASE WHEN readiness_adjusted >= 80 AND potential_probability >= 0.75 THEN 'Ready for Promotion'
       WHEN potential_probability >= 0.75 AND readiness_adjusted >= 70 THEN 'High Potential'
       WHEN readiness_adjusted >= 75 THEN 'Steady Performer'
       WHEN performance_rating >= 4 AND engagement_score >= 80 THEN 'Top Performer'
       WHEN performance_rating >= 3.5 THEN 'Developing' ELSE 'Needs Development' END AS talent_category
FROM adjusted"""

TALENT_TABLE = """
SELECT t.employee_id, e.first_name || ' ' || e.last_name AS name,
  coalesce(CASE WHEN regexp_full_match(e.department, '[0-9]+') THEN TRY_CAST(e.department AS BIGINT) END, 0) AS department,
  en.department_name, en.current_level, en.performance_rating, en.engagement_score, en.potential_score,
  en.leadership_readiness, en.months_in_role, t.risk_adjusted * 100 AS flight_risk, t.talent_category,
  CAST(round(CAST(t.talent_score AS DECIMAL(30,9)), 1) AS DOUBLE) AS talent_score, CAST(round(CAST(t.potential_probability * 100 AS DECIMAL(30,9)), 1) AS DOUBLE) AS high_potential_score,
  CAST(round(CAST(t.readiness_adjusted AS DECIMAL(30,9)), 1) AS DOUBLE) AS promotion_readiness, 'No' AS ml_model_used, CAST(NULL AS VARCHAR) AS llm_response
FROM talent t LEFT JOIN employees e USING (employee_id) LEFT JOIN enriched en USING (employee_id)"""

SCORED = WITH_LABELS + [("adjusted", ADJUSTED), ("talent", TALENT), ("talent_table", TALENT_TABLE)]

ADJUSTED_SCORES_SQL = with_ctes(SCORED, "SELECT employee_id, potential_probability, readiness_adjusted, risk_adjusted "
                                        "FROM adjusted")
TALENT_SCORES_SQL = with_ctes(SCORED, "SELECT employee_id, talent_score, talent_category FROM talent")
PUBLISH_TALENT_TABLE_SQL = with_ctes(SCORED, "SELECT * FROM talent_table")
TALENT_SUMMARY_SQL = with_ctes(SCORED, """
SELECT talent_category, count(*) AS employees, min(talent_score) AS min_score, max(talent_score) AS max_score,
       avg(talent_score) AS avg_score FROM talent GROUP BY talent_category""")
TOP_TALENT_SQL = with_ctes(SCORED, """
SELECT CAST(row_number() OVER (ORDER BY talent_score DESC, employee_id) AS INTEGER) AS rank, employee_id, talent_score,
       talent_category FROM talent ORDER BY talent_score DESC, employee_id LIMIT 10""")
RISK_DISPLAY_SQL = with_ctes(SCORED, """
SELECT employee_id, flight_risk,
  CASE WHEN (SELECT min(flight_risk) = max(flight_risk) OR max(flight_risk) < 5 FROM talent_table)
       THEN greatest(flight_risk, 0.3 * (100 - engagement_score) + CASE WHEN performance_rating < 3.5 THEN 15 ELSE 0 END)
       ELSE flight_risk END AS display_risk
FROM talent_table""")
CANDIDATE_SHORTLIST_SQL = with_ctes(SCORED, """
SELECT CAST(row_number() OVER (ORDER BY potential_score DESC, performance_rating DESC, employee_id) AS INTEGER) AS rank,
       employee_id, potential_score, performance_rating
FROM enriched WHERE potential_score >= 70 AND leadership_readiness >= 60 AND performance_rating >= 3.5
                AND months_in_role >= 12
ORDER BY potential_score DESC, performance_rating DESC, employee_id LIMIT 15""")

_KEY = """
SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS rows,
  count(*) FILTER (WHERE {k} IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT {k} FROM {src} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys
FROM {src}"""
KEY_GUARD_SQL = with_ctes(SCORED, "SELECT *, null_keys = 0 AND repeated_keys = 0 AS ok FROM (" + " UNION ALL ".join(
    _KEY.format(t=t, k=k, src=s) for t, k, s in [
        ("employees", "employee_id", "employees"), ("performance", "review_id", "reviews"),
        ("learning", "learning_id", "learning"), ("goals", "goal_id", "goals"),
        ("compensation", "comp_id", "compensation"), ("talent", "employee_id", "talent_table")]) + ")")

STRATIFIED_POOL_SQL = with_ctes(SCORED + [
    ("act", "SELECT * FROM enriched WHERE employment_status = 'Active'"),
    ("depts", """SELECT department_name FROM (SELECT department_name, count(*) AS n FROM act GROUP BY department_name)
                 ORDER BY n DESC, department_name LIMIT 15"""),
    ("quota", "SELECT greatest(2, 60 // count(*)) AS h FROM depts"),
    ("first_pick", """SELECT employee_id, department_name, 'rating' AS reason FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.department_name
                                       ORDER BY performance_rating DESC, potential_score DESC, employee_id) AS rn
        FROM act a JOIN depts USING (department_name)) WHERE rn <= (SELECT h // 2 FROM quota)"""),
    ("second_pick", """SELECT employee_id, department_name, 'engagement' AS reason FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.department_name
                                       ORDER BY engagement_score DESC, performance_rating DESC, employee_id) AS rn
        FROM act a JOIN depts USING (department_name)
        WHERE employee_id NOT IN (SELECT employee_id FROM first_pick)) WHERE rn <= (SELECT h - h // 2 FROM quota)"""),
    ("picked", "SELECT * FROM first_pick UNION ALL SELECT * FROM second_pick"),
    ("fill", """SELECT employee_id, department_name, 'fill' AS reason FROM act
                WHERE employee_id NOT IN (SELECT employee_id FROM picked)
                ORDER BY performance_rating DESC, employee_id
                LIMIT greatest(0, 60 - (SELECT count(*) FROM picked))""")],
    "SELECT * FROM picked UNION ALL SELECT * FROM fill")

TALENT_BY_DEPARTMENT_SQL = with_ctes(SCORED, """
SELECT en.department_name, t.talent_category, count(*) AS employees, avg(t.talent_score) AS avg_talent_score
FROM talent t JOIN enriched en USING (employee_id) GROUP BY en.department_name, t.talent_category""")
