"""SQL statements of the planning results and the year-end snapshots, for cross-checking the Spark jobs."""

from talentscope.plans.base_sql import COMPLETION_STATUS, CONFORMED, EMPLOYEES, FEATURES, LATEST_REVIEW, NEWEST, PAY_FEATURES, with_ctes, whole
from talentscope.plans.history_sql import HISTORY
from talentscope.plans.scoring_sql import SCORED

SUCCESSION_PLAN_SQL = with_ctes(SCORED + [
    ("people", """SELECT e.department_name, e.employee_id, e.job_level = 3 AS post, round(a.risk_adjusted, 6) AS risk, round(t.talent_score, 6) AS score,
                         en.potential_score >= 70 AND en.leadership_readiness >= 60 AND en.performance_rating >= 3.5 AND en.months_in_role >= 12 AS able
                  FROM active e JOIN adjusted a USING (employee_id) JOIN talent t USING (employee_id) JOIN enriched en USING (employee_id)"""),
    ("posts", """SELECT *, row_number() OVER (PARTITION BY department_name ORDER BY risk DESC, employee_id) AS n FROM people WHERE post"""),
    ("candidates", """SELECT *, row_number() OVER (PARTITION BY department_name ORDER BY score DESC, employee_id) AS n
                      FROM people WHERE NOT post AND able"""),
], """
SELECT p.department_name, p.employee_id AS holder_id, p.risk AS holder_risk, c.employee_id AS successor_id, c.score AS successor_score
FROM posts p LEFT JOIN candidates c USING (department_name, n)""")

# Pairs every employee with each of their models.
RECOMMEND_COURSES_SQL = with_ctes(FEATURES + [
    ("done", f"""SELECT DISTINCT userId AS employee_id, lower(componentID) AS course FROM learning_feed
                 WHERE {COMPLETION_STATUS} NOT IN ('IN PROGRESS', 'NOT STARTED')
                   AND ({COMPLETION_STATUS} = 'Completed' OR completionStatusId IS DISTINCT FROM '2' AND completionStatusId IS DISTINCT FROM '3'
                        AND upper(trim(completionStatus)) IN ('COURSE-COMPL', 'CERT-RECERT', 'BRIEF-COMPL', 'ONLINE-COMPL', 'MOOC-CMPL', 'COURSE-ATND',
                                                              'DOC-READ', 'TASK-C', 'CERT-REINST', 'CERT-COMPL', 'COMPLETED'))"""),
    ("models", """SELECT a.employee_id, m.employee_id AS model, count(*) OVER (PARTITION BY a.employee_id) AS models
                  FROM active a JOIN active m ON a.department_name = m.department_name AND a.employee_id <> m.employee_id
                   AND (m.job_level > a.job_level OR m.job_level = 3 AND a.job_level = 3)"""),
    ("counted", """SELECT m.employee_id, d.course, count(*) AS completed_by, count(*) / any_value(m.models) AS share
                   FROM models m JOIN done d ON d.employee_id = m.model GROUP BY m.employee_id, d.course"""),
], """
SELECT employee_id, row_number() OVER (PARTITION BY employee_id ORDER BY completed_by DESC, course) AS rank, course, completed_by, share
FROM counted ANTI JOIN done USING (employee_id, course) QUALIFY rank <= 5""")


def _snapshot(year: int) -> str:
    """The snapshot of one year end, from feeds cut off at that day."""
    day, later = f"DATE '{year}-12-31'", f"DATE '{year + 1}-12-31'"
    known = f"CAST(lastModifiedDateTime AT TIME ZONE 'UTC' AS DATE) <= {day}"
    names = {"newest", "locations", "employees", "reviews", "learning_titled", "learning", "compensation"}
    bodies = {name: body for name, body in CONFORMED if name in names}
    bodies["newest"] = NEWEST.replace("FROM workforce_feed", f"FROM workforce_feed WHERE {known} AND coalesce(startDate, DATE '1900-01-01') <= {day}")
    bodies["employees"] = EMPLOYEES.replace("SELECT n.userId AS employee_id", "SELECT n.startDate, n.userId AS employee_id")
    bodies["reviews"] += f" AND {known}"
    bodies["compensation"] += f" WHERE effective_date <= {day}"
    ctes = [*bodies.items(), ("latest_review", LATEST_REVIEW), ("pay_features", PAY_FEATURES),
            ("learnt", f"""SELECT userId AS employee_id, count(*) AS courses, sum(coalesce({whole('totalHours')}, 0)) AS hours
                           FROM (SELECT DISTINCT * FROM learning_feed WHERE {known}) WHERE {COMPLETION_STATUS} = 'Completed' GROUP BY userId""")]
    outcome = "CAST(NULL AS BOOLEAN)" if year == 2026 else "{}"
    return with_ctes([c for c in ctes if not c[0].startswith("learning")], f"""
SELECT {day} AS snapshot, e.employee_id, e.department_name, e.job_level, e.base_salary, {day} - e.startDate AS days_since_change,
  r.latest_performance_rating, coalesce(l.courses, 0) AS courses_completed, coalesce(l.hours, 0) AS total_learning_hours,
  coalesce(p.salary_growth_rate, 0) AS salary_growth_rate, {outcome.format("h.employment_status IS DISTINCT FROM 'Active'")} AS left_within_year,
  {outcome.format("coalesce(h.employment_status = 'Active', false) AND h.job_level > e.job_level")} AS promoted_within_year
FROM employees e LEFT JOIN latest_review r USING (employee_id) LEFT JOIN learnt l USING (employee_id) LEFT JOIN pay_features p USING (employee_id)
LEFT JOIN history h ON h.employee_id = e.employee_id AND h.valid_from <= {later} AND (h.valid_to IS NULL OR h.valid_to > {later})
WHERE e.employment_status = 'Active'""")


CAREER_SNAPSHOTS_SQL = with_ctes(HISTORY, " UNION ALL ".join(f"SELECT * FROM ({_snapshot(year)})" for year in range(2016, 2027)))
