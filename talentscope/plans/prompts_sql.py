"""SQL statements of the prompt-text results, for cross-checking the Spark jobs."""

from talentscope.operators.conform import FIRST_NAMES, LAST_NAMES
from talentscope.plans.base_sql import CONFORMED, FEATURES, u, with_ctes

_ENG = """
SELECT en.employee_id, en.department_name, en.job_title, en.performance_rating, en.potential_score,
       en.leadership_readiness, en.months_in_role, e.first_name, e.last_name, e.job_level
FROM enriched en JOIN employees e USING (employee_id)
WHERE coalesce(contains(lower(en.department_name), 'engineering'), false)
   OR coalesce(contains(lower(en.job_title), 'engineer'), false)
   OR coalesce(contains(lower(en.job_title), 'developer'), false)
   OR coalesce(contains(lower(en.job_title), 'software'), false)"""

KEYWORD_SEARCH_SQL = with_ctes(FEATURES + [("eng", _ENG)], """
SELECT employee_id, department_name, job_title, performance_rating, potential_score, leadership_readiness,
       months_in_role FROM eng""")

ENGINEERING_TEAM_SUMMARY_SQL = with_ctes(FEATURES + [("eng", _ENG), ("listed", """
SELECT * FROM eng ORDER BY employee_id LIMIT 20""")], """
SELECT members, listed, members - listed AS more,
  printf('Engineering Team Analysis (%d members):\n\n', members) || coalesce(body, '')
  || CASE WHEN members - listed > 0 THEN printf('\n... and %d more team members\n', members - listed) ELSE '' END AS summary
FROM (SELECT (SELECT count(*) FROM eng) AS members, least((SELECT count(*) FROM eng), 20) AS listed,
  (SELECT string_agg(printf('• %s %s - %s (%s)\n', first_name, last_name, coalesce(job_title, 'Unknown'),
                            CAST(job_level AS VARCHAR))
                     || printf('  Performance: %.1f/5, Months in Role: %d, Potential: %.0f%%, Leadership: %.0f%%\n',
                               performance_rating, months_in_role, potential_score, leadership_readiness), ''
                     ORDER BY employee_id) FROM listed) AS body)""")

CANDIDATE_SUMMARY_TEXT_SQL = with_ctes(FEATURES + [("short", """
SELECT row_number() OVER (ORDER BY potential_score DESC, performance_rating DESC, employee_id) AS rank, *
FROM enriched WHERE potential_score >= 70 AND leadership_readiness >= 60 AND performance_rating >= 3.5
                AND months_in_role >= 12
ORDER BY potential_score DESC, performance_rating DESC, employee_id LIMIT 15""")], """
SELECT count(*) AS candidates,
  printf('Top Internal Candidates (%d ranked):\n\n', count(*)) || coalesce(string_agg(
    printf('%d. %s %s\n', s.rank, e.first_name, e.last_name)
    || printf('   Current Role: %s in %s\n', coalesce(e.job_title, 'Unknown'), coalesce(e.department_name, 'Unknown'))
    || printf('   Performance: %.1f/5, Potential: %.0f%%, Leadership: %.0f%%, Tenure: %d months\n\n',
              s.performance_rating, s.potential_score, s.leadership_readiness, s.months_in_role), '' ORDER BY s.rank), '')
  AS summary
FROM short s LEFT JOIN employees e USING (employee_id)""")

EMPLOYEE_PROFILE_TEXT_SQL = with_ctes(FEATURES, """
SELECT employee_id, total_hours, distinct_courses, mean_goal_achievement,
  coalesce(job_title, 'Unknown role') || ' in ' || coalesce(department_name, 'Unknown')
  || printf(': %d learning hours over %d distinct courses, ', total_hours, distinct_courses)
  || CASE WHEN mean_goal_achievement IS NULL THEN 'no goals recorded'
          ELSE printf('mean goal achievement %.1f%%', CAST(round(CAST(mean_goal_achievement AS DECIMAL(30,9)), 1) AS DOUBLE)) END || ', '
  || CASE WHEN latest_performance_rating IS NULL THEN 'no review yet'
          ELSE printf('latest rating %.1f/5', latest_performance_rating) END || '.' AS profile_text
FROM (SELECT e.employee_id, e.job_title, e.department_name,
        coalesce((SELECT sum(hours_completed) FROM learning l WHERE l.employee_id = e.employee_id), 0) AS total_hours,
        (SELECT count(DISTINCT course_title) FROM learning l WHERE l.employee_id = e.employee_id) AS distinct_courses,
        (SELECT avg(achievement_percentage) FROM goals g WHERE g.employee_id = e.employee_id) AS mean_goal_achievement,
        lr.latest_performance_rating
      FROM employees e LEFT JOIN latest_review lr USING (employee_id))""")


def _names(items: list[str]) -> str:
    return "[" + ", ".join("'" + n + "'" for n in items) + "]"


PSEUDONYMISE_NAMES_SQL = f"""
SELECT employee_id,
  list_extract({_names(FIRST_NAMES)}, CAST({u("employee_id || ':first'")} % {len(FIRST_NAMES)} + 1 AS INTEGER)) AS first_name,
  list_extract({_names(LAST_NAMES)}, CAST({u("employee_id || ':last'")} % {len(LAST_NAMES)} + 1 AS INTEGER)) AS last_name
FROM (SELECT DISTINCT userId AS employee_id FROM workforce_feed)"""

UPSERT_RECORD_SQL = with_ctes(CONFORMED, """
SELECT employee_id, job_title, department_name, base_salary, employment_status FROM employees
WHERE employee_id <> '900001'
UNION ALL
SELECT '900001', 'Data Engineer', coalesce((SELECT department_name FROM department_codes WHERE code = 1030), 'Unknown'),
       84500, 'Active'""")

