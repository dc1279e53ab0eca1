"""SQL statements of the load-stage results, for cross-checking the Spark jobs."""

from talentscope.plans.base_sql import (CONFORMED, EMPLOYMENT_TYPE, LOCATIONS, NEWEST, SALARY, SALARY_SOURCE,
                                        TITLE_LEVEL, COURSE_CATEGORY, COURSE_TITLE_FROM_CODE, COMPLETION_STATUS,
                                        ACTIVE, with_ctes, whole)

NEWEST_FEED_VERSION_SQL = with_ctes([("newest", NEWEST)], "SELECT * FROM newest")

DEPARTMENT_LOOKUP_SQL = f"""
SELECT f.department, {whole('f.department', 'BIGINT')} AS code, coalesce(d.department_name, 'Unknown') AS department_name,
       f.rows
FROM (SELECT department, count(*) AS rows FROM workforce_feed GROUP BY department) f
LEFT JOIN department_codes d ON d.code = {whole('f.department', 'BIGINT')}"""

LOCATION_LOOKUP_SQL = with_ctes([("locations", LOCATIONS)], f"""
SELECT f.location, {whole('f.location', 'BIGINT')} AS code, coalesce(l.location_name, 'Australia') AS location_name,
       f.rows
FROM (SELECT location, count(*) AS rows FROM workforce_feed GROUP BY location) f
LEFT JOIN locations l ON l.code = {whole('f.location', 'BIGINT')}""")

EMPLOYMENT_TYPE_MAP_SQL = f"""
SELECT employmentType, {EMPLOYMENT_TYPE} AS employment_type, count(*) AS rows
FROM workforce_feed GROUP BY employmentType"""

ACTIVE_EMPLOYEES_SQL = with_ctes([("newest", NEWEST)], f"""
SELECT userId, employmentStatus AS raw_status, 'Active' AS employment_status
FROM newest WHERE {ACTIVE.format(c='employmentStatus')}""")

TITLE_LEVEL_SQL = f"SELECT jobTitle, {TITLE_LEVEL} AS job_level, count(*) AS rows FROM workforce_feed GROUP BY jobTitle"

COURSE_TITLE_FROM_CODE_SQL = f"""
SELECT componentID, {COURSE_TITLE_FROM_CODE} AS course_title, count(*) AS rows
FROM learning_feed WHERE learningItemName IS NULL OR trim(learningItemName) = '' GROUP BY componentID"""

COURSE_CATEGORY_SQL = with_ctes(CONFORMED, f"SELECT DISTINCT course_title, {COURSE_CATEGORY} AS category FROM learning")

COMPLETION_STATUS_MAP_SQL = f"""
SELECT completionStatusId, completionStatus, {COMPLETION_STATUS} AS completion_status, count(*) AS rows
FROM learning_feed GROUP BY completionStatusId, completionStatus"""

SALARY_RESOLVE_SQL = with_ctes([("newest", NEWEST)], f"SELECT userId, {SALARY_SOURCE} AS source, {SALARY} AS base_salary FROM newest")

LOAD_EMPLOYEES_SQL = with_ctes(CONFORMED, "SELECT * FROM employees")
LOAD_REVIEWS_SQL = with_ctes(CONFORMED, "SELECT * FROM reviews")
LOAD_LEARNING_SQL = with_ctes(CONFORMED, "SELECT * FROM learning")
LOAD_GOALS_SQL = with_ctes(CONFORMED, "SELECT * FROM goals")
LOAD_COMPENSATION_SQL = with_ctes(CONFORMED, "SELECT * FROM compensation")

MISSING_REVIEWS_SQL = with_ctes(CONFORMED, """
SELECT * FROM (
  SELECT e.employee_id,
         NOT EXISTS (SELECT 1 FROM reviews r WHERE r.employee_id = e.employee_id) AS no_review,
         NOT EXISTS (SELECT 1 FROM learning l WHERE l.employee_id = e.employee_id) AS no_learning
  FROM employees e) WHERE no_review OR no_learning""")

FEED_ROW_COUNTS_SQL = """
SELECT 'workforce_feed' AS table_name, count(*) AS row_count, count(DISTINCT userId) AS distinct_keys FROM workforce_feed
UNION ALL SELECT 'review_feed', count(*), count(DISTINCT feedbackId) FROM review_feed
UNION ALL SELECT 'learning_feed', count(*), count(DISTINCT componentID) FROM learning_feed
UNION ALL SELECT 'goal_plan', count(*), count(DISTINCT goal_id) FROM goal_plan
UNION ALL SELECT 'pay_history', count(*), count(DISTINCT comp_id) FROM pay_history
UNION ALL SELECT 'department_codes', count(*), count(DISTINCT code) FROM department_codes
UNION ALL SELECT 'location_codes', count(*), count(DISTINCT code) FROM location_codes"""

HEADCOUNT_BY_DEPARTMENT_SQL = with_ctes(CONFORMED, """
SELECT department_name, employment_status, count(*) AS headcount FROM employees
GROUP BY department_name, employment_status""")

ENTITY_LOOKUP_SQL = with_ctes(CONFORMED, """
SELECT CASE p WHEN 0 THEN 'id' WHEN 1 THEN 'person' ELSE 'any' END AS match, employee_id, person_id, job_title,
       department_name
FROM (SELECT *, CASE WHEN employee_id = '100007' THEN 0 WHEN person_id = 'PER150007' THEN 1 ELSE 2 END AS p
      FROM employees) ORDER BY p, employee_id LIMIT 1""")

LOAD_ALL_FEEDS_SQL = with_ctes(CONFORMED, """
SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'performance', (SELECT count(*) FROM reviews)
          + (SELECT count(*) FROM employees e WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.employee_id = e.employee_id))
UNION ALL SELECT 'learning', (SELECT count(*) FROM learning)
          + (SELECT count(*) FROM employees e WHERE NOT EXISTS (SELECT 1 FROM learning l WHERE l.employee_id = e.employee_id))
UNION ALL SELECT 'goals', count(*) FROM goals
UNION ALL SELECT 'compensation', count(*) FROM compensation""")
