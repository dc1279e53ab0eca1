"""SQL building blocks that restate the conformed tables in plain SQL.

These common table expressions (DuckDB dialect, over views named like the
feeds) define the same tables as the Spark jobs, written independently from
the stated rules of each step. Query-level SQL in the ``*_sql`` modules is built
from them with ``with_ctes``; the test suite runs both engines and compares.
"""

from __future__ import annotations

from talentscope.operators.conform import (COURSE_CATEGORY_RULES, COURSE_SUBJECTS, FIRST_NAMES, LAST_NAMES,
                                           RECOGNISED_COMPLETION_CODES)


def with_ctes(ctes: list[tuple[str, str]], select: str) -> str:
    """WITH name AS (body), ... followed by the final SELECT."""
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes) + "\n" + select


def u(expr: str) -> str:
    """Integer of the first 7 hex digits of md5(expr)."""
    return f"CAST(('0x' || substr(md5({expr}), 1, 7)) AS BIGINT)"


def whole(expr: str, dtype: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN TRY_CAST(trim({expr}) AS {dtype}) END)"


def num(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END)")


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _list(items: list[str]) -> str:
    return "[" + ", ".join(_quote(i) for i in items) + "]"


def _contains_any(expr: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains({expr}, {_quote(w)})" for w in words) + ")"


AS_OF = "DATE '2027-01-01'"

# Versions equal in (start date, sequence, extraction time) but different in
# content are ordered by the remaining columns, NULL lowest.
_VERSION_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "personId", "age", "gender", "department", "jobTitle", "location", "employmentType",
    "annualSalary", "minimumPay", "maximumPay", "totalOrgTenureCalc", "totalPositionTenureCalc", "employmentStatus",
    "startDate"])

NEWEST = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY coalesce(startDate, DATE '1900-01-01') DESC,
                               seqNumber DESC, lastModifiedDateTime DESC, {_VERSION_TIE_BREAK}) AS _rn
  FROM workforce_feed) WHERE _rn = 1"""

LOCATIONS = "SELECT code, arg_max(location_name, entry_no) AS location_name FROM location_codes GROUP BY code"

TITLE_LEVEL = ("CASE WHEN " + _contains_any("jobTitle", ["Manager", "Director", "VP", "Chief"]) + " THEN 3 WHEN "
               + _contains_any("jobTitle", ["Senior", "Lead", "Principal", "Staff"]) + " THEN 2 ELSE 1 END")

EMPLOYMENT_TYPE = (f"CASE {whole('employmentType')} WHEN 3631 THEN 'Full-time' WHEN 3637 THEN 'Part-time' "
                   f"WHEN 3638 THEN 'Contract' ELSE 'Other' END")

ACTIVE = "upper(trim({c})) IN ('A', 'ACTIVE', 'ACT')"

_DIGITS = whole("regexp_replace(userId, '[^0-9]', '', 'g')")
SALARY_SOURCE = ("CASE WHEN annualSalary IS NOT NULL THEN 'annual' "
                 f"WHEN {whole('minimumPay')} IS NOT NULL AND {whole('maximumPay')} IS NOT NULL THEN 'range' "
                 "ELSE 'default' END")
SALARY = (f"CAST(CASE WHEN annualSalary IS NOT NULL THEN coalesce({whole('annualSalary')}, 0) "
          f"WHEN {whole('minimumPay')} IS NOT NULL AND {whole('maximumPay')} IS NOT NULL THEN "
          f"CASE WHEN {whole('maximumPay')} < {whole('minimumPay')} THEN {whole('minimumPay')} "
          f"ELSE {whole('minimumPay', 'BIGINT')} + ({u('userId')} % "
          f"({whole('maximumPay', 'BIGINT')} - {whole('minimumPay', 'BIGINT')} + 1)) END ELSE 0 END AS INTEGER)")

EMPLOYEES = f"""
SELECT n.userId AS employee_id,
  coalesce(n.personId, CASE WHEN {_DIGITS} IS NOT NULL THEN 'PER' || CAST(CAST({_DIGITS} AS BIGINT) + 50000 AS VARCHAR)
                            ELSE 'PER' || CAST({u('n.userId')} AS VARCHAR) END) AS person_id,
  coalesce({whole('n.age')}, 30) AS age,
  n.gender, n.department,
  coalesce(d.department_name, 'Unknown') AS department_name,
  n.jobTitle AS job_title,
  {TITLE_LEVEL.replace('jobTitle', 'n.jobTitle')} AS job_level,
  n.location,
  coalesce(l.location_name, 'Australia') AS location_name,
  {EMPLOYMENT_TYPE.replace('employmentType', 'n.employmentType')} AS employment_type,
  {SALARY.replace('annualSalary', 'n.annualSalary').replace('minimumPay', 'n.minimumPay').replace('maximumPay', 'n.maximumPay').replace('userId', 'n.userId')} AS base_salary,
  coalesce({whole('n.totalOrgTenureCalc')}, 0) AS tenure_months,
  coalesce({whole('n.totalPositionTenureCalc')}, 0) AS months_in_current_role,
  CASE WHEN {ACTIVE.format(c='n.employmentStatus')} THEN 'Active' ELSE n.employmentStatus END AS employment_status,
  CAST({AS_OF} - CAST(30 * coalesce({whole('n.totalOrgTenureCalc')}, 0) AS INTEGER) AS DATE) AS hire_date,
  CAST({AS_OF} - CAST(30 * coalesce({whole('n.totalPositionTenureCalc')}, 0) AS INTEGER) AS DATE) AS current_job_start_date,
  list_extract({_list(FIRST_NAMES)}, CAST({u("n.userId || ':first'")} % {len(FIRST_NAMES)} + 1 AS INTEGER)) AS first_name,
  list_extract({_list(LAST_NAMES)}, CAST({u("n.userId || ':last'")} % {len(LAST_NAMES)} + 1 AS INTEGER)) AS last_name
FROM newest n
LEFT JOIN department_codes d ON d.code = {whole('n.department', 'BIGINT')}
LEFT JOIN locations l ON l.code = {whole('n.location', 'BIGINT')}"""

REVIEWS = f"""
SELECT DISTINCT ON (feedbackId)
  CAST(feedbackId AS VARCHAR) AS review_id, userId AS employee_id, reviewPeriodEndDt AS review_date,
  {num('currentPerformanceRating')} AS overall_rating,
  coalesce({num('normalizedCurrentPerformanceRating')}, 3.0) AS competency_rating,
  coalesce(CAST(trunc(20 * {num('normalizedCurrentPerformanceRating')}) AS INTEGER), 60) AS goals_achievement,
  coalesce(CAST(year(reviewPeriodStartDt AT TIME ZONE 'UTC') AS INTEGER), 2024) AS review_period,
  CAST(NULL AS VARCHAR) AS reviewer_id, 'Completed' AS status
FROM review_feed WHERE {num('currentPerformanceRating')} > 0"""


COURSE_TITLE_FROM_CODE = ("CASE regexp_extract(lower(componentID), '^[a-z]*') "
                          + " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in COURSE_SUBJECTS.items())
                          + " ELSE 'Course' END || ' (' || componentID || ')'")

COURSE_CATEGORY = ("CASE " + " ".join(f"WHEN regexp_matches(lower(course_title), {_quote(p)}) THEN {_quote(c)}"
                                      for p, c in COURSE_CATEGORY_RULES) + " ELSE 'Technical Skills' END")

COMPLETION_STATUS = (
    "CASE WHEN completionStatusId = '1' THEN 'Completed' WHEN completionStatusId = '2' THEN 'In Progress' "
    "WHEN completionStatusId = '3' THEN 'Not Started' "
    f"WHEN upper(trim(completionStatus)) IN ({', '.join(_quote(c) for c in RECOGNISED_COMPLETION_CODES)}) "
    "THEN upper(trim(completionStatus)) "
    "WHEN completionStatus IS NOT NULL AND trim(completionStatus) <> '' THEN completionStatus "
    "ELSE 'Not Started' END")

LEARNING_TITLED = f"""
SELECT userId AS employee_id,
  coalesce(learningItemId, 'LRN' || CAST({u("concat_ws('|', userId, componentID)")} AS VARCHAR)) AS learning_id,
  CASE WHEN learningItemName IS NOT NULL AND trim(learningItemName) <> '' THEN learningItemName
       ELSE {COURSE_TITLE_FROM_CODE} END AS course_title,
  coalesce(CASE WHEN regexp_full_match(completionDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(completionDate AS DATE) END, {AS_OF}) AS completion_date,
  coalesce({whole('totalHours')}, 0) AS hours_completed,
  {COMPLETION_STATUS} AS completion_status,
  {whole('finalScore')} AS score
FROM (SELECT DISTINCT * FROM learning_feed WHERE userId IS NOT NULL)"""

LEARNING = f"""
SELECT employee_id, learning_id, course_title, {COURSE_CATEGORY} AS category, completion_date, hours_completed,
       completion_status, score
FROM learning_titled"""

GOALS = "SELECT DISTINCT ON (goal_id) goal_id, employee_id, goal_title, goal_type, start_date, target_date, " \
        "achievement_percentage, weight, status FROM goal_plan"

COMPENSATION = "SELECT comp_id, employee_id, effective_date, base_salary, bonus_target_pct, equity_value, " \
               "adjustment_reason FROM pay_history"

LATEST_REVIEW = """
SELECT employee_id, review_id AS latest_review_id, review_date, overall_rating AS latest_performance_rating,
       goals_achievement AS latest_goals_achievement, competency_rating AS latest_competency_rating
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
                                   ORDER BY review_date DESC NULLS LAST, CAST(review_id AS BIGINT) DESC) AS _rn
      FROM reviews WHERE employee_id IS NOT NULL) WHERE _rn = 1"""

REVIEW_TREND = """
SELECT employee_id,
  CASE WHEN count(*) < 2 THEN 'Stable'
       WHEN max(CASE WHEN _rn = 1 THEN overall_rating END) > max(CASE WHEN _rn = 2 THEN overall_rating END) THEN 'Improving'
       WHEN max(CASE WHEN _rn = 1 THEN overall_rating END) < max(CASE WHEN _rn = 2 THEN overall_rating END) THEN 'Declining'
       ELSE 'Stable' END AS performance_trend
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
                                   ORDER BY review_date DESC NULLS LAST, CAST(review_id AS BIGINT) DESC) AS _rn
      FROM reviews WHERE employee_id IS NOT NULL) WHERE _rn <= 2 GROUP BY employee_id"""

PAY_FEATURES = """
SELECT employee_id,
  max(CASE WHEN _rn = 1 THEN bonus_target_pct END) AS current_bonus_target,
  max(CASE WHEN _rn = 1 THEN equity_value END) AS current_equity_value,
  CASE WHEN max(CASE WHEN _rn = 1 THEN base_salary END) IS NULL OR max(CASE WHEN _rn = 2 THEN base_salary END) IS NULL THEN 0.0
       WHEN max(CASE WHEN _rn = 2 THEN base_salary END) = 0 THEN 0.0
       ELSE (CAST(max(CASE WHEN _rn = 1 THEN base_salary END) AS DOUBLE) - max(CASE WHEN _rn = 2 THEN base_salary END))
            / max(CASE WHEN _rn = 2 THEN base_salary END) END AS salary_growth_rate
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) AS _rn
      FROM compensation WHERE employee_id IS NOT NULL) WHERE _rn <= 2 GROUP BY employee_id"""

LEARNING_FEATURES = """
SELECT employee_id, count(learning_id) AS courses_completed, CAST(sum(hours_completed) AS BIGINT) AS total_learning_hours,
       avg(score) AS avg_learning_score, count(DISTINCT category) AS learning_categories_count
FROM learning WHERE completion_status = 'Completed' GROUP BY employee_id"""

GOAL_FEATURES = """
SELECT employee_id, count(*) AS total_goals, avg(achievement_percentage) AS avg_goal_achievement,
       count(CASE WHEN achievement_percentage >= 100 THEN 1 END) AS goals_exceeded,
       count(DISTINCT goal_type) AS goal_types_count
FROM goals GROUP BY employee_id"""

ACTIVE_EMPLOYEES = "SELECT * FROM employees WHERE " + ACTIVE.format(c="employment_status")

DEPARTMENT_STATS = """
SELECT a.department, coalesce(avg(a.base_salary), 0) AS dept_avg_salary,
       coalesce(avg(lr.latest_performance_rating), 0) AS dept_avg_performance,
       coalesce(avg(a.tenure_months), 0) AS dept_avg_tenure,
       coalesce(stddev_samp(a.base_salary), 0) AS dept_salary_std
FROM active a LEFT JOIN latest_review lr USING (employee_id) GROUP BY a.department"""


def months_between(later: str, earlier: str) -> str:
    """Spark's months_between for dates, rounded to 8 decimals."""
    same_or_ends = (f"(day({later}) = day({earlier}) OR "
                    f"(day({later}) = day(last_day({later})) AND day({earlier}) = day(last_day({earlier}))))")
    whole_months = f"(12 * (year({later}) - year({earlier})) + month({later}) - month({earlier}))"
    return (f"round(CASE WHEN {same_or_ends} THEN {whole_months} "
            f"ELSE {whole_months} + (day({later}) - day({earlier})) / 31.0 END, 8)")


MASTER = f"""
SELECT a.employee_id, a.age, a.gender, a.department, coalesce(a.department_name, 'Unknown') AS department_name,
  a.job_title, a.job_level, a.location, coalesce(a.location_name, 'Unknown') AS location_name, a.employment_type,
  a.base_salary, a.tenure_months, a.months_in_current_role,
  lr.latest_performance_rating, lr.latest_goals_achievement, lr.latest_competency_rating,
  coalesce(rt.performance_trend, 'Stable') AS performance_trend,
  coalesce(lf.courses_completed, 0) AS courses_completed, coalesce(lf.total_learning_hours, 0) AS total_learning_hours,
  coalesce(lf.avg_learning_score, 70.0) AS avg_learning_score,
  coalesce(lf.learning_categories_count, 0) AS learning_categories_count,
  coalesce(gf.total_goals, 0) AS total_goals, coalesce(gf.avg_goal_achievement, 75.0) AS avg_goal_achievement,
  coalesce(gf.goals_exceeded, 0) AS goals_exceeded, coalesce(gf.goal_types_count, 0) AS goal_types_count,
  coalesce(pf.current_bonus_target, 0) AS current_bonus_target,
  coalesce(pf.current_equity_value, 0) AS current_equity_value,
  coalesce(pf.salary_growth_rate, 0.0) AS salary_growth_rate,
  coalesce(ds.dept_avg_salary, 0.0) AS dept_avg_salary, coalesce(ds.dept_avg_performance, 0.0) AS dept_avg_performance,
  coalesce(ds.dept_avg_tenure, 0.0) AS dept_avg_tenure, coalesce(ds.dept_salary_std, 0.0) AS dept_salary_std,
  coalesce({months_between(AS_OF, 'lr.review_date')}, 0.0) AS months_since_last_review
FROM active a
LEFT JOIN latest_review lr USING (employee_id)
LEFT JOIN review_trend rt USING (employee_id)
LEFT JOIN learning_features lf USING (employee_id)
LEFT JOIN goal_features gf USING (employee_id)
LEFT JOIN pay_features pf USING (employee_id)
LEFT JOIN department_stats ds ON ds.department = a.department"""

MASTER_WITH_RATIOS = """
SELECT *,
  coalesce(CAST(base_salary AS DOUBLE) / nullif(dept_avg_salary, 0), 1.0) AS salary_to_dept_avg,
  coalesce(CAST(tenure_months AS DOUBLE) / nullif(dept_avg_tenure, 0), 1.0) AS tenure_to_dept_avg,
  coalesce(CAST(total_learning_hours AS DOUBLE) / nullif(tenure_months, 0), 0.0) AS learning_hours_per_month,
  coalesce(CAST(base_salary AS DOUBLE) / nullif(tenure_months, 0), 0.0) AS salary_per_month_tenure,
  latest_performance_rating * tenure_months AS performance_x_tenure,
  latest_performance_rating * greatest(salary_growth_rate, 0.0) AS performance_x_salary_growth
FROM master_base"""

ENRICHED = """
SELECT e.employee_id, e.department_name, e.job_title,
  coalesce(lr.latest_performance_rating, 3.5) AS performance_rating,
  coalesce(lr.latest_competency_rating, 3.5) AS competency_rating,
  e.job_level AS current_level, e.months_in_current_role AS months_in_role, e.tenure_months AS months_in_company,
  75 + 10 * (coalesce(lr.latest_performance_rating, 3.5) - 3) AS engagement_score,
  70 + 10 * (coalesce(lr.latest_performance_rating, 3.5) - 3) AS potential_score,
  60 + 10 * (coalesce(lr.latest_performance_rating, 3.5) - 3) AS leadership_readiness,
  30 - 10 * (coalesce(lr.latest_performance_rating, 3.5) - 3) AS flight_risk,
  CASE WHEN coalesce(lr.latest_performance_rating, 3.5) >= 4 THEN 'Rising'
       WHEN coalesce(lr.latest_performance_rating, 3.5) <= 2.5 THEN 'Declining' ELSE 'Stable' END AS performance_trend,
  e.employment_status
FROM employees e LEFT JOIN latest_review lr USING (employee_id)"""

LABELS = """
SELECT employee_id,
  CASE WHEN latest_performance_rating IS NOT NULL THEN
    0.4 * latest_performance_rating / 5 + 0.25 * 10 * greatest(salary_growth_rate, 0.0)
    + 0.2 * least(total_learning_hours / 100.0, 1.0) + 0.15 * avg_goal_achievement / 100 END AS career_success_score,
  CASE WHEN latest_performance_rating IS NOT NULL THEN
    0.3 * latest_performance_rating / 5 + 0.25 * least(learning_categories_count / 5.0, 1.0)
    + 0.2 * avg_goal_achievement / 100 + 0.15 * greatest(10 * salary_growth_rate, 0.0)
    + 0.1 * least(total_learning_hours / 50.0, 1.0) END AS potential_score,
  (CASE WHEN latest_performance_rating < 3 THEN 0.3 ELSE 0.0 END + CASE WHEN months_in_current_role > 36 THEN 0.25 ELSE 0.0 END
   + CASE WHEN salary_growth_rate < 0.02 THEN 0.2 ELSE 0.0 END + CASE WHEN total_learning_hours < 10 THEN 0.15 ELSE 0.0 END
   + CASE WHEN avg_goal_achievement < 60 THEN 0.1 ELSE 0.0 END) AS flight_risk_score,
  greatest(least(30.0 * latest_performance_rating / 5
     + CASE WHEN months_in_current_role BETWEEN 12 AND 36 THEN 25 - 0.5 * abs(months_in_current_role - 24) ELSE 10.0 END
     + 20.0 * least(total_learning_hours / 40.0, 1.0) + 15.0 * avg_goal_achievement / 100
     + 10.0 * greatest(500 * salary_growth_rate, 0.0), 100.0), 0.0) AS readiness_score,
  months_in_current_role, performance_trend, latest_performance_rating
FROM master"""

LABELS_FLAGGED = """
SELECT employee_id, career_success_score, potential_score, flight_risk_score, readiness_score,
  CASE WHEN career_success_score >= 0.5 AND latest_performance_rating >= 2.5 AND months_in_current_role >= 3
            AND performance_trend <> 'Declining' THEN 1 ELSE 0 END AS promotion_ready,
  CASE WHEN flight_risk_score > 0.5 THEN 1 ELSE 0 END AS high_flight_risk,
  CASE WHEN potential_score >= 0.6 AND latest_performance_rating >= 3 AND performance_trend <> 'Declining'
       THEN 1 ELSE 0 END AS high_potential
FROM label_scores"""

# Dependency-ordered CTE sets.
CONFORMED = [("newest", NEWEST), ("locations", LOCATIONS), ("employees", EMPLOYEES), ("reviews", REVIEWS),
             ("learning_titled", LEARNING_TITLED), ("learning", LEARNING), ("goals", GOALS),
             ("compensation", COMPENSATION)]
FEATURES = CONFORMED + [
    ("active", ACTIVE_EMPLOYEES), ("latest_review", LATEST_REVIEW), ("review_trend", REVIEW_TREND),
    ("pay_features", PAY_FEATURES), ("learning_features", LEARNING_FEATURES), ("goal_features", GOAL_FEATURES),
    ("department_stats", DEPARTMENT_STATS), ("master_base", MASTER), ("master", MASTER_WITH_RATIOS),
    ("enriched", ENRICHED)]
WITH_LABELS = FEATURES + [("label_scores", LABELS), ("labels", LABELS_FLAGGED)]
