"""SQL statements of the career histories and their reports, for cross-checking the Spark jobs."""

from talentscope.plans.base_sql import EMPLOYEES, FEATURES, LOCATIONS, NEWEST, TITLE_LEVEL, with_ctes

_START = "coalesce(startDate, DATE '1900-01-01')"
_VERSIONS = NEWEST.replace("SELECT *,", f"SELECT *, {_START} AS valid_from,").replace("PARTITION BY userId", f"PARTITION BY userId, {_START}")
_ROWS = EMPLOYEES.replace("SELECT n.userId AS employee_id", "SELECT n.userId AS employee_id, n.valid_from").replace("FROM newest n", "FROM versions n")
_HISTORY = """
SELECT employee_id, valid_from, lead(valid_from) OVER person AS valid_to, valid_to IS NULL AS is_current, department_name,
       job_title, job_level, location_name, base_salary, employment_status
FROM version_rows WINDOW person AS (PARTITION BY employee_id ORDER BY valid_from)"""
HISTORY = [("versions", _VERSIONS), ("locations", LOCATIONS), ("version_rows", _ROWS), ("history", _HISTORY)]

EMPLOYEE_HISTORY_SQL = with_ctes(HISTORY, "SELECT * FROM history")

CAREER_RECORD_SQL = with_ctes(HISTORY + [
    ("known", """SELECT employee_id, department_name <> lag(department_name) OVER (PARTITION BY employee_id ORDER BY valid_from) AS moved,
                        department_name FROM history WHERE department_name <> 'Unknown'"""),
    ("departments", """SELECT employee_id, count(DISTINCT department_name) AS worked, count(*) FILTER (moved) AS moves
                       FROM known GROUP BY employee_id"""),
    ("levels", """SELECT employee_id, valid_from, job_level > lag(job_level) OVER (PARTITION BY employee_id ORDER BY valid_from) AS up
                  FROM history"""),
], """
SELECT l.employee_id, coalesce(any_value(d.worked), 0) AS departments_worked, coalesce(any_value(d.moves), 0) AS department_moves,
       count(*) FILTER (l.up) AS promotions, max(l.valid_from) FILTER (l.up) AS last_promotion,
       coalesce(any_value(d.worked), 0) >= 2 AS cross_functional
FROM levels l LEFT JOIN departments d ON d.employee_id IS NOT DISTINCT FROM l.employee_id GROUP BY l.employee_id""")

TITLE_TRANSITIONS_SQL = with_ctes(HISTORY + [
    ("titled", """SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY valid_from)
                          - row_number() OVER (PARTITION BY employee_id, job_title ORDER BY valid_from) AS island
                  FROM history WHERE job_title IS NOT NULL"""),
    ("stays", "SELECT employee_id, job_title, min(valid_from) AS since FROM titled GROUP BY employee_id, job_title, island"),
    ("moves", """SELECT job_title AS from_title, since, lead(job_title) OVER p AS to_title, lead(since) OVER p AS next_since
                 FROM stays WINDOW p AS (PARTITION BY employee_id ORDER BY since)"""),
], f"""
SELECT from_title, to_title, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_title) AS share,
       {TITLE_LEVEL.replace('jobTitle', 'to_title')} - {TITLE_LEVEL.replace('jobTitle', 'from_title')} AS level_change,
       median(next_since - since) FILTER (since <> DATE '1900-01-01') AS median_days
FROM moves WHERE to_title IS NOT NULL GROUP BY from_title, to_title""")

# Looks up everyone's department at every month end and compares it with the month end before.
MONTHLY_HEADCOUNT_SQL = with_ctes(HISTORY + [
    ("ends", "SELECT last_day(d::DATE) AS month_end FROM range(DATE '2014-12-01', DATE '2027-01-01', INTERVAL 1 MONTH) r(d)"),
    ("people", "SELECT DISTINCT employee_id FROM history"),
    ("places", """SELECT e.month_end, p.employee_id, h.department_name AS now
                  FROM ends e CROSS JOIN people p LEFT JOIN history h
                    ON h.employee_id IS NOT DISTINCT FROM p.employee_id AND h.employment_status = 'Active'
                   AND h.valid_from <= e.month_end AND (h.valid_to IS NULL OR e.month_end < h.valid_to)"""),
    ("steps", "SELECT *, lag(now) OVER (PARTITION BY employee_id ORDER BY month_end) AS before FROM places"),
    ("sides", """SELECT month_end, now AS department_name, 1 AS here, CAST(before IS NULL AS INT) AS joined,
                        CAST(before <> now AS INT) AS moved_in, 0 AS leavers, 0 AS moved_out FROM steps WHERE now IS NOT NULL
                 UNION ALL
                 SELECT month_end, before, 0, 0, 0, CAST(now IS NULL AS INT), CAST(before <> now AS INT)
                 FROM steps WHERE before IS NOT NULL AND before IS DISTINCT FROM now"""),
], """
SELECT month_end, department_name, sum(here) AS headcount, sum(joined) AS joined, coalesce(sum(moved_in), 0) AS moved_in,
       sum(leavers) AS leavers, coalesce(sum(moved_out), 0) AS moved_out
FROM sides WHERE month_end > DATE '2014-12-31' GROUP BY month_end, department_name""")

DEPARTMENT_TEAM_SUMMARIES_SQL = with_ctes(FEATURES, """
SELECT department_name, members, least(15, members) AS listed, members - least(15, members) AS more,
  printf('%s Team (%d members):', department_name, members) || lines
  || CASE WHEN members > 15 THEN printf(chr(10) || '... and %d more team members', members - 15) ELSE '' END AS summary
FROM (SELECT department_name, count(*) AS members,
        string_agg(printf(chr(10) || '• %s %s - %s' || chr(10) || ' Performance: %.1f/5, Potential: %.0f%%', first_name, last_name,
                          coalesce(job_title, 'Unknown'), rating, 70 + 10 * (rating - 3)), '' ORDER BY n) FILTER (n <= 15) AS lines
      FROM (SELECT e.*, coalesce(r.latest_performance_rating, 3.5) AS rating,
                   row_number() OVER (PARTITION BY department_name ORDER BY employee_id) AS n
            FROM employees e LEFT JOIN latest_review r USING (employee_id))
      GROUP BY department_name)""")

PATCH_RECORD_SQL = with_ctes(FEATURES, """
SELECT employee_id, job_title,
  CASE WHEN employee_id = (SELECT min(employee_id) FROM employees WHERE department_name = 'Unknown') THEN 'Engineering'
       ELSE department_name END AS department_name, base_salary, employment_status
FROM employees""")


def _faults(feed: str, column: str, readable: str) -> str:
    value = f"trim({column}, ' ' || chr(9) || chr(10) || chr(13))"
    return (f"SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS rows, count(*) FILTER (coalesce({value}, '') = '') AS missing, "
            f"count(*) FILTER ({value} <> '' AND NOT coalesce({readable.format(v=value)}, false)) AS unreadable FROM {feed}")


_WHOLE = "regexp_full_match({v}, '[+-]?[0-9]+')"
_DECIMAL = "regexp_full_match({v}, '[+-]?[0-9]+([.][0-9]*)?')"
_DAY = "(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({v} AS DATE) IS NOT NULL)"
QUARANTINE_UNREADABLE_SQL = "\nUNION ALL\n".join(
    [_faults("workforce_feed", c, _WHOLE) for c in
     ("age", "annualSalary", "minimumPay", "maximumPay", "totalOrgTenureCalc", "totalPositionTenureCalc")]
    + [_faults("workforce_feed", c, "(" + _WHOLE + " AND TRY_CAST({v} AS BIGINT) IN (SELECT code FROM " + c + "_codes))")
       for c in ("department", "location")]
    + [_faults("review_feed", c, _DECIMAL) for c in ("currentPerformanceRating", "normalizedCurrentPerformanceRating")]
    + [_faults("learning_feed", c, _WHOLE) for c in ("totalHours", "finalScore")]
    + [_faults("learning_feed", "completionDate", _DAY)])
