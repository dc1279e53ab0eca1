"""SQL statements of the streaming and incremental results, for cross-checking the Spark jobs."""

from talentscope.plans.base_sql import CONFORMED, with_ctes

# Merging every extract of the workforce feed, in any batches and order, ends at the batch load's employees.
MERGED_EMPLOYEES_SQL = with_ctes(CONFORMED, """
SELECT employee_id, job_title, department_name, location_name, base_salary, employment_status, tenure_months
FROM employees""")

# What the learning stream ends at, however it was cut into batches.
DEPARTMENT_LEARNING_SQL = with_ctes(CONFORMED, """
SELECT coalesce(e.department_name, 'Unknown') AS department_name, CAST(date_trunc('month', l.completion_date) AS DATE) AS month,
       count(*) AS completions, CAST(sum(l.hours_completed) AS BIGINT) AS hours
FROM learning l LEFT JOIN employees e ON e.employee_id = l.employee_id
WHERE l.completion_status = 'Completed' GROUP BY ALL""")
