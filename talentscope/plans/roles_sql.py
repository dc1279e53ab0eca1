"""SQL statements of the role-matching results, for cross-checking the Spark jobs."""

from talentscope.operators.roles import (ENGINEERING_LADDER, EXPERT_MEASURES, LEADING_MEASURES, RISK_TEXTS,
                                         ROLE_BASE_MULTIPLIER, ROLE_BASELINE_MONTHS, STRENGTHS)
from talentscope.plans.base_sql import with_ctes
from talentscope.plans.scoring_sql import SCORED


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_LADDER_VALUES = ", ".join(f"({i + 1}, {_q(t)}, {lvl}, {_q(d)}, {b if b is not None else 'NULL'})"
                           for i, (t, lvl, d, b) in enumerate(ENGINEERING_LADDER))

ROLES = f"""
SELECT m.employee_id, m.job_level, m.department_name, r.ladder_position, r.role_title, r.target_level,
       r.target_department
FROM master m JOIN (VALUES {_LADDER_VALUES}) r(ladder_position, role_title, target_level, target_department, bound)
  ON m.department_name = 'Engineering' AND (r.bound IS NULL OR greatest(m.job_level, 1) < r.bound)
UNION ALL
SELECT employee_id, job_level, department_name, 1, 'Senior ' || department_name || ' Professional',
       greatest(job_level, 1) + 1, department_name FROM master WHERE department_name <> 'Engineering'
UNION ALL
SELECT employee_id, job_level, department_name, 2, department_name || ' Manager', greatest(job_level, 1) + 2,
       department_name FROM master WHERE department_name <> 'Engineering'"""

_BASE = "CASE role_title " + " ".join(f"WHEN {_q(k)} THEN {v}" for k, v in ROLE_BASE_MULTIPLIER.items()) + " ELSE 1.0 END"
_MONTHS = "CASE role_title " + " ".join(f"WHEN {_q(k)} THEN {v}" for k, v in ROLE_BASELINE_MONTHS.items()) + " ELSE 12 END"

ROLE_ROWS = f"""
SELECT r.*, coalesce(r.target_department <> r.department_name, true) AS is_cross_functional,
  greatest(0, r.target_level - r.job_level) AS level_jump,
  en.performance_rating, en.leadership_readiness, en.potential_score, en.engagement_score,
  m.total_learning_hours, m.months_in_current_role, l.readiness_score
FROM roles r LEFT JOIN enriched en USING (employee_id) LEFT JOIN master m USING (employee_id)
LEFT JOIN labels l USING (employee_id)"""

SCORED_ROLES = f"""
SELECT *,
  {_BASE}
  * CASE WHEN target_level - greatest(job_level, 1) = 0 THEN 1.05 WHEN target_level - greatest(job_level, 1) = 2 THEN 0.9
         WHEN target_level - greatest(job_level, 1) >= 3 THEN 0.75 ELSE 1.0 END
  * CASE WHEN is_cross_functional THEN 0.85 ELSE 1.0 END
  * CASE WHEN contains(role_title, 'Manager') AND leadership_readiness >= 75 THEN 1.1
         WHEN contains(role_title, 'Manager') AND leadership_readiness < 65 THEN 0.85 ELSE 1.0 END
  * CASE WHEN (contains(role_title, 'Engineer') OR contains(role_title, 'Architect')) AND performance_rating >= 4.5
         THEN 1.05 ELSE 1.0 END AS multiplier,
  least(greatest(
    CASE WHEN contains(role_title, 'Manager') AND leadership_readiness < 70 THEN 0.15
         WHEN contains(role_title, 'Manager') AND leadership_readiness >= 80 THEN -0.05 ELSE 0.0 END
    + CASE WHEN contains(role_title, 'Product Manager') THEN 0.20 ELSE 0.0 END
    + CASE WHEN contains(role_title, 'Architect') AND total_learning_hours < 30 THEN 0.10 ELSE 0.0 END
    + CASE WHEN performance_rating >= 4.5 THEN -0.05 WHEN performance_rating < 3.5 THEN 0.10 ELSE 0.0 END,
    0.0), 0.3) AS penalty
FROM role_rows"""

RANKED = f"""
SELECT *, CAST(round(CAST(least(greatest(18 + 47 * exp(-2 * (role_rank / greatest(1, k - 1))) + 10 * (multiplier - 1), 15.0), 70.0)
                               AS DECIMAL(30,9)), 1) AS DOUBLE) AS probability,
  least(greatest(readiness_score * (1 - penalty), 35.0), 90.0) AS readiness_raw,
  {_MONTHS} AS base_months
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY employee_id ORDER BY multiplier DESC, ladder_position) - 1 AS INTEGER)
                AS role_rank,
             count(*) OVER (PARTITION BY employee_id) AS k FROM scored_roles)"""

_SENIOR = f"""CASE WHEN contains(role_title, 'Senior') THEN 5 ELSE 0 END + CASE WHEN contains(role_title, 'Manager') THEN 10 ELSE 0 END
  + CASE WHEN contains(role_title, 'Lead') THEN 8 ELSE 0 END + CASE WHEN probability >= 80 THEN 5 ELSE 0 END"""

_MONTHS_NEEDED = """CASE WHEN readiness_raw >= 85 THEN greatest(3, base_months - 9) WHEN readiness_raw >= 75 THEN greatest(6, base_months - 6)
       WHEN readiness_raw >= 65 THEN base_months WHEN readiness_raw >= 55 THEN base_months + 6 ELSE base_months + 12 END"""

_M6 = "CASE WHEN months_in_current_role = 0 THEN 6 ELSE months_in_current_role END"
_RISKS = (f"list_filter([CASE WHEN performance_rating < 3.5 THEN {_q(RISK_TEXTS['performance'])} END, "
          f"CASE WHEN {_M6} < 12 THEN {_q(RISK_TEXTS['tenure'])} END, "
          f"CASE WHEN contains(role_title, 'Manager') AND leadership_readiness < 70 THEN {_q(RISK_TEXTS['leadership'])} END, "
          f"CASE WHEN is_cross_functional THEN {_q(RISK_TEXTS['cross'])} END], lambda x: x IS NOT NULL)[1:2]")



def _strengths(measures: list[str]) -> str:
    items = ", ".join(f"CASE WHEN {m} >= {STRENGTHS[m][0]} THEN replace({_q(STRENGTHS[m][1])}, '%d', "
                      f"CAST(CAST(floor({m}) AS BIGINT) AS VARCHAR)) END" for m in measures)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)[1:3]"


_SUCCESS = (f"CASE WHEN contains(role_title, 'Manager') OR contains(role_title, 'Lead') THEN {_strengths(LEADING_MEASURES)} "
            f"ELSE {_strengths(EXPERT_MEASURES)} END")

PREDICTIONS = f"""
SELECT employee_id, role_title, target_level, is_cross_functional, role_rank, probability,
  CASE WHEN probability > 75 THEN 'High' WHEN probability > 60 THEN 'Medium' ELSE 'Low' END AS confidence,
  CAST(round(CAST(readiness_raw AS DECIMAL(30,9)), 1) AS DOUBLE) AS readiness,
  CASE WHEN {_MONTHS_NEEDED} <= 6 THEN '3-6 months' WHEN {_MONTHS_NEEDED} <= 12 THEN '6-12 months'
       WHEN {_MONTHS_NEEDED} <= 18 THEN '12-18 months' WHEN {_MONTHS_NEEDED} <= 24 THEN '18-24 months'
       ELSE '24+ months' END AS timeline,
  CAST(15 + {_SENIOR} AS VARCHAR) || '-' || CAST(25 + {_SENIOR} AS VARCHAR) || '%' AS salary_increase,
  {_RISKS} AS risk_factors,
  {_SUCCESS} AS success_factors,
  multiplier, penalty, ladder_position, target_department, level_jump
FROM ranked"""

ROLE_CTES = SCORED + [("roles", ROLES), ("role_rows", ROLE_ROWS), ("scored_roles", SCORED_ROLES), ("ranked", RANKED),
                      ("predictions", PREDICTIONS)]

NEXT_ROLES_SQL = with_ctes(ROLE_CTES, "SELECT employee_id, ladder_position, role_title, target_level, target_department, "
                                      "is_cross_functional, level_jump FROM predictions")
ROLE_COMPATIBILITY_SQL = with_ctes(ROLE_CTES, "SELECT employee_id, role_title, multiplier FROM predictions")
SKILL_GAP_PENALTY_SQL = with_ctes(ROLE_CTES, "SELECT employee_id, role_title, penalty FROM predictions")
ROLE_PROBABILITY_SQL = with_ctes(ROLE_CTES, "SELECT employee_id, role_title, role_rank, probability, confidence "
                                            "FROM predictions")
READINESS_TIMELINE_SQL = with_ctes(ROLE_CTES, "SELECT employee_id, role_title, readiness, timeline FROM predictions")
RISK_FACTORS_SQL = with_ctes(ROLE_CTES, "SELECT employee_id, role_title, risk_factors FROM predictions")
SUCCESS_FACTORS_SQL = with_ctes(ROLE_CTES, "SELECT employee_id, role_title, success_factors FROM predictions")
SALARY_UPLIFT_SQL = with_ctes(ROLE_CTES, "SELECT employee_id, role_title, salary_increase FROM predictions")
CAREER_PREDICTIONS_SQL = with_ctes(ROLE_CTES, """
SELECT employee_id, role_title, target_level, is_cross_functional, role_rank, probability, confidence, readiness,
       timeline, salary_increase, risk_factors, success_factors FROM predictions""")
