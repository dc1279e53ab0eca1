"""Laws of the scoring, role and prompt jobs on the smallest data folder."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from talentscope.operators.text import DEFAULT_INSTRUCTION
from talentscope.plans import prompts, scoring


def test_talent_scores_within_clamps_and_one_category(spark, small_dir):
    rows = scoring.talent_scores(spark, small_dir).collect()
    assert rows and all(30.0 <= r.talent_score <= 100.0 for r in rows)
    assert {r.talent_category for r in rows} <= {"Ready for Promotion", "High Potential", "Steady Performer",
                                                  "Top Performer", "Developing", "Needs Development"}


def test_adjusted_scores_within_clamps(spark, small_dir):
    for r in scoring.adjusted_scores(spark, small_dir).collect():
        assert 35.0 <= r.readiness_adjusted <= 95.0
        assert 0.0 <= r.risk_adjusted <= 0.85
        assert 0.0 <= r.potential_probability <= 1.0


def test_prompt_is_instruction_plus_row_json(spark, small_dir):
    talent = scoring.talent_table(spark, small_dir)
    rows = {r.employee_id: r.asDict() for r in talent.collect()}
    for p in prompts.employee_prompt(spark, small_dir).collect():
        assert p.prompt.startswith(DEFAULT_INSTRUCTION)
        record = json.loads(p.prompt[len(DEFAULT_INSTRUCTION):])
        expected = {k: v for k, v in rows[p.employee_id].items() if v is not None}
        assert record == expected


def test_talent_table_key_is_unique(spark, small_dir):
    talent = scoring.talent_table(spark, small_dir)
    assert talent.groupBy("employee_id").count().filter(F.col("count") > 1).count() == 0
    assert talent.filter(F.col("employee_id").isNull()).count() == 0
