"""Planning ahead: successors for manager posts, and courses that more senior colleagues have taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentscope.operators.conform import RECOGNISED_COMPLETION_CODES, completion_status
from talentscope.operators.ranking import ordered_rank
from talentscope.operators.scoring import meets_promotion_bars

MANAGER_LEVEL = 3
FINISHED = ["Completed", *(c for c in RECOGNISED_COMPLETION_CODES if c not in ("IN PROGRESS", "NOT STARTED"))]


def succession_plan(scored: DataFrame) -> DataFrame:
    """The posts of each department by risk of losing their holder, and its promotion candidates by talent score, paired in order.

    A post is an active employee at manager level; posts that no candidate is
    left for have no successor. Posts and candidates are numbered within
    their department without any task holding all of a department.
    """
    post = F.col("job_level") == MANAGER_LEVEL
    people = scored.where(post | meets_promotion_bars()).select(
        "department_name", post.alias("post"), "employee_id", F.when(post, F.col("risk_adjusted")).otherwise(F.col("talent_score")).alias("value"))
    placed = ordered_rank(people, [-F.round("value", 6), F.col("employee_id")], ["department_name", "post"], "place")
    posts = placed.where("post").select("department_name", "place", F.col("employee_id").alias("holder_id"), F.col("value").alias("holder_risk"))
    candidates = placed.where("not post").select("department_name", "place", F.col("employee_id").alias("successor_id"),
                                                 F.col("value").alias("successor_score"))
    return posts.join(candidates, ["department_name", "place"], "left").drop("place")


def _looked_up_to_by(level: Column) -> Column:
    """The job levels whose people take those of ``level`` as their models: all below, and managers each other."""
    return F.filter(F.array(*map(F.lit, range(1, MANAGER_LEVEL + 1))), lambda own: (own < level) | ((own == level) & (own == MANAGER_LEVEL)))


def recommend_courses(active: DataFrame, learning_feed: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` courses that most of an employee's models have completed and the employee has not.

    Models are the colleagues of the same department at a higher job level;
    for managers, the other managers. Courses are ranked once for each
    department and level. Who has completed c courses finds the answer among
    the first c + n of that list, so nobody meets all of it.
    """
    people = active.select("employee_id", "department_name", "job_level")
    finished = completion_status(F.col("completionStatusId"), F.col("completionStatus")).isin(FINISHED)
    done = learning_feed.where(finished & F.col("componentID").isNotNull()) \
        .select(F.col("userId").alias("employee_id"), F.lower("componentID").alias("course")).distinct()
    group = ["department_name", "job_level"]

    def for_learners(counted: DataFrame) -> DataFrame:
        return counted.withColumn("job_level", F.explode(_looked_up_to_by(F.col("job_level"))))

    own = done.join(people, "employee_id")
    popular = for_learners(own.groupBy(*group, "course").agg(F.count(F.lit(1)).alias("takers"))) \
        .groupBy(*group, "course").agg(F.sum("takers").alias("completed_by"))
    models = for_learners(people.groupBy(*group).agg(F.count(F.lit(1)).alias("members"))).groupBy(*group) \
        .agg((F.sum("members") - F.when(F.col("job_level") == MANAGER_LEVEL, 1).otherwise(0)).alias("models"))
    listed = popular.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("completed_by"), "course"))) \
        .join(models, group)
    reach = F.coalesce("finished", F.lit(0)).cast("int") + n
    open_places = people.join(own.groupBy("employee_id").agg(F.count(F.lit(1)).alias("finished")), "employee_id", "left") \
        .select("employee_id", *group, F.explode(F.sequence(F.lit(1), reach)).alias("place"))
    ranked = open_places.join(listed, [*group, "place"]).join(done, ["employee_id", "course"], "left_anti") \
        .withColumn("rank", F.row_number().over(Window.partitionBy("employee_id").orderBy("place")))
    return ranked.where(F.col("rank") <= n).select("employee_id", "rank", "course", "completed_by",
                                                   (F.col("completed_by") / F.col("models")).alias("share"))
