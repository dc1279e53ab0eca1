"""Finds feed values that the load jobs can't read and would replace by defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.functions.parse import ISO_DATE, WHOLE_NUMBER

DECIMAL = r"^[+-]?[0-9]+([.][0-9]*)?$"

# What a value of each checked column has to be: a whole number, a decimal number, a day or a listed code.
CHECKED = {
    "workforce_feed": {"age": "whole", "annualSalary": "whole", "minimumPay": "whole", "maximumPay": "whole",
                       "totalOrgTenureCalc": "whole", "totalPositionTenureCalc": "whole",
                       "department": "code", "location": "code"},
    "review_feed": {"currentPerformanceRating": "decimal", "normalizedCurrentPerformanceRating": "decimal"},
    "learning_feed": {"totalHours": "whole", "finalScore": "whole", "completionDate": "day"},
}


def _is_readable(value: Column, kind: str) -> Column:
    if kind == "day":
        return value.rlike(ISO_DATE) & value.try_cast("date").isNotNull()
    return value.rlike(DECIMAL if kind == "decimal" else WHOLE_NUMBER)


def checked_values(feed: DataFrame, name: str, columns: dict[str, str], codes: dict[str, DataFrame]) -> DataFrame:
    """Each checked value with its feed row as JSON, and whether it is missing or unreadable.

    A code must also equal, as a number, one in the ``code`` column of its list in ``codes``.
    """
    row = F.to_json(F.struct(*feed.columns))
    listed = feed
    for column in (c for c, kind in columns.items() if kind == "code"):
        known = codes[column].select(F.col("code").alias(f"_{column}")).distinct()
        number = F.regexp_replace(column, r"(?U)^\s+|\s+$", "").try_cast("bigint")
        listed = listed.join(known, number == F.col(f"_{column}"), "left")

    def checked(column: str, kind: str) -> Column:
        value = F.regexp_replace(column, r"(?U)^\s+|\s+$", "")
        missing = F.coalesce(value == "", F.lit(True))
        good = _is_readable(value, kind) & (F.col(f"_{column}").isNotNull() if kind == "code" else F.lit(True))
        return F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"), missing.alias("missing"),
                        (~missing & ~good).alias("unreadable"))

    return listed.select(F.lit(name).alias("feed"), row.alias("feed_row"),
                         F.explode(F.array(*[checked(c, kind) for c, kind in columns.items()])).alias("_v")) \
        .select("feed", "_v.*", "feed_row")


def fault_counts(values: DataFrame, spark: SparkSession) -> DataFrame:
    """Rows, missing and unreadable values of every checked column, also of an empty feed."""
    counted = values.groupBy("feed", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("missing").alias("missing"), F.count_if("unreadable").alias("unreadable"))
    every = spark.createDataFrame([(f, c) for f, columns in CHECKED.items() for c in columns], "feed string, column_name string")
    return every.join(counted, ["feed", "column_name"], "left").fillna(0)
