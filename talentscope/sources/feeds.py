"""Declared schemas of the HR feeds and code lists, and their readers.

Feeds are read with their declared schema (no inference), so a job plans
without touching the data and Parquet scans get column pruning and filter
pushdown from the first projection onwards.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WORKFORCE_FEED = _schema(
    ("userId", S), ("personId", S), ("startDate", D), ("seqNumber", I), ("age", S),
    ("gender", S), ("department", S), ("jobTitle", S), ("location", S),
    ("employmentType", S), ("annualSalary", S), ("minimumPay", S), ("maximumPay", S),
    ("totalOrgTenureCalc", S), ("totalPositionTenureCalc", S), ("employmentStatus", S),
    ("lastModifiedDateTime", TS),
)

REVIEW_FEED = _schema(
    ("feedbackId", L), ("userId", S), ("formTemplateName", S), ("reviewPeriodStartDt", TS),
    ("reviewPeriodEndDt", D), ("currentPerformanceRating", S),
    ("normalizedCurrentPerformanceRating", S), ("feedbackText", S),
    ("lastModifiedDateTime", TS),
)

LEARNING_FEED = _schema(
    ("componentID", S), ("userId", S), ("learningItemId", S), ("learningItemName", S),
    ("completionDate", S), ("totalHours", S), ("finalScore", S), ("completionStatusId", S),
    ("completionStatus", S), ("lastModifiedDateTime", TS),
)

GOAL_PLAN = _schema(
    ("goal_id", S), ("employee_id", S), ("goal_title", S), ("goal_type", S),
    ("start_date", D), ("target_date", D), ("achievement_percentage", I), ("weight", I),
    ("status", S),
)

PAY_HISTORY = _schema(
    ("comp_id", S), ("employee_id", S), ("effective_date", D), ("base_salary", I),
    ("bonus_target_pct", I), ("equity_value", I), ("adjustment_reason", S),
)

DEPARTMENT_CODES = _schema(("code", L), ("department_name", S))

LOCATION_CODES = _schema(("code", L), ("location_name", S), ("entry_no", I))

FEED_SCHEMAS: dict[str, T.StructType] = {
    "workforce_feed": WORKFORCE_FEED,
    "review_feed": REVIEW_FEED,
    "learning_feed": LEARNING_FEED,
    "goal_plan": GOAL_PLAN,
    "pay_history": PAY_HISTORY,
    "department_codes": DEPARTMENT_CODES,
    "location_codes": LOCATION_CODES,
}

# Alternative spellings under which feed columns arrive, checked in this order
# after the declared name.
COLUMN_VARIANTS: dict[str, dict[str, list[str]]] = {
    "workforce_feed": {"startDate": ["start_date", "START_DATE", "startDateCalc", "effectiveStartDate"]},
    "learning_feed": {
        "userId": ["userID"],
        "componentID": ["componentId"],
        "learningItemId": ["learningItemID"],
        "completionDate": ["completion_date"],
        "totalHours": ["hoursCompleted", "cpeHours"],
        "finalScore": ["score"],
        "completionStatusId": ["completionStatusID"],
        "completionStatus": ["completion_status"],
    },
}

# First column of each input, used as its natural key in load reports.
FEED_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in FEED_SCHEMAS.items()}


def feed_path(data_dir: str, name: str) -> str:
    """Location of one feed under a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_source(path: str) -> str:
    """A path the streaming file source accepts for one feed.

    The streaming file source lists a folder (or a glob). A feed stored as a
    folder of files is used as it is; a feed stored as a single file is
    addressed by a glob that matches exactly that file name.
    """
    if os.path.isdir(path) or not path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def conform_columns(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of a feed from whatever columns the file carries.

    Each declared column is taken from its own name or the first present
    alternative spelling, cast to the declared type; a column found under no
    spelling becomes a typed NULL, so the conforming steps apply their
    defaults. This is decided from the file's schema when the plan is built.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    variants = COLUMN_VARIANTS.get(name, {})
    cols = []
    for field in FEED_SCHEMAS[name].fields:
        source = next((c for c in [field.name, *variants.get(field.name, [])] if c in present), None)
        value = F.col(f"`{source}`").cast(field.dataType) if source else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed or code list as its declared schema.

    A file that carries exactly the declared columns is read with the
    declared schema (no inference); otherwise its own schema is read from
    the file footers and the columns are conformed by ``conform_columns``.
    """
    path = feed_path(data_dir, name)
    found = spark.read.parquet(path)
    declared = FEED_SCHEMAS[name]
    if [f.name for f in found.schema.fields] == declared.fieldNames():
        return spark.read.schema(declared).parquet(path)
    return conform_columns(found, name)


def data_version(spark: SparkSession, data_dir: str) -> str:
    """A short text that changes when a feed file of the folder is added, removed or written again.

    Spark lists the files; their contents aren't read.
    """
    from pyspark.sql import functions as F

    from talentscope.session import path_exists

    paths = [p for p in (feed_path(data_dir, name) for name in FEED_SCHEMAS) if path_exists(spark, p)]
    if not paths:
        raise FileNotFoundError(f"no feeds in {data_dir}")
    files = spark.read.format("binaryFile").load(paths).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    total = files.agg(F.sum(F.col("file").cast("decimal(38,0)")).alias("files")).select(F.hex(F.xxhash64("files")))
    return total.first()[0].lower()


#: Feeds that not every company delivers.
OPTIONAL_FEEDS = ("goal_plan", "pay_history")


class Feeds:
    """Lazy access to all inputs of one data folder.

    ``Feeds(spark, dir).workforce_feed`` returns the DataFrame of that feed;
    each attribute builds a fresh scan, which is cheap because nothing is read
    until an action runs. Goals and pay changes may be absent and then read as
    an empty frame with the declared schema; any other missing feed is an
    error, so that a mistyped folder never empties a table.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in OPTIONAL_FEEDS:
            frame, _ = first_available([lambda: read_feed(self.spark, self.data_dir, name),
                                        lambda: self.spark.createDataFrame([], FEED_SCHEMAS[name])])
            return frame
        if name in FEED_SCHEMAS:
            return read_feed(self.spark, self.data_dir, name)
        raise AttributeError(name)


def first_available(readers: Iterable[Callable[[], DataFrame]],
                    required: Iterable[str] = ()) -> tuple[DataFrame, int]:
    """Return the first source that exists and carries the required columns.

    Each reader is tried in order; a reader is skipped only when its table is
    missing (``AnalysisException`` on planning) or it lacks a required column.
    Any other error propagates, so bugs are not hidden behind the fallback.
    Returns the DataFrame and the index of the reader used.
    """
    from pyspark.errors import AnalysisException

    required = list(required)
    last_error: Exception | None = None
    for index, reader in enumerate(readers):
        try:
            df = reader()
            missing = [c for c in required if c not in df.columns]
        except AnalysisException as err:
            last_error = err
            continue
        if not missing:
            return df, index
        last_error = ValueError(f"missing columns {missing}")
    raise LookupError(f"no source available: {last_error}")
