"""talentscope: workforce analytics as Spark DataFrame jobs.

The library conforms raw HR feeds (core workforce versions, review feedback,
learning completions, goals, pay history) into fixed tables, builds a
per-employee feature table, derives rule labels and scores, trains and
evaluates Spark ML models, ranks the workforce, matches employees to next
roles and publishes key-checked tables and prompt-ready text.

Layout:
    sources    reading feeds with declared schemas, writing tables
    functions  column-expression helpers (parsing, hashing, rule cascades)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs taking (spark, data_dir) and returning a DataFrame
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
