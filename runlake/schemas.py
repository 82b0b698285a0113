"""Shared names, defaults and table schemas."""

from pyspark.sql import types as T

# Metadata keys written by the sweep runner itself; every other key is a run parameter.
SYSTEM_KEYS = ["actual_dt", "steps", "run_id", "git_commit_hash", "python_version", "platform", "created_at"]

# The five scalar metrics of a run, in their canonical order.
METRIC_NAMES = ["max_temperature", "min_temperature", "mean_temperature", "energy_like_metric", "stability_ratio"]

# Result roots in lookup priority order: main, smoke, CI.
ROOT_PRIORITY = ["results", "results_smoke", "results_ci"]

DEFAULT_ROOT = "results"

# Explicit-scheme stability threshold on alpha*dt/dx^2.
STABILITY_LIMIT = 0.5

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("git_commit_hash", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("python_version", T.StringType()),
])

PARAMETERS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("param_name", T.StringType()),
    T.StructField("param_value", T.StringType()),
])

METRICS_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]
)

RUN_DOCS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("root", T.StringType()),
    T.StructField("dir_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

LOG_FIELDS_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("logger", T.StringType()),
    T.StructField("correlation_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("duration_ms", T.StringType()),
    T.StructField("error", T.StringType()),
])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def ddl(schema: T.StructType) -> str:
    """A schema as ``name type, ...``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
