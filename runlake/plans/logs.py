"""Jobs over shipped application logs: typed table, errors, traces, latencies and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runlake.operators import logs as L
from runlake.session import scratch_path
from runlake.sources import logs as SL
from runlake.sources.tables import Tables
from runlake.streaming import logs as ST


def read_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipped line with its parsed fields and the raw text."""
    return SL.read_logs(Tables(spark, tables_dir).log_lines)


def log_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed log table (unparsable lines kept) and return it read back."""
    logs = SL.read_logs(Tables(spark, tables_dir).log_lines)
    typed = logs.select(
        "source", "line_no", "parsed", F.col("timestamp").alias("ts"), "level", "event", "run_id", "duration_ms",
        SL.is_error_record(F.col("level"), F.col("event")).alias("is_error"), "raw")
    out = (out_dir or scratch_path(spark, "logs")) + "/log_records"
    typed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def log_errors(spark: SparkSession, tables_dir: str, include_failed: bool = False) -> DataFrame:
    """Records logged at ERROR (optionally also failed events)."""
    return L.log_errors(read_logs(spark, tables_dir), include_failed)


def log_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trace request, every log line mentioning the requested id, in time order."""
    t = Tables(spark, tables_dir)
    return L.log_trace(SL.read_logs(t.log_lines), t.lookups)


def approx_stage_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per event."""
    return L.stage_latency(read_logs(spark, tables_dir))


def stream_stage_timings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly per-event counts and mean durations from the log stream (late lines counted)."""
    out = out_dir or scratch_path(spark, "stage-timings")
    stream = ST.stage_timing_windows(ST.log_stream(spark, tables_dir))
    return ST.run_to_table(stream, f"{out}/rows", f"{out}/checkpoint", ["window_start", "event"])


def stream_error_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Error lines and distinct runs per service and ten-minute window from the log stream."""
    out = out_dir or scratch_path(spark, "error-counts")
    stream = ST.error_run_windows(ST.log_stream(spark, tables_dir))
    return ST.error_counts(ST.run_to_table(stream, f"{out}/rows", f"{out}/checkpoint", ["service", "window_start", "run_id"]))


def stage_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Started, completed and failed stages per service, event family and day, to spot outages."""
    return L.stage_failure_rates(read_logs(spark, tables_dir))


def run_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stages of each correlation id: which completed, which failed and which never ended."""
    return L.run_timeline(read_logs(spark, tables_dir))
