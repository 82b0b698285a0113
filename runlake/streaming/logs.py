"""Windowed log counts kept current as log lines stream in.

Lines are read as a file stream, parsed like the batch table, and aggregated in event-time
windows with a watermark, so state for old windows is dropped once no late line can reach
them.  Each micro-batch's updated window rows are written under their batch id; a replayed
batch overwrites its own folder, and the current answer is the latest row per window key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from runlake.schemas import LOG_LINES_SCHEMA
from runlake.sources.logs import is_error_record, read_logs, service_of

LATE_LIMIT = "6 days"


def log_stream(spark: SparkSession, folder: str, file_glob: str = "log_lines*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The log_lines Parquet files in ``folder`` as a stream of typed records.

    ``file_glob`` names files or folders of part files; new ones are picked up as they arrive.
    """
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return read_logs(reader.parquet(f"{folder.rstrip('/')}/{file_glob}"))


def stage_timing_windows(records: DataFrame, late_limit: str = LATE_LIMIT) -> DataFrame:
    """Hourly windows per event: lines, timed lines and their mean duration."""
    timed = F.col("duration_ms").isNotNull() & ~F.isnan("duration_ms")
    events = records.filter(F.col("event").isNotNull() & F.col("timestamp").isNotNull())
    return (
        events.withWatermark("timestamp", late_limit)
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "event")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(timed, F.lit(1))).alias("n_timed"),
             F.avg(F.when(timed, F.col("duration_ms"))).alias("mean_ms"))
        .select(F.col("w.start").alias("window_start"), "event", "n", "n_timed", "mean_ms")
    )


def error_run_windows(records: DataFrame, late_limit: str = LATE_LIMIT) -> DataFrame:
    """Error lines per service log, ten-minute window and run id; state holds one count for each."""
    errors = records.filter(F.col("parsed") & F.col("timestamp").isNotNull()
                            & is_error_record(F.col("level"), F.col("event")))
    return (
        errors.withColumn("service", service_of(F.col("source")))
        .withWatermark("timestamp", late_limit)
        .groupBy("service", F.window("timestamp", "10 minutes").alias("w"), "run_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("service", F.col("w.start").alias("window_start"), "run_id", "n")
    )


def error_counts(per_run: DataFrame) -> DataFrame:
    """Error lines and distinct runs among them, per service log and window."""
    return per_run.groupBy("service", "window_start").agg(
        F.sum("n").alias("n_errors"), F.count("run_id").alias("n_runs"))


def run_to_table(stream: DataFrame, out: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Run ``stream`` in update mode until all available input is processed; returns the
    current rows: the latest emitted row of each key."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_rows(stream.sparkSession, out, keys, stream.schema)


def latest_rows(spark: SparkSession, out: str, keys: list[str], schema) -> DataFrame:
    """The row of the highest batch per key among written batch folders."""
    try:
        written = spark.read.parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    value_cols = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max_by(F.struct(*value_cols), F.col("batch"))
    return written.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])
