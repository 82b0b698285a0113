"""Queries over the run catalog: per-parameter aggregates, listings, lookups and filters."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, functions as F

from runlake.functions.numbers import text_to_float
from runlake.functions.ordering import top_n, with_position
from runlake.schemas import STABILITY_LIMIT

AGGREGATED_PARAMETERS = ["alpha", "nx", "dt"]

COMPARISONS = {"<": operator.lt, "<=": operator.le, "=": operator.eq, ">=": operator.ge, ">": operator.gt}


def compare(value: Column, op: str, threshold: float) -> Column:
    """``value op threshold``; NULL and NaN never pass."""
    if op not in COMPARISONS:
        raise ValueError(f"operator must be one of {sorted(COMPARISONS)}")
    return value.isNotNull() & ~F.isnan(value) & COMPARISONS[op](value, F.lit(float(threshold)))


def aggregate_by_parameter(metrics: DataFrame, parameters: DataFrame,
                           names: list[str] | None = None) -> DataFrame:
    """Per stored (param_name, param_value) of alpha, nx and dt: run count, peak temperature
    statistics, mean stability and the number of unstable runs, ordered by both keys as text."""
    names = names or AGGREGATED_PARAMETERS
    params = parameters.filter(F.col("param_name").isin(names))
    return aggregate_joined(metrics.join(params, "run_id"))


def aggregate_joined(joined: DataFrame) -> DataFrame:
    """``aggregate_by_parameter`` over rows of metrics already joined to parameter rows."""
    ratio = F.col("stability_ratio")
    grouped = joined.groupBy("param_name", "param_value").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.avg("max_temperature").alias("avg_max_temp"),
        F.min("max_temperature").alias("min_max_temp"),
        F.max("max_temperature").alias("max_max_temp"),
        F.avg(ratio).alias("avg_stability"),
        F.count_if(ratio > STABILITY_LIMIT).alias("unstable_runs"),
    )
    ordered = with_position(grouped, ["param_name", "param_value"])
    return ordered.select("position", "param_name", "param_value", "run_count", "avg_max_temp", "min_max_temp",
                          "max_max_temp", "avg_stability", "unstable_runs")


def registered_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Registered runs with peak temperature and stability ratio, NULL for runs without metrics."""
    return runs.join(metrics.select("run_id", "max_temperature", "stability_ratio"), "run_id", "left")


def list_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """``registered_runs`` newest first (NULL times last, ties by run_id)."""
    return newest_first(registered_runs(runs, metrics))


def newest_first(registered: DataFrame) -> DataFrame:
    shown = registered.select("run_id", "timestamp", "status", "max_temperature", "stability_ratio")
    ordered = with_position(shown, [F.col("timestamp").desc_nulls_last(), F.col("run_id").asc()])
    return ordered.select("position", "run_id", "timestamp", "status", "max_temperature", "stability_ratio")


def pivot_parameters(metrics: DataFrame, parameters: DataFrame, names: tuple[str, ...] = ("alpha", "nx")) -> DataFrame:
    """Each metrics row with the stored text of the named parameters (NULL when absent)."""
    wide = parameters.filter(F.col("param_name").isin(list(names))).groupBy("run_id").agg(
        *[F.max(F.when(F.col("param_name") == n, F.col("param_value"))).alias(n) for n in names]
    )
    return metrics.join(wide, "run_id", "left").select(
        "run_id", *names, "max_temperature", "stability_ratio", "energy_like_metric"
    )


def top_stable_variants(metrics: DataFrame, parameters: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stable runs (ratio <= 0.5) with the highest peak temperature.

    The limit is applied before the parameters are attached, so only n runs are joined.
    """
    best = hottest_stable(metrics, n)
    wide = pivot_parameters(best, parameters.join(best.select("run_id"), "run_id", "left_semi"))
    return best.select("rank", "run_id").join(wide, "run_id").select(
        "rank", "run_id", "max_temperature", "stability_ratio", "alpha", "nx", "energy_like_metric"
    )


def hottest_stable(metrics: DataFrame, n: int) -> DataFrame:
    stable = metrics.filter(compare(F.col("stability_ratio"), "<=", STABILITY_LIMIT))
    return top_n(stable, [F.col("max_temperature").desc_nulls_last(), F.col("run_id").asc()], n)


def filter_by_parameter(parameters: DataFrame, name: str = "alpha", op: str = ">", threshold: float = 0.05) -> DataFrame:
    """Runs whose named parameter, read as a number, passes ``op threshold``."""
    value = text_to_float(F.col("param_value"))
    return parameters.filter((F.col("param_name") == name) & compare(value, op, threshold)).select(
        "run_id", "param_value"
    )


def filter_by_metric(metrics: DataFrame, metric: str = "stability_ratio", op: str = "<=",
                     threshold: float = STABILITY_LIMIT) -> DataFrame:
    """Runs whose metric passes ``op threshold``; NULL and NaN never pass."""
    return metrics.filter(compare(F.col(metric), op, threshold)).select("run_id", F.col(metric).alias("value"))


def get_run(runs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Registry row per ``run`` request whose id matches exactly (case and spaces count)."""
    requests = lookups.filter((F.col("kind") == "run") & F.col("run_id").isNotNull()).select("request_id", "run_id")
    return requests.join(runs, "run_id").select(
        "request_id", "run_id", "timestamp", "status", "duration_ms", "git_commit_hash", "platform", "python_version"
    )


def run_counts(outcomes: DataFrame, listed: DataFrame) -> DataFrame:
    """Folders per ingest outcome, plus ``listed``: the number of listed runs."""
    per_outcome = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    total = listed.agg(F.count(F.lit(1)).alias("n")).select(F.lit("listed").alias("outcome"), "n")
    return per_outcome.unionByName(total)


def stability_by_status(listed: DataFrame, status: str = "SUCCESS") -> DataFrame:
    """run_id and stability ratio of listed runs with exactly this status."""
    return listed.filter(F.col("status") == status).select("run_id", "stability_ratio")
