"""The heat solver: explicit finite differences for a rod with cold ends.

Every run is stepped by one task, with numpy over its grid points, and its files are written
while it runs, so that a long run needs no more memory than a short one.  Runs are spread
over a fixed number of tasks: their rows are tiny, but the work behind them is not.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from runlake.schemas import METRIC_NAMES
from runlake.sinks.files import full_uri, open_filesystem

_METRIC_TYPES = ", ".join(f"{name} double" for name in METRIC_NAMES)


def start_profile(length: float, points: int) -> np.ndarray:
    """A warm spot in the middle of the rod's first unit of length."""
    return np.exp(-100 * (np.linspace(0, length, points) - 0.5) ** 2)


def saved_profiles(profile: np.ndarray, ratio: float, steps: int, every: int) -> Iterator[tuple[int, np.ndarray]]:
    """Step number and profile of the start, every ``every``-th step and the last step.

    ``ratio`` is alpha * dt / dx^2.  A profile is valid until the next one is asked for.
    """
    yield 0, profile
    profile = profile.copy()
    for step in range(1, steps + 1):
        profile[1:-1] += ratio * (profile[2:] - 2 * profile[1:-1] + profile[:-2])
        profile[0] = profile[-1] = 0
        if step % every == 0 or step == steps:
            yield step, profile


def profile_metrics(profile: np.ndarray, spacing: float, ratio: float) -> tuple[float, ...]:
    """Values in the order of ``METRIC_NAMES``."""
    return (float(profile.max()), float(profile.min()), float(profile.mean()), float((profile ** 2).sum() * spacing), ratio)


def simulate_runs(runs: DataFrame, storage_root: str, tasks: int | None = None) -> DataFrame:
    """Runs each row through the solver and writes its folder; returns ``run_key`` and the metrics.

    ``runs`` has ``run_key``, ``folder`` (within ``storage_root``), ``metadata_json``, ``L``,
    ``nx``, ``alpha``, ``dt``, ``steps`` and ``save_interval``.  A folder gets ``metadata.json``,
    ``timeseries.csv`` and ``metrics.json``, in this order, replacing earlier copies.  A run that
    cannot be simulated, such as one with a fractional number of points or too many for memory,
    has null metrics and no metrics file.
    """
    spark = runs.sparkSession
    uri = full_uri(spark, storage_root)

    def run(row, filesystem, base: str) -> tuple[float | None, ...]:
        folder = f"{base}/{row.folder}"
        filesystem.create_dir(folder, recursive=True)
        with filesystem.open_output_stream(f"{folder}/metadata.json") as file:
            file.write(row.metadata_json.encode())
        try:
            if row.nx != int(row.nx) or row.save_interval < 1:
                raise ValueError("a run needs whole numbers of points and of steps between profiles")
            profile = start_profile(row.L, int(row.nx))
        except (ValueError, OverflowError, MemoryError):
            return (None,) * len(METRIC_NAMES)
        spacing = row.L / (row.nx - 1)
        ratio = row.alpha * row.dt / (spacing * spacing)
        with filesystem.open_output_stream(f"{folder}/timeseries.csv", buffer_size=1 << 20) as file:
            file.write(",".join(["time", *(f"p{i}" for i in range(len(profile)))]).encode())
            for step, profile in saved_profiles(profile, ratio, row.steps, int(row.save_interval)):
                file.write(("\n" + ",".join(map(repr, [step * row.dt, *profile.tolist()]))).encode())
        metrics = profile_metrics(profile, spacing, ratio)
        with filesystem.open_output_stream(f"{folder}/metrics.json") as file:
            file.write(json.dumps(dict(zip(METRIC_NAMES, metrics, strict=True))).encode())
        return metrics

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(uri)
        for batch in batches:
            rows = [(row.run_key, *run(row, filesystem, base)) for row in batch.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=["run_key", *METRIC_NAMES])

    spread = runs.repartition(tasks or 4 * spark.sparkContext.defaultParallelism, "run_key")
    return spread.mapInPandas(simulate, f"run_key string, {_METRIC_TYPES}")


def peak_after(alpha: float, t_max: float, length: float, points: int) -> float:
    """The peak at ``t_max``, with steps of at most 0.9 of the stability limit that end there exactly."""
    spacing = length / (points - 1)
    steps = max(1, int(np.ceil(t_max * alpha / (0.45 * spacing * spacing))))
    ratio = alpha * (t_max / steps) / (spacing * spacing)
    *_, (_, last) = saved_profiles(start_profile(length, points), ratio, steps, steps)
    return float(last.max())


def calibrate_material(targets: DataFrame, target: str | Column = "target_temp", t_max: float = 0.5, length: float = 1.0,
                       points: int = 50, lowest: float = 1e-5, highest: float = 2.0, tolerance: float = 1e-6) -> DataFrame:
    """The diffusivity at which a fresh run's peak equals each distinct target, found by bisection.

    Returns ``target_temp``, ``alpha``, ``peak`` (of the run with that alpha), ``n_runs`` and
    ``status``: ``found``, or ``out_of_range`` with null results for a target that no alpha
    between ``lowest`` and ``highest`` reaches.  The peak falls as alpha grows, so halving the
    range on a logarithmic scale always closes in.  Null and NaN targets are skipped.
    """
    distinct = targets.select((F.col(target) if isinstance(target, str) else target).cast("double").alias("target_temp")).filter(
        "target_temp IS NOT NULL AND NOT isnan(target_temp)").distinct()

    def search(goal: float, ends: tuple[float, float]) -> tuple:
        if not ends[1] <= goal <= ends[0]:
            return goal, None, None, 2, "out_of_range"
        low, high, runs = lowest, highest, 2
        while True:
            alpha = float(np.sqrt(low * high))
            peak, runs = peak_after(alpha, t_max, length, points), runs + 1
            if abs(peak - goal) <= tolerance or high / low < 1 + 1e-12:
                return goal, alpha, peak, runs, "found"
            low, high = (alpha, high) if peak > goal else (low, alpha)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends = peak_after(lowest, t_max, length, points), peak_after(highest, t_max, length, points)
        for batch in batches:
            yield pd.DataFrame([search(goal, ends) for goal in batch["target_temp"]],
                               columns=["target_temp", "alpha", "peak", "n_runs", "status"])

    spread = distinct.repartition(4 * targets.sparkSession.sparkContext.defaultParallelism, "target_temp")
    return spread.mapInPandas(solve, "target_temp double, alpha double, peak double, n_runs bigint, status string")
