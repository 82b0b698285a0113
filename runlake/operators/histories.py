"""How far the temperatures of two runs lie apart over time, whatever their grids and saved times.

A history is cut into ranges of neighbouring saved profiles, so that a very long run spreads
over many rows.  Only ranges that overlap in time meet, and each pair of ranges is compared
in one piece of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from runlake.functions import json_values as J
from runlake.functions.ordering import with_position

RANGE_PROFILES = 64
NO_GAP = 1e-9  # smaller gaps are rounding


def rod_length(meta: Column) -> Column:
    """``L`` from metadata, 1.0 when absent; NULL unless it is a positive number."""
    is_number = J.field(meta, "L", "kind").isin("int", "float")
    L = F.when(J.present(meta, "L"), F.when(is_number, J.field(meta, "L", "num"))).otherwise(F.lit(1.0))
    return F.when((L > 0) & (L < float("inf")), L)


def history_ranges(snapshots: DataFrame, range_profiles: int = RANGE_PROFILES) -> DataFrame:
    """Each series' usable profiles by time, in ranges: path, range, lo, hi, times, profiles (end to end).

    Profiles need two points and finite numbers throughout; of equal times the last in the file
    counts.  The first profile of a range also ends the one before, so that neighbours always
    meet in one range.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable = snapshots.filter(finite(F.col("time")) & (F.size("u") > 1) & F.forall("u", finite))
    by_time = usable.groupBy("path", "time").agg(F.max_by("u", "row_no").alias("u"))
    placed = with_position(by_time, ["time"], group=["path"])
    own = F.floor(F.col("position") / range_profiles)
    border = (F.col("position") > 0) & (F.col("position") % range_profiles == 0)
    ranged = placed.withColumn("range", F.explode(F.when(border, F.array(own - 1, own)).otherwise(F.array(own))))
    points = F.sort_array(F.collect_list(F.struct("time", "u")))
    return ranged.groupBy("path", "range").agg(F.min("time").alias("lo"), F.max("time").alias("hi"), points.alias("points")).select(
        "path", "range", "lo", "hi", F.col("points.time").alias("times"), F.flatten("points.u").alias("profiles"))


def profiles_at(profiles: np.ndarray, length: float, x: np.ndarray) -> np.ndarray:
    """Each profile (row) at the places ``x`` of a rod of this length, linear between grid points."""
    cells = profiles.shape[1] - 1
    place = np.minimum(x * cells / length, cells)
    left = np.minimum(place.astype(np.int64), cells - 1)
    share = place - left
    return profiles[:, left] * (1 - share) + profiles[:, left + 1] * share


def range_gaps(times: np.ndarray, profiles: np.ndarray, length: float, other_times: np.ndarray, other_profiles: np.ndarray,
               other_length: float) -> tuple[np.ndarray, np.ndarray]:
    """At each of ``times``, which lie within ``other_times``: the largest gap and where it is.

    The difference of two piecewise linear profiles is largest at a grid point of either, or at an end.
    """
    shorter = min(length, other_length)
    grids = [np.arange(p.shape[1]) * (n / (p.shape[1] - 1)) for p, n in ((profiles, length), (other_profiles, other_length))]
    x = np.unique(np.minimum(np.concatenate([*grids, [shorter]]), shorter))
    after = np.searchsorted(other_times, times)
    before = np.maximum(after - 1, 0)
    span = np.where(after > before, other_times[after] - other_times[before], 1.0)
    share = np.where(after > before, (times - other_times[before]) / span, 1.0)[:, None]
    other = profiles_at(other_profiles, other_length, x)
    gaps = np.abs(profiles_at(profiles, length, x) - (other[before] * (1 - share) + other[after] * share))
    widest = gaps.argmax(axis=1)
    gap = gaps[np.arange(len(times)), widest]
    return np.where(gap < NO_GAP, 0.0, gap), x[widest]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            b_times, b_profiles, c_times, c_profiles = (
                row.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("b_times", "b_profiles", "c_times", "c_profiles"))
            first, lo, hi, b_length, c_length = (row.column(name)[0].as_py() for name in ("first", "c_lo", "c_hi", "b_length", "c_length"))
            # A border belongs to the range that it ends.
            asked = ((b_times >= lo) if first else (b_times > lo)) & (b_times <= hi)
            if asked.any():
                gap, x = range_gaps(b_times[asked], b_profiles.reshape(len(b_times), -1)[asked], b_length,
                                    c_times, c_profiles.reshape(len(c_times), -1), c_length)
                n = len(gap)
                pair = [pa.array([row.column(name)[0].as_py()] * n, pa.string()) for name in ("baseline", "candidate")]
                yield pa.RecordBatch.from_arrays([*pair, pa.array(b_times[asked]), pa.array(gap), pa.array(x)],
                                                 ["baseline", "candidate", "time", "gap", "x"])


def compare_histories(requests: DataFrame, lengths: DataFrame, snapshots: DataFrame, range_profiles: int = RANGE_PROFILES) -> DataFrame:
    """Per request and baseline time within the candidate's history: the largest temperature gap and its place.

    ``requests`` has request_id and the series paths ``baseline`` and ``candidate``; ``lengths``
    has path and ``length``.  Requests without a usable history or length on both sides have no
    rows.  Each pair of runs is compared once, however often it is asked for.
    """
    pairs = requests.select("baseline", "candidate").distinct()
    ranges = history_ranges(snapshots, range_profiles).join(lengths.filter("length IS NOT NULL"), "path")

    def side(prefix: str, name: str) -> DataFrame:
        return ranges.select(F.col("path").alias(name), F.col("range").alias(f"{prefix}_range"),
                             *[F.col(c).alias(f"{prefix}_{c}") for c in ("lo", "hi", "times", "profiles", "length")])

    meeting = pairs.join(side("b", "baseline"), "baseline").join(side("c", "candidate"), "candidate").filter(
        (F.col("b_lo") <= F.col("c_hi")) & (F.col("b_hi") >= F.col("c_lo")))
    pieces = meeting.select("baseline", "candidate", (F.col("c_range") == 0).alias("first"), "c_lo", "c_hi", "b_length", "c_length",
                            *[_own_profiles(name) for name in ("b_times", "b_profiles")], "c_times", "c_profiles")
    gaps = pieces.mapInArrow(_compare, "baseline string, candidate string, time double, gap double, x double")
    return requests.join(gaps, ["baseline", "candidate"]).select("request_id", "time", "gap", "x")


def _own_profiles(name: str) -> Column:
    """A baseline range without the border that it shares with the one before."""
    width = F.when(F.lit(name == "b_times"), F.lit(1)).otherwise((F.size("b_profiles") / F.size("b_times")).cast("int"))
    values = F.col(name)
    return F.when(F.col("b_range") == 0, values).otherwise(F.slice(values, width + 1, F.size(values) - width)).alias(name)
