"""Gaps between two runs over time, against a plain search at many places.  All runs are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from helpers import  run_docs
from runlake.operators import histories as H

NAN = float("nan")


def series(rng, times, n):
    return [(t, [rng.uniform(0, 2) for _ in range(n)]) for t in times]


def plain_gaps(baseline, b_length, candidate, c_length):
    """The largest gap at each baseline time, looked for at every grid point and border."""
    candidate = dict(candidate)  # the last of equal times
    moments = sorted(candidate)
    found = {}
    for t, u in sorted(dict(baseline).items()):
        if not moments[0] <= t <= moments[-1]:
            continue
        end = min(b_length, c_length)
        grids = [np.linspace(0, b_length, len(u)), np.linspace(0, c_length, len(candidate[moments[0]]))]
        places = [x for x in [*grids[0], *grids[1], end] if x <= end]
        found[t] = max(abs(np.interp(x, grids[0], u) - np.interp(t, moments, [np.interp(x, grids[1], candidate[m]) for m in moments]))
                       for x in places)
    return found


@pytest.mark.parametrize("range_profiles", [64, 2, 1])  # histories whole, and in ranges
def test_gaps_equal_a_plain_search(spark, range_profiles):
    rng = random.Random(5)
    runs = {"a": (1.0, series(rng, [0, 0.1, 0.25, 0.4, 0.7, 0.7, 0.9], 5)), "b": (0.75, series(rng, [0.1, 0.2, 0.3, 0.4, 0.55, 0.8], 8)),
            "one": (2.0, series(rng, [0.4], 3)), "late": (1.0, series(rng, [5, 6], 3))}
    rows = [(path, i, float(t), u) for path, (_, saved) in runs.items() for i, (t, u) in enumerate(saved)]
    rows += [("a", 20, NAN, [1.0, 2.0]), ("a", 21, 0.3, [1.0, NAN]), ("a", 22, 0.3, [1.0, None]), ("a", 23, 0.3, [1.0]), ("a", 24, None, [1.0, 1.0]),
             ("unusable", 0, 0.1, [float("inf"), 0.0])]
    snapshots = spark.createDataFrame(rows, "path string, row_no bigint, time double, u array<double>")
    lengths = spark.createDataFrame([*((p, n) for p, (n, _) in runs.items()), ("unusable", 1.0)], "path string, length double")
    asked = [(i, b, c) for i, (b, c) in enumerate([(b, c) for b in [*runs, "unusable"] for c in [*runs, "unusable"]])] + [(99, "a", "b")]
    requests = spark.createDataFrame(asked, "request_id bigint, baseline string, candidate string")
    got = H.compare_histories(requests, lengths, snapshots, range_profiles).collect()
    want = {(i, t): gap for i, b, c in asked if "unusable" not in (b, c)
            for t, gap in plain_gaps(runs[b][1], runs[b][0], runs[c][1], runs[c][0]).items()}
    assert len(got) == len(want)
    assert {(r.request_id, r.time): r.gap for r in got} == pytest.approx(want)
    assert all(r.gap == 0 for r in got if asked[min(r.request_id, 25)][1] == asked[min(r.request_id, 25)][2])
