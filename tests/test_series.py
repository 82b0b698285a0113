"""Time-series parsing against a plain Python reading of the same made-up files."""

import math
import re

from runlake.plans import artifacts
from runlake.sinks.files import wide_csv_lines, write_named_files

# Made-up files: mixed widths, p10 before p2, an extra column, CRLF, empty and nan cells,
# a header-only file, a trailing empty line and a last line whose time is not the latest.
FILES = {
    "results/run_a/timeseries.csv": ["time,p0,p1,p2", "0.0,1.0,2.0,3.0", "0.1,0.5,1.5,2.5"],
    "results/run_b/timeseries.csv": ["time,p0,p10,p2,p1,pressure,p3,p4,p5,p6,p7,p8,p9\r",
                                     "0.0," + ",".join(str(i) for i in range(12)) + "\r",
                                     "0.2,,nan,1,2,3,4,5,6,7,8,9,10\r", "0.1,1,1,1,1,1,1,1,1,1,1,1,1\r", ""],
    "results_ci/run c/timeseries.csv": ["time,p0"],
    "results/run_d/timeseries.csv": ["time,pressure", "0.0,5"],
}


def lines_df(spark):
    rows = [(path, i, line) for path, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def brute_force():
    out = {}
    for path, lines in FILES.items():
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
        head = lines[0].split(",")
        cols = sorted((int(h[1:]), i) for i, h in enumerate(head) if re.fullmatch(r"p\d+", h))
        if not cols:
            continue
        data = [ln for ln in lines[1:] if ln.strip()]
        for row_no, ln in enumerate(data):
            cells = ln.split(",")
            val = [float("nan") if cells[i].strip() in ("", "nan") else float(cells[i]) for _, i in cols]
            out[(path, row_no)] = (float(cells[head.index("time")]), val)
    return out


def same(a, b):
    return len(a) == len(b) and all((math.isnan(x) and math.isnan(y)) or x == y for x, y in zip(a, b))


def test_wide_files_hold_every_profile_at_a_full_uri(spark, tmp_path):
    # made-up profiles: missing cells, special values and many small files
    lines = [(f"results/run {i}/timeseries.csv", n, line) for i in range(40)
             for n, line in enumerate(["time,p0,p1,p2", f"0,{i}.5,,1e-05", "0.1,nan,-inf,12345678.0"])]
    spark.createDataFrame(lines, "path string, line_no bigint, line string").write.parquet(f"{tmp_path}/series_lines.parquet")
    found = artifacts.write_snapshots_wide(spark, str(tmp_path), f"file://{tmp_path}/out")
    wanted = artifacts.read_snapshots(spark, str(tmp_path))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect()))
    with open(f"{tmp_path}/out/results/run 7/timeseries.csv") as file:
        assert file.read() == "time,p0,p1,p2\n0.0,7.5,nan,1e-05\n0.1,nan,-inf,12345678.0"


def test_wide_lines_pad_short_profiles_and_leave_nulls_empty(spark):
    rows = [("a", 0, 0.0, [1.0, None, 2.5]), ("a", 1, None, [0.1]), ("a", 2, 2.0, None)]
    lines = wide_csv_lines(spark.createDataFrame(rows, "path string, row_no bigint, time double, u array<double>"))
    assert [r.line for r in lines.orderBy("line_no").collect()] == ["time,p0,p1,p2", "0.0,1.0,,2.5", ",0.1,,", "2.0,,,"]


def test_wide_files_are_shuffled_once_and_without_a_join(spark, tmp_path):
    rows = spark.createDataFrame([("a", 0, 0.0, [1.0])], "path string, row_no bigint, time double, u array<double>")
    written = write_named_files(wide_csv_lines(rows), str(tmp_path), "path", "line", order="line_no", arranged=True)
    plan = written._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "Join" not in plan
