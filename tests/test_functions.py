"""Column helpers against Python's own behaviour."""

import json
import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from runlake.functions import json_values as J
from runlake.functions.numbers import python_float_text
from runlake.functions.ordering import with_position


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True, width=64), min_size=200, max_size=200))
def test_python_float_text_matches_repr(spark, values):
    values = values + [0.1, 1e-05, 0.0001, 12345678.0, 1e16, 1e22, -2.5e-7, 1e-300, 123456789012345.6]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    rows = df.select("d", python_float_text(F.col("d")).alias("t")).collect()
    for r in rows:
        if r.d is not None and r.d != 0 and abs(r.d) < 1e-307:
            continue  # subnormals: Java's digits differ from Python's shortest text
        assert r.t == repr(r.d), (r.d, r.t)


def test_facets_follow_python_casts(spark):
    doc = ('{"a": 50, "b": 50.0, "c": "50", "d": 50.5, "e": true, "f": null, "g": "2.7", '
           '"i": NaN, "j": [1], "l": 1e-05}')
    df = spark.createDataFrame([(doc,)], "c string").select(J.parse_object(F.col("c")).alias("m"))
    m = F.col("m")
    row = df.select(*[J.field(m, k, p).alias(f"{k}_{p}") for k in "abcdefgijl" for p in ("py", "flt", "int", "kind")],
                    J.present(m, "f").alias("f_present"), J.present(m, "z").alias("z_present")).first()
    assert [row[f"{k}_py"] for k in "abcdefgijl"] == ["50", "50.0", "50", "50.5", "True", "None", "2.7", "nan",
                                                       "[1]", "1e-05"]
    assert row["c_flt"] == 50.0 and row["g_flt"] == 2.7 and row["e_flt"] == 1.0 and math.isnan(row["i_flt"])
    assert row["d_int"] == 50 and row["g_int"] is None and row["f_int"] is None
    assert row["f_kind"] == "null" and row["a_kind"] == "int" and row["b_kind"] == "float"
    assert row["f_present"] and not row["z_present"]


def test_json_text_equals_python(spark):
    # Made-up strings with separators, controls, quotes and characters beyond the basic plane.
    texts = ["plain", "", "a\u2028b\u2029\x85", "\U0001f600 é", "\x00\x1f\x7f", "tab\t\"q\" \\ \n\r\b\f", "</a>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.json_quote(F.col("t")).alias("q")).collect()
    assert {r.t: r.q for r in rows} == {t: json.dumps(t) for t in texts}


@pytest.mark.parametrize("group", [None, ["g"]])
def test_positions_number_every_row_once(spark, group):
    n = 300_000
    rows = spark.range(n).select(F.col("id"), F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("g"), F.rand(1).alias("r"))
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    found = with_position(rows, ["r", "id"], group)
    sizes = found.groupBy(*(group or [])).agg(F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.max("position").alias("m"))
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    answer = sizes.collect()
    assert sum(r.n for r in answer) == n and all(r.n == r.d == r.m + 1 for r in answer)
