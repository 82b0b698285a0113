"""Values that are rare in run files: nested and repeated keys, odd names and foreign payload files.

All files are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from helpers import doc_row, meta, metrics, run_docs
from runlake.operators.contracts import check_payload_texts
from runlake.plans import artifacts
from runlake.sinks.files import read_whole_files, write_named_files
from runlake.sources.run_docs import read_run_json
from runlake.sources.text_files import read_lines


def test_numbers_keep_the_spelling_of_the_file(spark, tmp_path):
    long = r'1.50, \" \\ ' * 20_000
    text = ('{"a": 1.50, "big": 123456789012345678901, "e":1E5,"neg": -0.10 , "s": "2.50", "q": "x\\": 3.50", "none": null, "t": true, "nan": NaN, '
            f'"low": -Infinity, "twice": 1.0, "twice": 2.00, "3.50": 4.50, "in": [1, {{"k": "{long}"}}], "long": "{long}"}}')
    docs = run_docs(spark, [doc_row("results", "r", "metadata.json", text), doc_row("results", "bad", "metadata.json", '{"a": 1.50'),
                            doc_row("results", "list", "metadata.json", "[1.50]"), doc_row("results", "none", "metadata.json", None)])
    rows = {r.dir_name: r.fields for r in read_run_json(docs).collect()}
    kept = rows.pop("r")
    assert rows == {"bad": None, "list": None, "none": None}
    nested = json.loads(kept.pop("in"))
    plain = json.loads(f'"{long}"')
    assert nested == [1, {"k": plain}] and kept.pop("long") == plain
    assert kept == {"a": "1.50", "big": "123456789012345678901", "e": "1E5", "neg": "-0.10", "s": "2.50", "q": 'x": 3.50', "none": None, "t": "true",
                    "nan": "NaN", "low": "-Infinity", "twice": "2.00", "3.50": "4.50"}
    docs.write.parquet(f"{tmp_path}/run_docs.parquet")
    (back,) = artifacts.write_run_json(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {k: v for k, v in back.fields.items() if k not in ("in", "long")} == kept and back.fields["long"] == plain


@pytest.mark.parametrize("name", ["a+b", "a b", "a%2Bb", "é"])
def test_folder_names_read_back(spark, tmp_path, name):
    write_named_files(spark.createDataFrame([(f"results/{name}/x.csv", "1")], "p string, t string"), str(tmp_path), "p", "t").count()
    assert read_whole_files(spark, str(tmp_path), "*.csv").first().rel_path == f"results/{name}/x.csv"
    assert read_lines(spark, str(tmp_path), "*.csv").first().rel_path == f"results/{name}/x.csv"


def payload(**changes) -> dict:
    m = meta("r")
    good = {"run_id": "r", "parameter_set": {k: m[k] for k in ("alpha", "nx", "dt")}, "performance_metrics": metrics(),
            "quality_metrics": {"converged": True, "steps": 10.0}, "execution_metrics": {"timestamp": "t", "platform": "p"}, "more": [1]}
    return {k: v for k, v in (good | changes).items() if v != "gone"}


def test_foreign_payload_files(spark):
    cases = [
        (json.dumps(payload()), "valid", []), ("", "unreadable", []), ("[1]", "unreadable", []), ('{"run_id": ', "unreadable", []), (None, "unreadable", []),
        (json.dumps(payload(performance_metrics=metrics(mx=0.1, mn=0.5))), "bad_rules", ["max_below_min"]),
        (json.dumps(payload(performance_metrics=metrics(ratio=0.6), quality_metrics={"converged": True, "steps": -1})), "bad_rules",
         ["converged_but_unstable", "negative_steps"]),
        (json.dumps(payload(run_id=5, quality_metrics="gone", parameter_set={"alpha": "0.1", "nx": 50.5, "dt": None})), "bad_contract",
         ["parameter_set.alpha", "parameter_set.nx", "quality_metrics", "run_id"]),
        (json.dumps(payload(performance_metrics=metrics(mx=float("nan")))), "valid", []),
        (json.dumps(payload(quality_metrics={"converged": True, "steps": float("nan")})), "bad_contract", ["quality_metrics.steps"]),
        (json.dumps(payload())[:-1] + ', "run_id": 1, "run_id": "last"}', "valid", []),
        (json.dumps(payload()).replace('"nx": 50', '"nx": "x", "nx": 50'), "valid", []),
    ]
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, content string")
    found = {r.i: (r.status, r.errors) for r in check_payload_texts(rows).collect()}
    assert found == {i: c[1:] for i, c in enumerate(cases)}


def test_grids_of_runs_with_repeated_keys_load(spark):
    text = json.dumps(meta("r"))[:-1] + ', "alpha": 7}'
    from runlake.operators import catalog as K

    made = K.ingest(run_docs(spark, [doc_row("results", "r", "metadata.json", text), doc_row("results", "r", "metrics.json", metrics())]))
    assert [r.param_value for r in made.parameters.filter("param_name = 'alpha'").collect()] == ["7"]
