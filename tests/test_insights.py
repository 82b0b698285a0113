"""Reply classification under the report contract."""

import datetime
import json

from helpers import doc_row, meta, metrics, run_docs
from runlake.plans import insights

GOOD = {"executive_summary": "ok", "best_variant": {"run_id": None, "reason": "r", "key_metrics": {"a": 1, "b": 0.5}},
        "tradeoffs": ["t1"], "anomalies_or_risks": [], "recommended_next_experiments": ["n1", "n2"],
        "confidence_score": 0.7, "confidence_justification": "j", "extra": True}


def replies(spark):
    bad_score = dict(GOOD, confidence_score=1.5)
    bool_metric = dict(GOOD, best_variant={"run_id": "x", "reason": "r", "key_metrics": {"a": True}})
    text_list = dict(GOOD, tradeoffs="not a list")
    missing = {k: v for k, v in GOOD.items() if k != "confidence_justification"}
    # Made-up replies: a good one, a fenced block, prose, a failed call and schema breaks.
    rows = [(1, json.dumps(GOOD)), (2, "```json\n" + json.dumps(GOOD) + "\n```"), (3, "Sure! Here it is."),
            (4, None), (5, json.dumps(bad_score)), (6, json.dumps(bool_metric)), (7, json.dumps(text_list)),
            (8, json.dumps(missing)), (9, "[1, 2]")]
    return spark.createDataFrame([(i, "run_x", r) for i, r in rows], "response_id bigint, run_id string, response string")


def test_model_calls_are_audited_and_made_once_per_run(spark, tmp_path):
    def client():  # made-up model that fails for one run
        def reply(system, user, temperature):
            if '"bad"' in user:
                raise TimeoutError("no answer")
            return "reply"
        return reply

    rows = [doc_row("results", d, f"{n}.json", doc) for d in ("a", "bad", "c") for n, doc in (("metadata", meta(d)), ("metrics", metrics()))]
    run_docs(spark, rows[:4]).write.parquet(f"{tmp_path}/1/run_docs.parquet")
    run_docs(spark, rows).write.parquet(f"{tmp_path}/2/run_docs.parquet")
    for step, known in (("1", 2), ("2", 3)):
        got = insights.generate_insights(spark, f"{tmp_path}/{step}", client, clock=step, out_dir=f"{tmp_path}/out", commits=2).collect()
        assert len(got) == known
    assert {(r.run_id, r.response, r.error) for r in got} == {("a", "reply", None), ("bad", None, "TimeoutError: no answer"), ("c", "reply", None)}
    audit = spark.read.parquet(f"{tmp_path}/out/audit").collect()
    assert {(r.run_id, r.timestamp) for r in audit} == {("a", "1"), ("bad", "1"), ("c", "2")} and len(audit) == 3
