"""Builders of small made-up input tables for tests."""

from __future__ import annotations

import datetime as dt
import json

RUN_DOCS_DDL = ("path string, root string, dir_name string, file_name string, content string, "
                "size_bytes bigint, modified_at timestamp")


def doc_row(root, dir_name, file_name, content, minute=0):
    if content is not None and not isinstance(content, str):
        content = json.dumps(content)
    return (f"{root}/{dir_name}/{file_name}", root, dir_name, file_name, content,
            len(content or ""), dt.datetime(2025, 1, 1, 0, minute))


def run_docs(spark, rows):
    return spark.createDataFrame(rows, RUN_DOCS_DDL)


def meta(run_id, alpha=0.1, nx=50, dt_=0.0001, **extra):
    d = {"L": 1.0, "nx": nx, "alpha": alpha, "t_max": 0.5, "dt": dt_, "save_interval": 20,
         "actual_dt": dt_ if dt_ is not None else 0.00009, "steps": 5000, "run_id": run_id,
         "git_commit_hash": "abc", "python_version": "3.11.0", "platform": "Linux",
         "created_at": "2025-02-01T10:00:00"}
    d.update(extra)
    return d


def metrics(mx=1.0, mn=0.0, mean=0.5, energy=0.3, ratio=0.45):
    return {"max_temperature": mx, "min_temperature": mn, "mean_temperature": mean,
            "energy_like_metric": energy, "stability_ratio": ratio}
