"""Summaries, payloads and lookups of made-up runs against values worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import doc_row, metrics, run_docs
from runlake.functions import json_values as J


def folder(name, meta_doc, metrics_doc, root="results"):
    return [doc_row(root, name, "metadata.json", meta_doc), doc_row(root, name, "metrics.json", metrics_doc)]


def test_numbers_without_a_value_are_no_texts(spark):
    row = spark.createDataFrame([(float("nan"), float("-inf"), None, 'NaN', '"a":"NaN"')], "a double, b double, c double, t string, u string")
    text = row.select(J.struct_json(F.struct("*"), ["a", "b", "c"])).first()[0]
    assert text == r'{"a":NaN,"b":-Infinity,"c":null,"t":"NaN","u":"\"a\":\"NaN\""}'
