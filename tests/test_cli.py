"""The command line lists the jobs and runs one into an output folder."""

from __future__ import annotations

import os

from khabar.__main__ import jobs, main
from tests.conftest import data_dir


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "topics")
    assert main(["run", "topic_distribution", "--data", data_dir("sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_csv_output_of_nested_and_binary_columns(spark, scratch):
    out = os.path.join(scratch, "tokens")
    assert main(["run", "tokenize_titles", "--data", data_dir("sf0.001"), "--out", out, "--format", "csv"]) == 0
    rows = spark.read.options(header="true", multiLine="true", escape='"').csv(out).collect()
    assert rows and all(r.tokens.startswith("[") for r in rows)
