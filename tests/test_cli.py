"""The command-line runner lists every job and writes one job's result."""

from __future__ import annotations

from valuator.__main__ import main


def test_runs_one_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["group_mean", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
