"""The command line lists every job and runs one."""

from ledgerline.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"monthly_sales", "silver_transform", "revenue_yoy", "load_health", "bronze_stream_ingest"} <= names
    assert "landing" in names and len(names) >= 80


def test_run_writes_the_result(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "units")
    assert main(["run", "total_units", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", sf001]) == 2
