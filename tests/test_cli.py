"""The command line lists runnable jobs and runs one."""

import os

from pressline.__main__ import jobs, main


def test_lists_only_runnable_jobs(capsys):
    names = jobs()
    assert "daily_revenue" in names and "top_merged_mentions" in names
    assert "append_daily_revenue_to" not in names
    assert main(["--list"]) == 0
    assert "flatten_articles" in capsys.readouterr().out


def test_runs_a_job_into_a_new_folder(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    assert main(["unique_author_count", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
