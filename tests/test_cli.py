"""The command-line runner finds every job and runs one."""

from viewlens.__main__ import jobs, main


def test_registry_holds_the_jobs():
    names = set(jobs())
    for expected in ("daily_service_kpis", "top_tag_by_views", "backfill_daily_reports", "stream_daily_service_counts"):
        assert expected in names


def test_runs_a_job(spark, small, capsys):
    assert main(["top_tag_by_views", small, "--tag", "device", "--k", "3", "--show", "3"]) == 0
    assert "tag_value" in capsys.readouterr().out
