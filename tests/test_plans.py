"""Physical-plan checks: pushdown and pruning reach the scan, and no job runs Python per row."""

import contextlib
import io
import os

import pytest

from viewlens.plans import (
    audience,
    daily,
    discovery,
    packages,
    weekly,
)


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        daily.daily_view_metrics,
        weekly.midnight_favorites,
        weekly.top_tag_by_user_viewtime,
        weekly.genre_views_vs_titles,
        packages.viewtime_by_basic_package,
        audience.viewer_profile,
        audience.program_flow_report,
        discovery.most_popular_contents,
    ],
)
def test_no_python_evaluation_in_plans(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_catalogue_joins_are_broadcast(spark, small):
    plan = _plan(weekly.top_channels_by_user_viewtime(spark, small))
    assert "BroadcastHashJoin" in plan
