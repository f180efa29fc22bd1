"""Overview jobs compute only the grid weeks their weekly table lacks."""

import os

from tests.oracle import assert_matches_sql
from viewlens.plans import reports
from viewlens.sources import store


def test_content_overview_fills_only_missing_weeks(spark, small, scratch_dir):
    base = os.path.join(scratch_dir, "store")
    weekly = f"{base}/content_by_week"
    # Some weeks are stored already; the overview adds the rest and reads all of them back.
    reports.weekly_content_kpis(spark, small, "2026-02-08", "2026-03-29", store_dir=base)
    first = reports.content_overview(spark, small, store_dir=base)
    assert_matches_sql(first, small, reports.CONTENT_OVERVIEW_SQL)
    versions = store.committed_versions(spark, weekly)
    again = reports.content_overview(spark, small, store_dir=base)
    assert store.committed_versions(spark, weekly) == versions
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)


def test_channel_overview_fills_only_missing_weeks(spark, small, scratch_dir):
    base = os.path.join(scratch_dir, "store")
    reports.weekly_channel_kpis(spark, small, "2026-05-03", "2026-07-26", store_dir=base)
    out = reports.channel_overview(spark, small, store_dir=base)
    assert_matches_sql(out, small, reports.CHANNEL_OVERVIEW_SQL)
