"""Small helpers against known rows, and the number of log scans of the composite reports."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import views
from viewlens.functions.columns import hours_label, section_id
from viewlens.operators import audience
from viewlens.plans import approx, audience as audience_jobs, discovery, overviews


def test_labels_and_section_ids(spark):
    row = spark.range(1).select(hours_label(F.lit(7300)), section_id(F.lit("drama/comedy"), F.lit("hour-of-day"))).first()
    assert tuple(row) == ("2 hours", "drama-comedy-hour-of-day")


def test_slices_and_overlaps(spark):
    rows = views(spark, [{"userID": u, "device": d} for u, d in (("a", "Web"), ("b", "Phone"), (None, "Web"), ("c", None))])
    web = audience.slice_by_tag(rows, "device", ["Web", "TV"])
    assert sorted(str(r.userID) for r in web.collect()) == ["None", "a"]
    assert {r.userID for r in audience.audience_overlap(web, rows.where("userID is null or userID <> 'a'")).collect()} == {None}


def test_distinct_viewers_stay_within_their_bound(spark):
    rows = spark.range(30_000).select((F.col("id") % 2).alias("day"), F.when(F.col("id") > 5, (F.col("id") % 9_000).cast("string")).alias("userID"))
    for r in approx.approx_distinct_viewers(rows, ["day"]).collect():
        assert abs(r.viewers_estimate - 4501) < 0.05 * 4501


@pytest.mark.parametrize(
    "report",
    [
        overviews.vod_kpis,
        overviews.service_overview_content,
        overviews.service_overview_channels,
        overviews.daily_service_summary,
        discovery.discovery_report,
        audience_jobs.program_flow_report,
    ],
)
def test_reports_scan_the_log_a_few_times(spark, small, report, capsys):
    report(spark, small).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"FileScan parquet .*interactions\.parquet", plan)) <= 3
