"""Storing jobs called again with other arguments or on changed input."""

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import views
from viewlens.plans import backfill, lookup, reports, scans, weekly
from viewlens.sources import ingest, store, tables


@pytest.fixture()
def dataset(spark, small, scratch_dir):
    """Writes a copy of the small dataset in which some tables are changed."""

    def write(name, **changed):
        root = os.path.join(scratch_dir, name)
        for table in ("interactions", "users", "titles", "channels"):
            rows = tables.read_table(spark, small, table)
            changed.get(table, lambda df: df)(rows).write.parquet(tables.table_path(root, table))
        return root

    return write


def rows(df):
    return sorted(map(str, df.collect()))


def test_ingest_of_half_a_month_keeps_the_other_half(spark, small, scratch_dir):
    whole = scans.interactions_ingest(spark, small, store_dir=scratch_dir)
    count, before = whole.count(), rows(whole)
    part = scans.interactions_ingest(spark, small, "2026-02-15 00:00:00", "2026-03-01 00:00:00", store_dir=scratch_dir)
    inside = tables.interactions(spark, small).where("firstEvent > '2026-02-15' and firstEvent < '2026-03-01'").count()
    assert part.count() == inside < count
    assert rows(ingest.read_months(spark, f"{scratch_dir}/interactions_by_month")) == before


def test_jobs_open_only_the_months_they_touch(spark, small, dataset, scratch_dir):
    root = dataset("months")
    parted = os.path.join(scratch_dir, "parted")
    for table in ("users", "titles", "channels"):
        tables.read_table(spark, small, table).write.parquet(tables.table_path(parted, table))
    ingest.write_months(ingest.with_month(tables.interactions(spark, small)), tables.table_path(parted, "interactions"))
    jobs = (
        lambda where: weekly.views_by_action(spark, where),
        lambda where: weekly.views_by_hour(spark, where, "2026-03-03", "2026-03-04"),
        lambda where: weekly.lapsed_users(spark, where),
    )
    for job in jobs:
        plan = job(parted)._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(month" in plan
        assert rows(job(parted)) == rows(job(root))


def test_emptied_day_loses_its_tag_rows(spark, dataset, scratch_dir):
    full, less = dataset("full"), dataset("less", interactions=lambda df: df.where("date(firstEvent) <> '2026-03-02'"))
    assert reports.daily_tag_kpis(spark, full, store_dir=scratch_dir).where("day = '2026-03-02'").count() > 0
    assert reports.daily_tag_kpis(spark, less, store_dir=scratch_dir).where("day = '2026-03-02'").count() == 0


@pytest.mark.parametrize("job, table, key", [("content", "titles", "title"), ("channel", "channels", "channelID")])
def test_other_grids_and_changed_catalogues(spark, dataset, scratch_dir, job, table, key):
    weekly_job, overview = getattr(reports, f"weekly_{job}_kpis"), getattr(reports, f"{job}_overview")
    whole = dataset("whole")
    hit = tables.interactions(spark, whole).join(tables.read_table(spark, whole, table), key, "left_semi").where(F.col(key).isNotNull()).groupBy(key).count().orderBy(F.desc("count")).first()[0]
    without = dataset("without", **{table: lambda df: df.where(F.col(key) != hit)})
    only = dataset("only", **{table: lambda df: df.where(F.col(key) == hit)})
    weekly_job(spark, without, "2026-03-04", "2026-03-18", store_dir=scratch_dir)
    got = weekly_job(spark, without, "2026-03-01", "2026-03-15", store_dir=scratch_dir)
    assert {str(r[0]) for r in got.select("week_end").distinct().collect()} == {"2026-03-01", "2026-03-08", "2026-03-15"}
    first = overview(spark, without, store_dir=scratch_dir)
    assert first.where(F.col(key) == hit).count() == 0
    added = overview(spark, whole, store_dir=scratch_dir)
    assert added.where(F.col(key) == hit).first().lifetime_views > 0
    assert rows(added) == rows(overview(spark, whole, store_dir=os.path.join(scratch_dir, "fresh")))
    removed = overview(spark, only, store_dir=scratch_dir)
    assert [r[key] for r in removed.select(key).collect()] == [hit]


def test_backfill_by_tag_and_after_late_views(spark, dataset, scratch_dir):
    args = dict(first_day="2026-03-02", last_day="2026-03-02", step_days=1, store_dir=scratch_dir)
    early = dataset("early", interactions=lambda df: df.where("hour(firstEvent) < 12"))
    late = dataset("late")
    for tag in ("device", "city"):
        counted = backfill.backfill_daily_reports(spark, early, tag=tag, **args).where("report = 'tag'").first().rows
        assert store.read_report(spark, f"{scratch_dir}/tags/{tag}").count() == counted > 0
    before = store.read_report(spark, f"{scratch_dir}/service").first().started_views
    backfill.backfill_daily_reports(spark, late, **args)
    assert store.read_report(spark, f"{scratch_dir}/service").first().started_views > before


def test_each_lookup_finds_its_rows(spark, scratch_dir):
    root = os.path.join(scratch_dir, "data")
    seen = [("u1", "Smart TV", "2026-07-26 10:00:00"), ("u2", "Smart TV", "2026-07-26 11:00:00"), ("u1", "Web", "2026-06-02 10:00:00")]
    views(spark, [{"userID": u, "device": d, "firstEvent": t} for u, d, t in seen]).write.parquet(tables.table_path(root, "interactions"))
    found = lookup.report_lookup(spark, root, min_views=2, store_dir=scratch_dir).collect()
    got = {(r.lookup, r.found, r.id) for r in found}
    tv, web = "2026-07-26-smart-tv", "2026-06-02-web"
    assert got == {("filter", 1, tv), ("get", 1, tv), ("entity", 1, tv), ("time", 1, tv), ("has_fields", 2, tv), ("has_fields", 2, web)}
    users = spark.createDataFrame([("u1",), ("u1",), (None,)], "userID string")
    mine = lookup.stored_rows_of_users(spark, root, users, store_dir=scratch_dir).collect()
    assert [(str(r.day), r.userID, r.views) for r in mine] == [("2026-06-02", "u1", 1)]
