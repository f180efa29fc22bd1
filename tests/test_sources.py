"""Round trips through the raw text, JSON and monthly readers, and the document export."""

import json
import os

from pyspark.sql import functions as F

from tests.builders import views
from viewlens.operators.dimensions import channel_map
from viewlens.sources import export, ingest, tables, text


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_subscription_lines_round_trip(spark, small, scratch_dir):
    path = os.path.join(scratch_dir, "subscriptions.txt")
    src = tables.subscriptions(spark, small)
    with open(path, "w") as out:
        for r in src.collect():
            # Packages may hold a trailing newline; such a line cannot be written as one text line.
            if "\n" not in r.package and ";" not in r.package:
                out.write(f"{r.userID};{r.package}\n")
    got = text.read_subscription_lines(spark, path)
    want = src.where(~F.col("package").contains("\n") & ~F.col("package").contains(";"))
    assert _rows(got) == _rows(want)


def test_text_in_quotes_is_kept_as_written(spark, scratch_dir):
    path = os.path.join(scratch_dir, "quoted.txt")
    with open(path, "w") as out:
        out.write('1;"BASE" HD\n2;"CMORE\n3; T1"\n')
    assert _rows(text.read_subscription_lines(spark, path)) == [("1", '"BASE" HD'), ("2", '"CMORE'), ("3", ' T1"')]


def test_channel_file_last_line_wins(spark, scratch_dir):
    path = os.path.join(scratch_dir, "channels.txt")
    # Made-up channel-file lines for the test: one id renamed on a later line.
    with open(path, "w") as out:
        out.write("Net A;Old Name;1;C1\n")
        out.write("Net B;Other;2;C2\n")
        out.write("Net A;New Name ;1;C1\n")
    table = text.read_channel_file(spark, path)
    assert [r.line_no for r in table.orderBy("line_no").collect()] == [1, 2, 3]
    names = {r.channelID: r.channelName for r in channel_map(table).collect()}
    assert names == {"C1": "New Name ", "C2": "Other"}


def test_json_documents_round_trip(spark, small, scratch_dir):
    path = os.path.join(scratch_dir, "epg")
    tables.epg_programs(spark, small).write.json(path)
    assert _rows(text.read_documents(spark, path, "epg_programs")) == _rows(tables.epg_programs(spark, small))


def test_union_of_months_equals_the_table(spark, small, scratch_dir):
    views = tables.interactions(spark, small)
    early = os.path.join(scratch_dir, "early")
    late = os.path.join(scratch_dir, "late")
    cut = F.col("firstEvent") < F.lit("2026-05-01").cast("timestamp")
    views.where(cut).write.parquet(early)
    views.where(~cut | F.col("firstEvent").isNull()).write.parquet(late)
    assert text.union_months(spark, [early, late]).count() == views.count()


def test_report_documents_keep_rank_order(spark):
    sections = spark.createDataFrame(
        [("hours", None, 2, "1", 0.5), ("hours", None, 1, "0", 0.25), ("mix", "T1", 1, "a", 1.0)],
        "section string, series string, rank int, label string, value double",
    )
    docs = {r.id: json.loads(r.data) for r in export.report_documents(sections).collect()}
    assert docs["hours"] == [{"label": "0", "value": 0.25}, {"label": "1", "value": 0.5}]
    assert docs["mix-T1"] == [{"label": "a", "value": 1.0}]


def test_registered_views_answer_sql(spark, small):
    names = tables.register_views(spark, small, ["interactions", "channels"])
    assert names == ["interactions", "channels"]
    row = spark.sql(
        "SELECT count(*) AS n, count(DISTINCT channelID) AS c FROM interactions "
        "WHERE channelID IN (SELECT channelID FROM channels)"
    ).first()
    direct = tables.interactions(spark, small).join(tables.channels(spark, small).select("channelID").distinct(), "channelID")
    assert row.n == direct.count()


def test_months_are_written_without_sorting(spark, scratch_dir):
    rows = [{"userID": str(n), "firstEvent": f"{2026 + n % 15 // 12}-{n % 15 % 12 + 1:02}-05 10:00:00"} for n in range(60)]
    log = ingest.with_month(views(spark, rows).coalesce(1), "2026-01-01", "2028-01-01")
    # More months than files stay open at once.
    assert log.select("month").distinct().count() > ingest.OPEN_MONTHS
    ingest.write_months(log, f"{scratch_dir}/log")
    assert _rows(ingest.read_months(spark, f"{scratch_dir}/log")) == _rows(log)
    spark.sql(f"CREATE TABLE months_written (userID STRING, month STRING) USING parquet PARTITIONED BY (month) LOCATION '{scratch_dir}/table'")
    log.createOrReplaceTempView("months_to_write")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO months_written SELECT userID, month FROM months_to_write").first()[0]
    assert "Sort" in plan()
    with ingest.months_side_by_side(spark):
        assert "Sort" not in plan()
    assert "Sort" in plan()
