"""Backfill of the daily and weekly reports over a date range, in one run per report.

For each report kind the job computes every period still to do in one plan and
writes it at once, replacing the rows of its periods. It then records (run,
report, period, rows) in a progress table. A run that stops is resumed by
calling it again with the same arguments: periods already recorded are skipped,
and periods written but not yet recorded are computed and replaced again, so no
period is missing and no (period, key) row is written twice. Calling it again
after all its reports are complete starts over, so late views are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.periods import as_date
from viewlens.operators.periods import period_dates
from viewlens.plans import reports
from viewlens.sources import store, tables

REPORT_KINDS = ("service", "tag", "content")


def _period_rows(spark, stored: DataFrame, period_col: str, periods) -> DataFrame:
    cal = spark.createDataFrame([(p,) for p in periods], "period date")
    counts = stored.where(F.col(period_col).isin(*periods)).groupBy(F.col(period_col).alias("period")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return cal.join(counts, "period", "left").select(
        "period", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def backfill_daily_reports(
    spark: SparkSession,
    root: str,
    first_day=defaults.FIRST_WEEK_END,
    last_day=defaults.LAST_WEEK_END,
    step_days: int = 7,
    tag: str = "device",
    run_id: str | None = None,
    store_dir: str | None = None,
    kinds=REPORT_KINDS,
) -> DataFrame:
    """Produce the service, tag and title reports for every period; returns (report, period, rows)."""
    base = store_dir or store.store_root(spark, root)
    run = f"{run_id or 'default'}_{as_text(first_day)}_{as_text(last_day)}_{step_days}_{tag}"
    progress_table = f"{base}/backfill_progress"
    periods = period_dates(first_day, last_day, step_days)
    views = tables.interactions(spark, root)

    progress = store.read_report(spark, progress_table)
    done: set[tuple[str, str]] = set()
    if progress is not None:
        finished = progress.where(F.col("run_id") == run).select("report", "period").collect()
        done = {(r["report"], str(r["period"])) for r in finished}
    if all((kind, str(p)) in done for kind in kinds for p in periods):
        if done:
            store.replace_where(spark, progress.limit(0), progress_table, F.col("run_id") == run)
        done = set()

    for kind in kinds:
        todo = [p for p in periods if (kind, str(p)) not in done]
        if not todo:
            continue
        lo, hi = min(todo), max(todo)
        if kind == "service":
            rows = reports.service_kpis(views, tables.users(spark, root), lo, hi).where(F.col("day").isin(*todo))
            stored = store.upsert(spark, rows, f"{base}/service", ["day"])
            period_col = "day"
        elif kind == "tag":
            rows = reports.tag_kpis(views, tag, lo, hi).where(F.col("day").isin(*todo))
            period_col = "day"
            stored = store.replace_where(spark, rows, f"{base}/tags/{tag}", F.col("day").isin(*todo))
        else:
            rows = reports.content_weeks(views, tables.titles(spark, root), lo, hi, step_days).where(
                F.col("week_end").isin(*todo)
            )
            table = "content_by_week" if step_days == 7 else f"content_by_week_step{step_days}"
            period_col = "week_end"
            stored = store.replace_where(spark, rows, f"{base}/{table}", F.col("week_end").isin(*todo))
        counted = _period_rows(spark, stored, period_col, todo).select(
            F.lit(run).alias("run_id"), F.lit(kind).alias("report"), "period", "rows"
        )
        store.insert_new(spark, counted, progress_table, ["run_id", "report", "period"])

    progress = store.read_report(spark, progress_table)
    return progress.where(
        (F.col("run_id") == run)
        & F.col("report").isin(*kinds)
        & F.col("period").between(as_date(first_day), as_date(last_day))
    ).select("report", "period", "rows")


def as_text(value) -> str:
    return str(value)[:10]


BACKFILL_DAILY_REPORTS_SQL = """
WITH p AS (
  SELECT CAST(range AS DATE) AS period
  FROM range(TIMESTAMP '2026-02-08 00:00:00', TIMESTAMP '2026-07-27 00:00:00', INTERVAL 7 DAY)
),
t AS (
  SELECT CAST(firstEvent AS DATE) AS period, count(DISTINCT device) AS n FROM interactions
  WHERE firstEvent <> date_trunc('day', firstEvent) AND device IS NOT NULL GROUP BY 1
)
SELECT 'service' AS report, period, CAST(1 AS BIGINT) AS rows FROM p
UNION ALL
SELECT 'tag' AS report, p.period, CAST(coalesce(t.n, 0) AS BIGINT) AS rows FROM p LEFT JOIN t ON t.period = p.period
UNION ALL
SELECT 'content' AS report, period, CAST((SELECT count(*) FROM titles) AS BIGINT) AS rows FROM p
"""
