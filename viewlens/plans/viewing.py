"""How people watch: sittings, concurrent views, episodes watched on, programme audiences, recommendations, log quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.columns import is_complete
from viewlens.functions.periods import as_date, in_open_range, rows_between, to_pydate
from viewlens.operators import recommend
from viewlens.operators.periods import ONE_DAY, calendar, days_rows
from viewlens.sources import store, tables
from viewlens.sources.staging import settled

BOUNDS = (defaults.DATASET_START, defaults.DATASET_END)
MICROS = 1_000_000


def _merged(spans: DataFrame, by: list[str], pause: int) -> DataFrame:
    """Spans (begin, end, views, seconds, titles) of each group joined where the next one begins at most ``pause`` after all earlier ends."""
    earlier = Window.partitionBy(*by).orderBy("begin", "end")
    fresh = F.col("begin") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) + pause
    numbered = spans.withColumn("_new", F.coalesce(fresh.cast("int"), F.lit(0)))
    numbered = numbered.withColumn("_session", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_session").agg(
        F.min("begin").alias("begin"),
        F.max("end").alias("end"),
        F.sum("views").alias("views"),
        F.sum("seconds").alias("seconds"),
        F.array_distinct(F.flatten(F.collect_list("titles"))).alias("titles"),
    ).drop("_session")


def viewing_sessions(spark: SparkSession, root: str, pause_minutes: int = 30, bounds=BOUNDS) -> DataFrame:
    """Each viewer's sittings: views that begin at most ``pause_minutes`` after the latest end before them.

    Views are joined within each day first and then across days, so a viewer with very many views is
    spread over as many tasks as days.
    """
    views = rows_between(tables.interactions(spark, root), *bounds).where(F.col("userID").isNotNull())
    seconds = F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0))
    begin = F.unix_micros("firstEvent")
    spans = views.select(
        "userID",
        F.to_date("firstEvent").alias("day"),
        begin.alias("begin"),
        (begin + seconds * MICROS).alias("end"),
        F.lit(1).alias("views"),
        seconds.alias("seconds"),
        F.array_compact(F.array("title")).alias("titles"),
    )
    pause = pause_minutes * 60 * MICROS
    sessions = _merged(_merged(spans, ["userID", "day"], pause).drop("day"), ["userID"], pause)
    return sessions.select(
        "userID",
        F.timestamp_micros("begin").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        F.col("views").cast("bigint"),
        F.size("titles").cast("bigint").alias("titles"),
        (F.col("seconds") / 60).alias("minutes"),
    )


def peak_minutes(steps: DataFrame) -> DataFrame:
    """(day, minute, before): the minutes in which a day's most running views may be reached, and the views running before each.

    ``steps`` has ``at``, ``minute`` (both in microseconds) and ``step``, 1 for a start and -1 for an end. Within a minute, no more views run than
    before it and all that start in it. Minutes where this is less than what another one of the day ends with are left out.
    """
    counts = settled(steps.groupBy("minute").agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("begun")))
    day = F.to_date(F.timestamp_micros("minute"))
    ends = counts.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null")
    midnights = ends.select(F.explode(F.sequence("first", "last")).alias("day")).select(F.unix_micros(F.col("day").cast("timestamp")).alias("minute"))
    none = F.lit(0).cast("bigint")
    counts = counts.unionByName(midnights.select("minute", none.alias("net"), none.alias("begun")))
    counts = counts.groupBy("minute").agg(F.sum("net").alias("net"), F.sum("begun").alias("begun")).withColumn("day", day)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left = counts.groupBy("day").agg(F.sum("net").alias("net")).select("day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("left"))
    after = F.sum("net").over(Window.partitionBy("day").orderBy("minute")) + F.col("left")
    running = counts.join(left, "day").withColumn("after", after).withColumn("before", F.col("after") - F.col("net"))
    reached = running.withColumn("reached", F.max("after").over(Window.partitionBy("day")))
    return reached.where(F.col("before") + F.col("begun") >= F.col("reached")).select("day", "minute", "before")


def peak_concurrent_views(spark: SparkSession, root: str, bounds=BOUNDS) -> DataFrame:
    """Per day, the most views that run at one moment and the first such moment.

    Starts and ends are summed per minute first. Only minutes that may hold their day's peak are then looked at moment by moment.
    """
    views = rows_between(tables.interactions(spark, root), *bounds).where(F.col("duration") > 0)
    begin = F.unix_micros("firstEvent")
    step = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("step"))
    steps = views.select(F.inline(F.array(step(begin, 1), step(begin + F.col("duration") * MICROS, -1))))
    steps = steps.withColumn("minute", F.col("at") - F.pmod("at", F.lit(60 * MICROS)))
    likely = settled(peak_minutes(steps))
    # There are no more of these than minutes in the calendar.
    moments = steps.join(F.broadcast(likely.select("minute")), "minute", "left_semi").select("minute", "at", "step")
    # Views from the day before may run at midnight, when none starts or ends.
    midnights = likely.where(F.col("minute") == F.unix_micros(F.col("day").cast("timestamp"))).select("minute", F.col("minute").alias("at"), F.lit(0).alias("step"))
    moments = moments.unionByName(midnights).groupBy("minute", "at").agg(F.sum("step").alias("step"))
    running = F.sum("step").over(Window.partitionBy("minute").orderBy("at")) + F.col("before")
    best = moments.join(likely, "minute").withColumn("views", running).groupBy("day").agg(F.max(F.struct("views", (-F.col("at")).alias("at"))).alias("best"))
    return best.where("best.views > 0").select("day", F.col("best.views").cast("bigint").alias("peak_views"), F.timestamp_micros(-F.col("best.at")).alias("peak_at"))


def series_continuation(spark: SparkSession, root: str, bounds=BOUNDS) -> DataFrame:
    """Per episode: its viewers, those who finished it, and those who later began the next episode."""
    episode = ["title", "season", "episode"]
    views = rows_between(tables.interactions(spark, root), *bounds).na.drop(subset=[*episode, "userID"])
    watched = views.groupBy(*episode, "userID").agg(
        F.min("firstEvent").alias("first"), F.max("firstEvent").alias("last"), F.max(F.coalesce(is_complete(), F.lit(False)).cast("int")).alias("finished")
    )
    order = Window.partitionBy("title").orderBy("season", "episode")
    following = F.lead(F.struct("season", "episode")).over(order)
    sizes = watched.groupBy(*episode).agg(F.count("*").alias("viewers"), F.sum("finished").alias("finishers")).withColumn("next", following)
    begun = watched.select("title", F.col("season").alias("next_season"), F.col("episode").alias("next_episode"), "userID", F.col("last").alias("next_last"))
    known = sizes.select(*episode, F.col("next.season").alias("next_season"), F.col("next.episode").alias("next_episode"))
    went_on = (
        watched.join(known, episode)
        .join(begun, ["title", "next_season", "next_episode", "userID"])
        .where(F.col("next_last") > F.col("first"))
        .groupBy(*episode)
        .agg(F.count("*").alias("continued"))
    )
    continued = F.when(F.col("next").isNotNull(), F.coalesce("continued", F.lit(0)))
    return sizes.join(went_on, episode, "left").select(
        *episode, "viewers", "finishers", F.col("next.season").alias("next_season"), F.col("next.episode").alias("next_episode"),
        continued.alias("continued"), (continued / F.col("viewers")).alias("continuation"),
    )


def program_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per guide programme: viewers and minutes of its channel while it aired, and the average audience.

    Slots and views meet per channel and day, each pair on the first day that both touch.
    """
    guide = tables.epg_programs(spark, root)
    order = Window.partitionBy("channelID").orderBy("start")
    slots = guide.select("channelID", F.unix_micros("startTime").alias("start")).na.drop().distinct().withColumn("stop", F.lead("start").over(order)).na.drop()
    views = tables.interactions(spark, root).where("channelID is not null and firstEvent is not null and duration > 0")
    views = views.select("channelID", "userID", F.unix_micros("firstEvent").alias("begin"), (F.unix_micros("firstEvent") + F.col("duration") * MICROS).alias("end"))
    micros_per_day = 86_400 * MICROS

    def by_day(df: DataFrame, first: str, last: str) -> DataFrame:
        day = lambda at: F.floor(at / micros_per_day)
        return df.withColumn("day", F.explode(F.sequence(day(F.col(first)), day(F.col(last) - 1))))

    shared = F.least("stop", "end") - F.greatest("start", "begin")
    meet = by_day(slots, "start", "stop").join(by_day(views, "begin", "end"), ["channelID", "day"])
    first_day = F.floor(F.greatest("start", "begin") / micros_per_day)
    per_user = meet.where((shared > 0) & (F.col("day") == first_day)).groupBy("channelID", "start", "userID").agg(F.sum(shared).alias("micros"))
    audience = per_user.groupBy("channelID", "start").agg(F.count("*").alias("viewers"), F.sum("micros").alias("micros"))
    measured = slots.join(audience, ["channelID", "start"], "left").na.fill(0, ["viewers", "micros"])
    named = guide.withColumn("start", F.unix_micros("startTime")).join(measured, ["channelID", "start"], "left")
    return named.select(
        "programID", "title", "channelID", F.col("startTime").alias("start_time"), F.timestamp_micros("stop").alias("end_time"), "viewers",
        (F.col("micros") / (60 * MICROS)).alias("minutes"), (F.col("micros") / (F.col("stop") - F.col("start"))).alias("average_audience"),
    )


def title_recommendations(spark: SparkSession, root: str, k: int = 10, bounds=BOUNDS) -> DataFrame:
    """Per viewer, the ``k`` unwatched catalogue titles that share most audience with the watched ones."""
    views = rows_between(tables.interactions(spark, root), *bounds).where(F.col("userID").isNotNull())
    catalogue = tables.titles(spark, root).select("title").na.drop().distinct().sort("title")
    codes = settled(catalogue.rdd.zipWithIndex().map(lambda row: (row[0][0], row[1])).toDF("title string, code int"))
    lists = settled(views.join(codes, "title").groupBy("userID").agg(F.collect_set("code").alias("titles")))
    scored = recommend.best_unwatched(lists, codes.count(), k)
    rank = F.row_number().over(Window.partitionBy("userID").orderBy(F.desc("score"), "code"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(codes, "code").select("userID", "rank", "title", "score")


def daily_viewers_estimate(
    spark: SparkSession, root: str, first_day=defaults.FIRST_DAY, last_day=defaults.LAST_DAY, store_dir: str | None = None
) -> DataFrame:
    """Per day, exact views and estimated viewers of the day and of the seven days up to it.

    Each day's viewers are stored as a sketch in ``viewer_sketches``; longer periods merge the stored sketches.
    """
    early = to_pydate(first_day) - 6 * ONE_DAY
    viewer = F.coalesce(F.concat(F.lit("u"), "userID"), F.lit("none"))
    rows = days_rows(tables.interactions(spark, root), early, last_day).groupBy("day").agg(F.count("*").alias("views"), F.hll_sketch_agg(viewer, 14).alias("viewers"))
    days = F.col("day").between(as_date(early), as_date(last_day))
    stored = store.replace_where(spark, rows, f"{store_dir or store.store_root(spark, root)}/viewer_sketches", days).where(days)
    weeks = stored.select(F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"), "viewers").groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("week"))
    joined = calendar(spark, first_day, last_day).join(stored, "day", "left").join(weeks, "day", "left")
    none = F.lit(0)
    return joined.select(
        "day", F.coalesce("views", none).cast("bigint").alias("views"),
        F.coalesce(F.hll_sketch_estimate("viewers"), none).cast("double").alias("viewers_estimate"), F.coalesce("week", none).cast("double").alias("viewers_7d_estimate"),
    )


def interactions_audit(spark: SparkSession, root: str, bounds=BOUNDS, store_dir: str | None = None) -> DataFrame:
    """Rows of the view log that fail each check, and their share of all rows.

    Writes usable rows unchanged to ``audit/usable``, and rows without a time, out of bounds or with a
    negative duration to ``audit/quarantined``, each with the ``failed`` checks.
    """
    views = tables.interactions(spark, root)
    unusable = {
        "no_time": F.col("firstEvent").isNull(),
        "out_of_bounds": F.col("firstEvent").isNotNull() & ~in_open_range("firstEvent", *bounds),
        "bad_duration": F.coalesce(F.col("duration") < 0, F.lit(False)),
    }
    others = {
        "no_duration": F.col("duration").isNull(),
        "bad_runtime": F.coalesce(F.col("runtime") <= 0, F.lit(False)),
        "no_user": F.col("userID").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in unusable.items()]))
    base = f"{store_dir or store.store_root(spark, root)}/audit"
    store.replace(spark, views.where(F.size(failed) == 0), f"{base}/usable")
    store.replace(spark, views.withColumn("failed", failed).where(F.size("failed") > 0), f"{base}/quarantined")

    # One pass counts the checks of single rows and the rows of each user and channel.
    tests = {**unusable, **others, "quarantined": F.size(failed) > 0}
    counted = settled(views.groupBy("userID", "channelID").agg(*[F.count_if(test).alias(name) for name, test in tests.items()], F.count("*").alias("rows")))

    def absent(column: str, known: DataFrame) -> DataFrame:
        counts = counted.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("rows").alias("n"))
        return counts.join(known.select(column), column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failed"))

    counts = counted.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in [*tests, "rows"]])
    # Rows are compared by 128 bits of hash, with a mark for each NULL, as hashes pass over these. So whole rows needn't travel.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in views.columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *views.columns).alias(seed) for seed in ("one", "two")]
    copies = views.select(*hashes).groupBy("one", "two").agg(F.count("*").alias("n")).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failed"))
    found = counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failed")) for n in tests])).alias("f")).select("f.*")
    for name, rows in (("unknown_user", absent("userID", tables.users(spark, root))), ("unknown_channel", absent("channelID", tables.channels(spark, root))), ("repeated", copies)):
        found = found.unionByName(rows.select(F.lit(name).alias("check_name"), F.col("failed").cast("bigint").alias("failed")))
    total = counts.select("rows")
    return found.crossJoin(F.broadcast(total)).select("check_name", "failed", F.when(F.col("rows") > 0, F.col("failed") / F.col("rows")).otherwise(0.0).alias("share"))


_IN_BOUNDS = "firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00'"

VIEWING_SESSIONS_SQL = f"""
WITH v AS (
  SELECT userID, firstEvent AS s, firstEvent + to_seconds(greatest(coalesce(duration, 0), 0)) AS e, greatest(coalesce(duration, 0), 0) AS d, title
  FROM interactions WHERE {_IN_BOUNDS} AND userID IS NOT NULL
),
w AS (SELECT *, max(e) OVER (PARTITION BY userID ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM v),
n AS (
  SELECT *, sum(CASE WHEN s > latest + INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (PARTITION BY userID ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS k FROM w
)
SELECT userID, min(s) AS session_start, max(e) AS session_end, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT title) AS BIGINT) AS titles, sum(d) / 60.0 AS minutes
FROM n GROUP BY userID, k
"""

PEAK_CONCURRENT_VIEWS_SQL = f"""
WITH v AS (SELECT firstEvent AS s, firstEvent + to_seconds(duration) AS e FROM interactions WHERE {_IN_BOUNDS} AND duration > 0),
d AS (SELECT CAST(unnest(generate_series(date_trunc('day', min(s)), max(e), INTERVAL 1 DAY)) AS TIMESTAMP) AS t FROM v),
x AS (SELECT s AS t, 1 AS n FROM v UNION ALL SELECT e, -1 FROM v UNION ALL SELECT t, 0 FROM d),
r AS (SELECT t, sum(sum(n)) OVER (ORDER BY t) AS n FROM x GROUP BY t)
SELECT CAST(t AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_views, arg_min(t, (-n, t)) AS peak_at FROM r GROUP BY 1 HAVING max(n) > 0
"""

SERIES_CONTINUATION_SQL = f"""
WITH u AS (
  SELECT title, season, episode, userID, min(firstEvent) AS f, max(firstEvent) AS l,
         max(CASE WHEN runtime IS NOT NULL AND duration * 10 > runtime * 9 THEN 1 ELSE 0 END) AS c
  FROM interactions WHERE {_IN_BOUNDS} AND title IS NOT NULL AND season IS NOT NULL AND episode IS NOT NULL AND userID IS NOT NULL GROUP BY 1, 2, 3, 4
),
e AS (
  SELECT title, season, episode, CAST(count(*) AS BIGINT) AS viewers, CAST(sum(c) AS BIGINT) AS finishers,
         lead(season) OVER w AS next_season, lead(episode) OVER w AS next_episode
  FROM u GROUP BY 1, 2, 3 WINDOW w AS (PARTITION BY title ORDER BY season, episode)
),
g AS (
  SELECT e.title, e.season, e.episode, count(*) AS n FROM e JOIN u a ON a.title = e.title AND a.season = e.season AND a.episode = e.episode
  JOIN u b ON b.title = e.title AND b.season = e.next_season AND b.episode = e.next_episode AND b.userID = a.userID AND b.l > a.f GROUP BY 1, 2, 3
)
SELECT e.*, CASE WHEN next_season IS NOT NULL THEN CAST(coalesce(n, 0) AS BIGINT) END AS continued,
       CASE WHEN next_season IS NOT NULL THEN coalesce(n, 0) / CAST(viewers AS DOUBLE) END AS continuation
FROM e LEFT JOIN g USING (title, season, episode)
"""

PROGRAM_AUDIENCE_SQL = """
WITH s AS (
  SELECT channelID, startTime AS a, lead(startTime) OVER (PARTITION BY channelID ORDER BY startTime) AS b
  FROM (SELECT DISTINCT channelID, startTime FROM epg_programs WHERE channelID IS NOT NULL AND startTime IS NOT NULL)
),
v AS (SELECT channelID, userID, firstEvent AS f, firstEvent + to_seconds(duration) AS e FROM interactions WHERE duration > 0),
m AS (
  SELECT s.channelID, s.a, count(DISTINCT v.userID) + max(CASE WHEN v.userID IS NULL THEN 1 ELSE 0 END) AS n,
         sum(date_diff('microsecond', greatest(s.a, v.f), least(s.b, v.e))) AS us
  FROM s JOIN v ON v.channelID = s.channelID AND v.f < s.b AND v.e > s.a GROUP BY 1, 2
)
SELECT p.programID, p.title, p.channelID, p.startTime AS start_time, s.b AS end_time,
       CASE WHEN s.b IS NOT NULL THEN CAST(coalesce(n, 0) AS BIGINT) END AS viewers,
       CASE WHEN s.b IS NOT NULL THEN coalesce(us, 0) / 60000000.0 END AS minutes,
       CASE WHEN s.b IS NOT NULL THEN coalesce(us, 0) / CAST(date_diff('microsecond', s.a, s.b) AS DOUBLE) END AS average_audience
FROM epg_programs p LEFT JOIN s ON s.channelID = p.channelID AND s.a = p.startTime LEFT JOIN m ON m.channelID = s.channelID AND m.a = s.a
"""

TITLE_RECOMMENDATIONS_SQL = f"""
WITH w AS (SELECT DISTINCT userID, title FROM interactions WHERE {_IN_BOUNDS} AND userID IS NOT NULL AND title IN (SELECT title FROM titles)),
n AS (SELECT title, count(*) AS n FROM w GROUP BY 1),
l AS (
  SELECT a.title AS a, b.title AS b, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS s FROM w a JOIN w b ON a.userID = b.userID AND a.title <> b.title
  JOIN n x ON x.title = a.title JOIN n y ON y.title = b.title GROUP BY 1, 2
),
c AS (SELECT w.userID, l.b AS title, round(sum(s), 6) AS score FROM w JOIN l ON l.a = w.title GROUP BY 1, 2)
SELECT userID, CAST(row_number() OVER (PARTITION BY userID ORDER BY score DESC, title) AS INTEGER) AS rank, title, score
FROM c ANTI JOIN w USING (userID, title) WHERE score > 0 QUALIFY rank <= 10
"""

INTERACTIONS_AUDIT_SQL = """
WITH i AS (
  SELECT *, firstEvent IS NULL AS a,
         firstEvent IS NOT NULL AND NOT (firstEvent > TIMESTAMP '2026-02-01 00:00:00' AND firstEvent < TIMESTAMP '2026-08-01 00:00:00') AS b,
         coalesce(duration < 0, false) AS c
  FROM interactions
),
f AS (
  SELECT 'no_time' AS check_name, count(*) FILTER (WHERE a) AS n FROM i
  UNION ALL SELECT 'out_of_bounds', count(*) FILTER (WHERE b) FROM i
  UNION ALL SELECT 'bad_duration', count(*) FILTER (WHERE c) FROM i
  UNION ALL SELECT 'no_duration', count(*) FILTER (WHERE duration IS NULL) FROM i
  UNION ALL SELECT 'bad_runtime', count(*) FILTER (WHERE runtime <= 0) FROM i
  UNION ALL SELECT 'no_user', count(*) FILTER (WHERE userID IS NULL) FROM i
  UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE userID IS NOT NULL AND userID NOT IN (SELECT userID FROM users)) FROM i
  UNION ALL SELECT 'unknown_channel', count(*) FILTER (WHERE channelID IS NOT NULL AND channelID NOT IN (SELECT channelID FROM channels)) FROM i
  UNION ALL SELECT 'repeated', (SELECT count(*) FROM interactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions))
  UNION ALL SELECT 'quarantined', count(*) FILTER (WHERE a OR b OR c) FROM i
)
SELECT check_name, CAST(n AS BIGINT) AS failed, n / CAST((SELECT count(*) FROM interactions) AS DOUBLE) AS share FROM f
"""
