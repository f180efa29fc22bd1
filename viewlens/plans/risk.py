"""Churn-risk scores: the chance that a viewer of the last week will not watch the next week.

Each (viewer, grid week) becomes one row of behaviour features: views, minutes,
active days, completion, share of live views, whether the viewer also watched
the week before, weeks since sign-up and tier. Weeks whose following week is
in the data carry the observed label (no view the next week). A logistic
regression from Spark ML is trained on those rows -- a distributed fit over
all user-weeks -- and scores the viewers of the last week.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.columns import is_complete, safe_ratio
from viewlens.functions.periods import as_date, to_pydate
from viewlens.operators.packages import classify_packages
from viewlens.operators.periods import ONE_DAY, week_grid_rows
from viewlens.sources import store, tables

FEATURES = [
    "views",
    "minutes",
    "active_days",
    "completion",
    "live_share",
    "watched_week_before",
    "tenure_weeks",
    "tier_t2",
    "tier_t3",
]


def user_weeks(
    views: DataFrame, users: DataFrame, subscriptions: DataFrame, first_week_end, last_week_end
) -> DataFrame:
    """One row per (week_end, userID) with features and, where observable, the label."""
    first, last = to_pydate(first_week_end), to_pydate(last_week_end)
    keyed = week_grid_rows(views, first - 7 * ONE_DAY, last)
    weekly = keyed.groupBy("week_end", "userID").agg(
        F.count(F.lit(1)).alias("views"),
        (F.coalesce(F.sum("duration"), F.lit(0)) / 60.0).alias("minutes"),
        # A bit per weekday: counting distinct days would first group all views by viewer and day.
        F.bit_count(F.bit_or(F.expr("shiftleft(1, weekday(firstEvent))"))).alias("active_days"),
        safe_ratio(F.count_if(is_complete()), F.count("runtime")).alias("completion"),
        safe_ratio(F.count_if(F.lower(F.trim("actionType")) == "live"), F.count(F.lit(1))).alias("live_share"),
    )
    weeks = Window.partitionBy("userID").orderBy("week_end")
    next_to = lambda other, days: F.coalesce(F.datediff(other, "week_end") == days, F.lit(False)).cast("int")
    combined = weekly.withColumn("before", next_to(F.lag("week_end").over(weeks), -7)).withColumn("after", next_to(F.lead("week_end").over(weeks), 7))
    signup = users.groupBy("userID").agg(F.min("firstActivity").alias("first_activity"))
    tiers = classify_packages(subscriptions).select("userID", "basicPackage")
    joined = (
        combined.join(signup, "userID", "left")
        .join(tiers, "userID", "left")
        .where(F.col("week_end").between(as_date(first), as_date(last)))
    )
    tier = F.coalesce("basicPackage", F.lit("T1"))
    tenure = F.coalesce(F.datediff("week_end", F.to_date("first_activity")) / 7.0, F.lit(0.0))
    return joined.select(
        "week_end",
        "userID",
        F.col("views").cast("double").alias("views"),
        "minutes",
        F.col("active_days").cast("double").alias("active_days"),
        "completion",
        "live_share",
        F.col("before").cast("double").alias("watched_week_before"),
        F.greatest(tenure, F.lit(0.0)).alias("tenure_weeks"),
        (tier == "T2").cast("double").alias("tier_t2"),
        (tier == "T3").cast("double").alias("tier_t3"),
        (1 - F.col("after")).cast("double").alias("label"),
    )


def fit_model(train: DataFrame, reg_param: float = 0.01):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=30)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("risk", vector_to_array("probability")[1])


def held_out_auc(rows: DataFrame, holdout_week_end) -> float:
    """Area under ROC of a model trained on earlier weeks, on the labelled week ``holdout_week_end``."""
    h = as_date(holdout_week_end)
    model = fit_model(rows.where(F.col("week_end") < F.date_sub(h, 6)))
    scored = model.transform(rows.where(F.col("week_end") == h))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def hibernation_risk_scores(
    spark: SparkSession,
    root: str,
    first_week_end=defaults.FIRST_WEEK_END,
    last_week_end=defaults.LAST_WEEK_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Risk that each viewer of the last grid week does not watch in the following week.

    The feature rows feed every optimizer iteration and the scoring pass, so
    they are kept in executor storage (recomputed from lineage if an executor
    is lost) until the scores are written to the ``hibernation_risk`` table;
    the job returns that table.
    """
    rows = user_weeks(
        tables.interactions(spark, root),
        tables.users(spark, root),
        tables.subscriptions(spark, root),
        first_week_end,
        last_week_end,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    last = as_date(last_week_end)
    try:
        model = fit_model(rows.where(F.col("week_end") < last))
        scored = score(model, rows.where(F.col("week_end") == last)).select(
            "userID", "week_end", "views", "minutes", "active_days", "watched_week_before", "risk"
        )
        table = f"{store_dir or store.store_root(spark, root)}/hibernation_risk"
        return store.replace(spark, scored, table)
    finally:
        rows.unpersist()
