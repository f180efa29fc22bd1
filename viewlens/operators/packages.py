"""Subscription packages: per-user tier and premium label, and views by package.

Package rules are case-sensitive substring tests over a user's package codes.
Tier: T3 if some code contains 'T3', else T2 if some contains 'T2', else T1.
Premium label: 'VIASAT' when some code contains 'VIASAT' without 'VIASAT_B',
'CMORE' when some code contains 'CMORE', both joined as 'VIASAT & CMORE', else
'None'. Users without subscription lines are T1 and 'None'.

The per-user table grows with the user base, so it is joined by shuffling on
``userID`` after the view side has been reduced to one row per user, never
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens import defaults
from viewlens.functions.columns import package_label, safe_ratio
from viewlens.operators.metrics import view_count

# Substrings of package codes that decide the tier and the premium label.
TIER_MARKERS = ("T3", "T2")
VIASAT_MARKER = "VIASAT"
VIASAT_EXCLUDED_MARKER = "VIASAT_B"
CMORE_MARKER = "CMORE"


def classify_packages(subscriptions: DataFrame) -> DataFrame:
    """One row per userID with lines: (userID, basicPackage, additionalPackage)."""
    p = F.col("package")
    flags = subscriptions.groupBy("userID").agg(
        F.bool_or(p.contains("T3")).alias("t3"),
        F.bool_or(p.contains("T2")).alias("t2"),
        F.bool_or(p.contains(VIASAT_MARKER) & ~p.contains(VIASAT_EXCLUDED_MARKER)).alias("viasat"),
        F.bool_or(p.contains(CMORE_MARKER)).alias("cmore"),
    )
    tier = F.when(F.col("t3"), "T3").when(F.col("t2"), "T2").otherwise("T1")
    label = (
        F.when(F.col("viasat") & F.col("cmore"), "VIASAT & CMORE")
        .when(F.col("viasat"), "VIASAT")
        .when(F.col("cmore"), "CMORE")
        .otherwise("None")
    )
    return flags.select("userID", tier.alias("basicPackage"), label.alias("additionalPackage"))


def user_package_lists(subscriptions: DataFrame) -> DataFrame:
    """One row per userID with the sorted, distinct list of its package codes."""
    return subscriptions.groupBy("userID").agg(F.sort_array(F.collect_set("package")).alias("packages"))


def with_user_packages(df: DataFrame, packages: DataFrame) -> DataFrame:
    """Attach each row's tier and premium label by ``userID``; unknown users get T1 and 'None'.

    ``packages`` holds one row per user, so the join neither drops nor repeats
    rows of ``df``. It grows with the user base and is shuffle-joined.
    """
    joined = df.join(
        packages.select("userID", F.col("basicPackage").alias("_tier"), F.col("additionalPackage").alias("_label")),
        "userID",
        "left",
    )
    return joined.withColumn("basicPackage", F.coalesce("_tier", F.lit("T1"))).withColumn(
        "additionalPackage", F.coalesce("_label", F.lit("None"))
    ).drop("_tier", "_label")


def users_by_basic_package(users: DataFrame) -> DataFrame:
    return users.groupBy("basicPackage").agg(view_count().alias("users"))


def users_by_premium_package(users: DataFrame) -> DataFrame:
    return (
        users.where(F.size("additionalPackage") > 0)
        .groupBy("additionalPackage")
        .agg(view_count().alias("users"))
    )


def package_crosstab(users: DataFrame, tiers=defaults.TIERS) -> DataFrame:
    """User rows per add-on label and tier, zero-filled."""
    labelled = users.select(package_label("additionalPackage").alias("label"), "basicPackage")
    return labelled.groupBy("label").agg(
        *[F.count_if(F.col("basicPackage") == t).cast("bigint").alias(t.lower()) for t in tiers]
    )


def _spine(rows: DataFrame, name: str, values) -> DataFrame:
    arr = F.array(*[F.lit(v) for v in values])
    return rows.sparkSession.range(1).select(F.explode(arr).alias(name))


def viewtime_by_package(rows: DataFrame, packages: DataFrame, column: str, values) -> DataFrame:
    """Mean minutes per viewer for each package value; viewers with only NULL durations are left out."""
    per_user = rows.groupBy("userID").agg(F.sum("duration").alias("s")).where(F.col("s").isNotNull())
    joined = with_user_packages(per_user, packages).select(column, "s")
    means = joined.groupBy(column).agg((F.avg("s") / 60.0).alias("minutes_per_viewer"))
    spine = _spine(rows, column, values)
    return spine.join(means, column, "left").select(
        column, F.coalesce("minutes_per_viewer", F.lit(0.0)).alias("minutes_per_viewer")
    )


def audience_package_mix(audience_rows: DataFrame, users: DataFrame, tiers=defaults.TIERS) -> DataFrame:
    """Tier shares among an audience's user rows and among all other user rows.

    One shuffle on ``userID`` over the union of the audience's viewers and the
    user rows gives, per user, an audience flag and tier counts; one global
    aggregate then yields every figure.
    """
    aud = audience_rows.select("userID", F.lit(1).alias("a"), F.lit(None).cast("string").alias("basicPackage"))
    urows = users.select("userID", F.lit(0).alias("a"), "basicPackage")
    per_user = aud.unionByName(urows).groupBy("userID").agg(
        F.max("a").alias("in_aud"),
        F.count_if(F.col("a") == 0).alias("rows"),
        *[F.count_if((F.col("a") == 0) & (F.col("basicPackage") == t)).alias(f"n_{t}") for t in tiers],
    )
    totals = per_user.agg(
        F.sum("in_aud").alias("v"),
        F.sum("rows").alias("user_rows"),
        *[F.sum(F.col(f"n_{t}") * F.col("in_aud")).alias(f"m_{t}") for t in tiers],
        *[F.sum(f"n_{t}").alias(f"all_{t}") for t in tiers],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(t).alias("basicPackage"),
                F.col(f"m_{t}").alias("matched"),
                F.col(f"all_{t}").alias("all"),
            )
            for t in tiers
        ]
    )
    rows = totals.select("v", "user_rows", F.explode(entries).alias("e"))
    return rows.select(
        F.col("e.basicPackage").alias("basicPackage"),
        safe_ratio(F.coalesce("e.matched", F.lit(0)), F.coalesce("v", F.lit(0))).alias("audience_share"),
        safe_ratio(
            F.coalesce("e.all", F.lit(0)) - F.coalesce("e.matched", F.lit(0)),
            F.coalesce("user_rows", F.lit(0)) - F.coalesce("v", F.lit(0)),
        ).alias("rest_share"),
    )
