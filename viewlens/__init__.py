"""Audience analytics for TV and video services on Spark.

From a log of started views plus user, subscription and catalogue tables,
the library computes reach, viewing time, completion, churn, package mix,
time-of-day profiles and leaderboards, and assembles them into daily,
weekly and lifetime report tables.

Layout:

* ``functions``  -- column expressions (ratios, completion, buckets, slugs, period keys)
* ``sources``    -- declared schemas, scans, dimension builds and the keyed report store
* ``operators``  -- ``DataFrame -> DataFrame`` metric, ranking, audience and package transforms
* ``plans``      -- runnable jobs ``job(spark, root, **params)`` over a dataset folder
* ``streaming``  -- Structured Streaming ingest and continuously updated counts
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
