"""Export long-form report sections as JSON documents ``{id, data}``.

A section's rows (rank, label, value) become one ordered list, so a dashboard
reads one document per section. Sections are leaderboards and profiles of at
most a few dozen rows, so collecting one section into an array is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def section_lists(sections: DataFrame, id_columns=("section", "series")) -> DataFrame:
    """(id, data): ``data`` is the list of (label, value) in order of rank, per section id."""
    ids = [c for c in id_columns if c in sections.columns]
    key = F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ids])
    grouped = sections.groupBy(key.alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "label", "value"))).alias("rows")
    )
    data = F.transform("rows", lambda r: F.struct(r["label"].alias("label"), r["value"].alias("value")))
    return grouped.select(F.regexp_replace("id", "-+$", "").alias("id"), data.alias("data"))


def report_documents(sections: DataFrame, id_columns=("section", "series")) -> DataFrame:
    """``section_lists`` with ``data`` as JSON text."""
    return section_lists(sections, id_columns).select("id", F.to_json("data").alias("data"))
