"""Secrets in texts, and how widely each one is shared across owners and repositories."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.sources.staging import settled

# Kind, pattern, group that holds the value, fewest characters of the value.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
SPANS = "array<struct<kind:string,start:int,end:int,value_start:int,value_end:int,value_hash:string>>"
# The kind of a live secret that stands by itself, and what may be one: 8 characters or more, with a letter and a digit among them.
BARE = "bare"
_RUN = re.compile(r"[A-Za-z0-9][A-Za-z0-9+/_.-]{6,}[A-Za-z0-9]")
_LETTER, _DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
_EDGE = "+/_.=-"


def value_hash(value: str) -> str:
    """A value's hash; signs at its ends don't count, as they may belong to the sentence around it."""
    return hashlib.sha256((value.strip(_EDGE) or value).encode("utf-8", "replace")).hexdigest()[:32]


def find(text: str | None) -> list[tuple]:
    """The candidates of a text by start, then kind: kind, span, span of the value alone, and the value's hash."""
    found = [
        (match.start(), rank, kind, match.end(), *match.span(group))
        for rank, (kind, pattern, group, least) in enumerate(KINDS)
        for match in pattern.finditer(text or "")
        if match.end(group) - match.start(group) >= least
    ]
    return [
        (kind, start, end, first, last, value_hash(text[first:last]))
        for start, _, kind, end, first, last in sorted(found)
    ]


def find_bare(text: str | None, found: list[tuple]) -> list[tuple]:
    """Runs of a text outside the candidates `found` that would be secrets if their value is known as one, in the same form."""
    bare, at = [], 0
    for start, end in [*((f[1], f[2]) for f in found), (len(text or ""),) * 2]:
        for match in _RUN.finditer(text or "", at, max(at, start)):
            if _DIGIT.search(match[0]) and _LETTER.search(match[0]):
                bare.append((BARE, *match.span(), *match.span(), value_hash(match[0])))
        at = max(at, end)
    return bare


def spans_of(text: Column | str, bare: bool = False) -> Column:
    """The candidates of each text, followed by those of `find_bare` if `bare`.

    Positions count code points, ends are exclusive. Values leave only as hashes.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        found = [find(t) for t in texts]
        return pd.Series([f + find_bare(t, f) for t, f in zip(texts, found)] if bare else found, dtype=object)

    return spans(text)


def ownership(found: DataFrame) -> DataFrame:
    """(value_hash, owners, repositories, named): how many of each hold a value, over all rows of (value_hash, owner, repository, named).

    `named` tells whether the value stands anywhere as more than a bare run. Counts go up in three steps, so no step
    gathers the copies of a common value. A null owner or repository counts as one.
    """
    named = F.max("named").alias("named")
    repositories = found.groupBy("value_hash", "owner", "repository").agg(named)
    owners = repositories.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"), named)
    return owners.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), named)


def scan(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner: Column | str = "source",
    repository: Column | str = "lang",
    example_owners: int = 3,
) -> DataFrame:
    """The secrets of each row of `docs`, told apart by who else holds them.

    Returns one row per input row: its id, `text_hash`, `spans` (see `spans_of`) and `live`, the spans whose value
    fewer than `example_owners` owners hold. The others are examples that were copied widely. Exact copies of a
    text within one owner don't make a value common. Rows without secrets have empty arrays; a null text is empty.

    Where a live value of one text stands by itself in another, with no name or form to give it away, that place is a
    span of kind `bare`, in `spans` and in `live`. Such places count for ownership too. Only values with a letter and
    a digit are looked for, so that a password that is a plain word doesn't turn that word into a secret.
    """
    rows = settled(
        docs.select(
            F.col(id_col),
            F.xxhash64(text_col).alias("text_hash"),
            (owner if isinstance(owner, Column) else F.col(owner)).alias("owner"),
            (repository if isinstance(repository, Column) else F.col(repository)).alias("repository"),
            spans_of(text_col, bare=True).alias("spans"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    found = rows.where(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("span"))
    found = found.withColumn("value_hash", F.col("span.value_hash")).withColumn("named", F.col("span.kind") != BARE)
    rare = ownership(found).where((F.col("owners") < example_owners) & F.col("named")).select("value_hash")
    live = found.join(rare, "value_hash").groupBy("row").agg(in_order(F.collect_list("span")).alias("live"))
    known = F.filter("spans", lambda s: s["kind"] != BARE)
    joined = rows.join(live, "row", "left").withColumn("live", F.coalesce("live", F.slice("spans", 1, 0)))
    return joined.select(id_col, "text_hash", in_order(F.concat(known, F.filter("live", lambda s: s["kind"] == BARE))).alias("spans"), "live")


def in_order(spans: Column) -> Column:
    """Spans by where they start; no two start at the same place."""
    return F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("at"), s.alias("span")))), lambda s: s["span"])


def redacted(text: Column | str, spans: Column | str, mark: str = "<SECRET>") -> Column:
    """Each text with the values of `spans` replaced by `mark`; values that overlap are replaced together."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    values = F.array_sort(F.transform(spans, lambda s: F.struct(s["value_start"].alias("start"), s["value_end"].alias("end"))))
    cut = F.aggregate(
        values,
        F.struct(F.lit("").alias("kept"), F.lit(0).alias("done")),
        lambda so_far, value: F.struct(
            F.when(
                value["start"] >= so_far["done"],
                F.concat(so_far["kept"], F.substring(text, so_far["done"] + 1, value["start"] - so_far["done"]), F.lit(mark)),
            )
            .otherwise(so_far["kept"])
            .alias("kept"),
            F.greatest(so_far["done"], value["end"]).alias("done"),
        ),
    )
    return F.when(F.size(spans) > 0, F.concat(cut["kept"], F.substring(text, cut["done"] + 1, F.length(text)))).otherwise(text)
