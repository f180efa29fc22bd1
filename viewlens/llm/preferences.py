"""Preference pairs for training: a shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escaped(text: Column | str) -> Column:
    r"""A text that can't open a turn: each `<|` becomes `<\|`, and what looks escaped already gets one more backslash.

    Taking one backslash out of every `<\|`, `<\\|` and so on gives the text back.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def conversations(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation: its id as `pair` and its `turns` in order, as an array of (role, text)."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("at"), escaped(role_col).alias("role"), escaped(text_col).alias("text"))))
    return turns.groupBy(F.col(id_col).alias("pair")).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def rendered(turn: Column) -> Column:
    """A turn as text: its role in a marker line, the text, and a line end."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, rendered), "")


def learned(turns: Column) -> Column:
    """The spans of a rendered completion that a model learns from: texts of assistant turns with their line ends, in characters."""
    state = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, turn: F.struct(
            (done["end"] + F.length(rendered(turn))).alias("end"),
            F.when(
                turn["role"] == "assistant",
                F.concat(
                    done["spans"],
                    F.array(F.struct((done["end"] + F.length(turn["role"]) + 5).alias("start"), (done["end"] + F.length(rendered(turn))).alias("end"))),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
    )
    return state["spans"]


def preference_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Pair the chosen and the rejected conversation of each id, both given as one row per turn.

    The longest run of equal first turns is rendered once as `prompt`. What follows in each conversation is
    its completion, with the character spans to learn from; everything else is masked. Returns the id,
    `shared_turns`, `prompt`, `chosen`, `chosen_spans`, `rejected` and `rejected_spans`.

    Equal conversations have empty completions, and so has the shorter one if the other goes on from it. Null
    roles and texts are empty. Turns with equal numbers are ordered by role, then text. Ids that only one side
    has, and null ids, give no row. Turn marks inside texts are escaped (see `escaped`). Texts are never cut, however
    long; other columns are ignored.
    """
    sides = [conversations(side, id_col, turn_col, role_col, text_col) for side in (chosen, rejected)]
    both = sides[0].withColumnRenamed("turns", "yes").join(sides[1].withColumnRenamed("turns", "no"), "pair")
    differs = F.array_position(F.zip_with("yes", "no", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("yes")).cast("int")
    rest = lambda turns: F.slice(turns, F.col("shared_turns") + 1, F.size(turns))
    split = both.withColumn("shared_turns", shared).select("pair", "shared_turns", F.slice("yes", 1, F.col("shared_turns")).alias("start"), rest("yes").alias("yes"), rest("no").alias("no"))
    return split.select(
        F.col("pair").alias(id_col),
        "shared_turns",
        joined(F.col("start")).alias("prompt"),
        joined(F.col("yes")).alias("chosen"),
        learned(F.col("yes")).alias("chosen_spans"),
        joined(F.col("no")).alias("rejected"),
        learned(F.col("no")).alias("rejected_spans"),
    )
