"""Formatting of preferred and rejected conversations for preference training.

Both conversations of a pair begin alike.  The turns that they share become the
prompt, rendered once; from the first turn that differs on, each side's turns
are its completion, in which only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def format_preferences(turns: DataFrame, before: str = "<|", between: str = "|>\n",
                       after: str = "\n") -> DataFrame:
    """Render pairs of conversations turn by turn.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn, role and text.
    Returns rows (pair_id, part, turn, role, header, text, trained), ``part``
    being 'prompt', 'chosen' or 'rejected'.  The parts of a pair in order of
    turn and role, header before text, are its prompt and completions.

    Nulls in role and text count as empty; rows without a pair, side or turn
    have no place and go.  Repeated rows count once.  Several rows of one turn
    are the same turn only if all of them are equal on both sides.  If the
    sides are equal throughout, there is no completion; a missing side has none.
    No conversation is gathered into one row, so its length is no limit.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sides = {s: F.sort_array(F.collect_set(F.when(F.col("side") == s, said)))
             for s in ("chosen", "rejected")}
    both = (turns.where("pair_id IS NOT NULL AND turn IS NOT NULL")
            .where(F.col("side").isin(*sides)).groupBy("pair_id", "turn")
            .agg(*[how.alias(s) for s, how in sides.items()]))
    split = both.groupBy("pair_id").agg(
        F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("turn"))).alias("split"))
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))

    def part(name: str, side: str):
        return F.transform(side, lambda x: F.struct(
            F.lit(name).alias("part"), x["role"].alias("role"), x["text"].alias("text")))

    said = F.when(shared, part("prompt", "chosen")).otherwise(
        F.concat(part("chosen", "chosen"), part("rejected", "rejected")))
    return both.join(split, "pair_id").select("pair_id", "turn", F.explode(said).alias("x")).select(
        "pair_id", "x.part", "turn", "x.role",
        F.concat(F.lit(before), "x.role", F.lit(between)).alias("header"),
        F.concat("x.text", F.lit(after)).alias("text"),
        ((F.col("x.part") != "prompt") & (F.col("x.role") == "assistant")).alias("trained"))
