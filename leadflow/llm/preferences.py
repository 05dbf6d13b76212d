"""Preference formatting: one prompt and two masked completions from paired chats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def render(turn: Column) -> Column:
    """A turn in the common chat markup."""
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"), turn["text"], F.lit("<|im_end|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, shared_turns, prompt, chosen and rejected.

    ``turns`` has pair_id, chosen (boolean), turn, role and text.  The longest
    common prefix of both conversations is rendered once as the prompt.  Each
    completion lists the remaining turns as (text, train), where train marks the
    assistant's turns, the only ones that count towards the loss.

    A null role counts as ``user`` and a null text as empty; equal turn numbers
    are ordered by role and text.  A side without turns, or equal to the shared
    prefix, has an empty completion.  Rows without pair_id or side are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = (turns.where("pair_id is not null and chosen is not null").groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("chosen"), turn))).alias("good"),
        F.sort_array(F.collect_list(F.when(~F.col("chosen"), turn))).alias("bad")))
    # Past the end of the shorter side one of the two turns is null, which is a difference.
    same = F.zip_with("good", "bad", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("good")).cast("int")

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("shared_turns") + 1, F.size(side))
        return F.transform(rest, lambda t: F.struct(render(t).alias("text"), (t["role"] == TRAINED_ROLE).alias("train")))

    return (sides.withColumn("shared_turns", shared)
            .select("pair_id", "shared_turns",
                    F.concat_ws("", F.transform(F.slice("good", 1, F.col("shared_turns")), render)).alias("prompt"),
                    completion("good").alias("chosen"), completion("bad").alias("rejected")))
