"""Preference pairs for training: shared prompt once, then two masked completions.

A pair holds a chosen and a rejected conversation.  Their longest common
prefix of turns is the prompt; what follows on either side is a completion,
in which only the assistant's words are trained on.  Everything is kept as one
row per turn, so a conversation of any length never has to fit into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands before the role, between role and text, and after the text of a turn.
OPENING, BETWEEN, CLOSING = "<|im_start|>", "\n", "<|im_end|>\n"


def _turn_hash() -> Column:
    return F.xxhash64("role", F.col("role").isNull(), "text", F.col("text").isNull())


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Rendered turns of every pair.

    ``turns`` has pair_id, side (chosen or rejected), turn, role and text.
    The result has pair_id, part (prompt, chosen or rejected), turn, rendered,
    and trained_from and trained_to: the characters of rendered that count in
    the loss, null where the whole turn is masked.

    Two turns are equal if role and text are, null equals null, and a turn
    number that repeats within a side must hold the same rows on both.  A null
    turn number comes before all others; null roles and texts are rendered
    empty.  Two equal conversations give a prompt and no completions.  Texts
    stand as they are, even where they hold the marker strings: encode the
    markers as special tokens only outside the words of a turn.
    """
    placed = turns.select("pair_id", "side", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text")
    sign = F.when(F.col("side") == "chosen", 1).otherwise(-1)
    # Hashes of both sides cancel out where the turns are equal; halves keep the sums from overflowing.
    parting = (placed.withColumn("hash", _turn_hash()).groupBy("pair_id", "turn").agg(
        F.sum(sign).alias("rows"), F.sum(sign * F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(sign * F.shiftright("hash", 32)).alias("high"))
        .filter("rows <> 0 or low <> 0 or high <> 0")
        .groupBy(F.col("pair_id").alias("parted_pair")).agg(F.min("turn").alias("parting")))
    joined = placed.join(parting, F.col("pair_id").eqNullSafe(F.col("parted_pair")), "left")
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    opening = F.concat(F.lit(OPENING), F.coalesce("role", F.lit("")), F.lit(BETWEEN))
    words = F.coalesce("text", F.lit(""))
    trained = ~shared & (F.col("role") == trained_role)
    return joined.filter(~shared | (F.col("side") == "chosen")).select(
        "pair_id", F.when(shared, "prompt").otherwise(F.col("side")).alias("part"), "turn",
        F.concat(opening, words, F.lit(CLOSING)).alias("rendered"),
        F.when(trained, F.length(opening)).alias("trained_from"),
        F.when(trained, F.length(opening) + F.length(words)).alias("trained_to"))


def answered_turns(pairs: DataFrame) -> DataFrame:
    """Turns of both sides of every pair, for ``format_preferences``.

    ``pairs`` has pair_id, turns (role and text of the conversation so far),
    and the answers chosen and rejected, which become the assistant's last turn.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("answer")) for side in ("chosen", "rejected")])
    answer = F.array(F.struct(F.lit("assistant").alias("role"), F.col("at.answer").alias("text")))
    before = F.coalesce("turns", F.array().cast("array<struct<role string, text string>>"))
    return (pairs.select("pair_id", "turns", F.explode(sides).alias("at"))
            .select("pair_id", "at.side", F.posexplode(F.concat(before, answer)).alias("turn", "said"))
            .select("pair_id", "side", "turn", "said.role", "said.text"))


def format_judged_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every judged pair of answers as prompt and masked completions; pairs that were judged again stand as judged each time."""
    return format_preferences(answered_turns(spark.read.parquet(f"{sf_dir}/answer_preferences.parquet")))
