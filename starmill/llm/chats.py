"""Logged chats for training: keep the longest snapshots, render them as text.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of a longer one. A rolling hash names every
turn prefix; a conversation whose whole hash is a proper prefix of another one
is dropped by an anti join, and of equal conversations the first id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def conversations_with_prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order and the rolling hash after each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Repeated rows
    count once; turns with one number are ordered by role and text. Null roles
    and texts count as empty. Rows without a conversation id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("t")).distinct()
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    step = lambda t: F.sha2(F.concat_ws("\x1f", t["role"], F.sha2(t["text"], 256)), 256)
    rolled = F.aggregate(
        F.transform("turns", step), F.array(F.lit("")),
        lambda done, own: F.concat(done, F.array(F.md5(F.concat(F.element_at(done, -1), own)))))
    return grouped.withColumn("prefixes", F.slice(rolled, 2, F.size("turns")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that are no beginning of another one, once each."""
    all_of_them = conversations_with_prefixes(turns).withColumn("whole", F.element_at("prefixes", -1))
    first = all_of_them.groupBy("whole").agg(F.min("conv_id").alias("conv_id"))
    shorter = all_of_them.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    kept = first.join(shorter, "whole", "left_anti").select("conv_id")
    return all_of_them.join(kept, "conv_id", "left_semi").select("conv_id", "turns")


def rendered(turns: Column) -> Column:
    """Turns as one training text. Markers inside a turn's text lose their
    bars, so that a text cannot pretend to start or end a turn."""
    safe = lambda text: F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")
    return F.concat_ws("\n", F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), safe(t["role"]), F.lit("\n"), safe(t["text"]), F.lit(TURN_END))))


def chat_texts(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and the rendered ``text`` of every maximal
    conversation. An empty table gives an empty result."""
    return maximal_conversations(turns).select("conv_id", F.size("turns").alias("n_turns"), rendered(F.col("turns")).alias("text"))
