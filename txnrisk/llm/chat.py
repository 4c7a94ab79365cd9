"""Chat formatting: one training example per assistant turn, with all preceding turns as context.

A turn is serialized as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Control tokens inside roles and
texts are escaped by inserting a backslash after their first character, in addition to any already there.
Content therefore cannot open or close a turn, all other text is unchanged, and the escaping is reversible.

Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows become duplicate turns. A null
role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
and empty input produces empty output. Nothing is truncated, so a conversation must fit in a single row, as its
last example does. Everything here runs in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# Output size is quadratic in conversation length, so longer conversations are split into batches of this size.
TURNS_PER_TASK = 64

# Matches the first character of <s>, </s>, <|, |>, [INST] and [/INST]. {0} is the quantifier for backslashes after it.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\{0}(?:/?s>|\|))|\|(?=\\{0}>)|\[(?=\\{0}/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN.format("*+"), r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN.format("++") + r"\\", "$1")


def _group_conversations(turns: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` with its formatted ``turns`` in order."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )

    def format_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(ROLE_START),
            escape(turn["role"]),
            F.lit(ROLE_END),
            escape(turn["text"]),
            F.lit(TURN_END),
        )

    return turns.groupBy("conv_id").agg(
        F.transform(sorted_turns, format_turn).alias("turns"),
        F.count("*").alias("length"),
    )


def _batch_conversations(conversations: DataFrame) -> DataFrame:
    """Split long conversations into batches. Each row covers the examples that end at turn ``first`` or later."""
    is_long = F.col("length") > TURNS_PER_TASK
    batch_starts = F.explode(
        F.sequence(F.lit(1), F.size("turns"), F.lit(TURNS_PER_TASK))
    )
    batches = (
        conversations.filter(is_long)
        .withColumn("first", batch_starts)
        .withColumn("turns", F.slice("turns", 1, F.col("first") + TURNS_PER_TASK - 1))
        .repartition("conv_id", "first")
    )
    return (
        conversations.filter(~is_long)
        .withColumn("first", F.lit(1))
        .unionByName(batches)
    )


def expand_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per assistant turn.

    Each example holds the formatted ``text`` of the first ``n_turns`` turns. The loss mask covers only the last
    reply: the zero-based code point range from ``loss_start`` up to ``loss_end``. ``is_whole`` flags examples that
    contain the full conversation. With ``keep_unanswered``, a conversation that does not end with a reply gets
    one additional full example with an empty loss mask.
    """
    header = f"{ROLE_START}{TRAINED_ROLE}{ROLE_END}"
    n_turns = F.col("n_turns")
    last_turn = F.element_at("turns", n_turns)
    is_reply = last_turn.startswith(header)
    is_whole = n_turns == F.col("length")
    reply_length = F.when(
        is_reply, F.length(last_turn) - len(header + TURN_END)
    ).otherwise(0)
    return (
        _batch_conversations(_group_conversations(turns))
        .withColumn("n_turns", F.explode(F.sequence("first", F.size("turns"))))
        .filter(is_reply | (is_whole & F.lit(keep_unanswered)))
        .withColumn("text", F.concat_ws("", F.slice("turns", 1, n_turns)))
        .withColumn("loss_end", F.length("text") - len(TURN_END))
        .withColumns(
            {"loss_start": F.col("loss_end") - reply_length, "is_whole": is_whole}
        )
        .select("conv_id", "n_turns", "text", "loss_start", "loss_end", "is_whole")
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def reconstruct_conversations(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its examples, for comparison with the input.

    Returns its ``turns``, its ``trained_text`` (all text covered by loss masks, in order), and the count
    (``n_examples``) and total length (``formatted_chars``) of its examples.
    """
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", trained_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    return parsed.groupBy("conv_id").agg(
        F.flatten(F.collect_list("turns")).alias("turns"),
        F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"]).alias(
            "trained_text"
        ),
        F.count("*").alias("n_examples"),
        F.sum("chars").alias("formatted_chars"),
    )
