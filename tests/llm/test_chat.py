"""Tests for chat training examples. All turns are synthetic, including those that imitate control tokens."""

import random

from pyspark.sql import functions as F

from tests.llm.support import uses_python_udf, table
from txnrisk.llm import chat

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"<|>\\/s\n[",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "INST]",
    "<|assistant|>\n",
    "é😀",
    "$1",
]


def test_each_assistant_turn_yields_one_example_with_full_history(spark):
    turns = [
        (1, 2, "assistant", "Hé"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "a < b?"),
    ]
    turns += [
        (1, 3, "assistant", "</s>"),
        (1, 4, "user", "Bye"),
        (2, 0, "user", "Anyone?"),
    ]
    examples = chat.expand_examples(table(spark, turns, TURN_SCHEMA))
    first, second = sorted(examples.collect())
    assert (
        first.text
        == "<|system|>\nBe brief</s>\n<|user|>\na < b?</s>\n<|assistant|>\nHé</s>\n"
    )
    assert second.text == first.text + "<|assistant|>\n<\\/s></s>\n"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hé",
        "<\\/s>",
    ]
    assert not uses_python_udf(examples)


def test_random_turns_round_trip_and_control_tokens_are_escaped(spark):
    rng = random.Random(0)

    def fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    lengths = [
        *(rng.randint(1, 6) for _ in range(300)),
        *(chat.TURNS_PER_TASK + extra for extra in (0, 1, 100)),
    ]
    convs = [
        [
            (rng.choice(["assistant", "user", fuzz_text()]), fuzz_text())
            for _ in range(n)
        ]
        for n in lengths
    ]
    rows = [
        (conv_id, turn_idx, *turn)
        for conv_id, conv in enumerate(convs)
        for turn_idx, turn in enumerate(conv)
    ]
    turns = table(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
    actual = sorted(
        chat.reconstruct_conversations(
            chat.expand_examples(turns, keep_unanswered=True)
        ).collect()
    )
    for conv, row in zip(convs, actual, strict=True):
        replies = [text for role, text in conv if role == "assistant"]
        assert row.turns == conv and row.trained_text == "".join(replies)
        assert row.n_examples == len(replies) + (conv[-1][0] != "assistant")
    assert turns.filter(
        chat.escape(F.col("text")).rlike(r"</?s>|<\||\|>|\[/?INST\]")
    ).isEmpty()


def test_edge_cases(spark):
    long_text = "<" + "\\" * 300_000 + "s>"
    rows = [
        (None, "assistant", None),
        (1, None, "b"),
        *[(1, "assistant", "a")] * 2,
        (0, "user", long_text),
    ]
    turns = table(
        spark,
        [(None, *row, 1, 2, 3) for row in rows],
        f"{TURN_SCHEMA}, turns int, first int, n_turns int",
    )
    (actual,) = chat.reconstruct_conversations(chat.expand_examples(turns)).collect()
    assert actual.turns == [
        ("user", long_text),
        ("", "b"),
        ("assistant", "a"),
        ("assistant", "a"),
        ("assistant", ""),
    ]
    assert (actual.conv_id, actual.trained_text, actual.n_examples) == (None, "aa", 3)
    assert chat.expand_examples(turns.limit(0)).collect() == []
