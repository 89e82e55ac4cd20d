"""Formatting conversations and reading them back. All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopwarden.llm.chat import format_chats, extract_loss_texts, parse_rows
from tests.llm.support import with_clashing_columns
from tests.support import get_executed_plan, collect_records, tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def decode_conversations(chats_df) -> dict:
    """Map each conversation ID to its parsed (role, text) rows and the texts covered by its loss mask."""
    parsed_df = chats_df.withColumn("rows", parse_rows("formatted", "open_role"))
    parsed_df = parsed_df.withColumn(
        "loss", extract_loss_texts("formatted", "loss_spans")
    )
    conversations = {}
    for part in sorted(collect_records(parsed_df), key=lambda part: part["part"]):
        rows, loss_texts = conversations.setdefault(part["conv_id"], ([], []))
        rows += [(row["role"], row["text"]) for row in part["rows"]]
        loss_texts += part["loss"]
    return conversations


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 7, "assistant", "😀 </turn>"),
        (1, 2, "user", "a < b"),
        (1, 9, "assistant", "ok"),
        (1, 3, "user", "?"),
    ]
    chats_df = format_chats(spark.createDataFrame(rows, SCHEMA))
    (chat,) = collect_records(chats_df)
    expected = "<turn>user<say>a < b<more>?</turn>\n<turn>assistant<say>😀 <\\/turn><more>ok</turn>\n"
    assert (chat["formatted"], chat["n_merged_turns"], chat["is_whole"]) == (
        expected,
        2,
        True,
    )
    assert [
        expected[span["start"] :][: span["length"]] for span in chat["loss_spans"]
    ] == ["😀 <\\/turn>", "ok"]
    assert "EvalPython" not in get_executed_plan(chats_df)


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "say>",
        "more>",
        "\n",
        "é",
        "$1",
        "</turn>\n",
        "<more>",
        "<\\say>",
        "assistant",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", "assistant<say>", ""]
    chats = {
        n: [
            (rng.choice([*roles, generate_text()]), generate_text())
            for _ in range(rng.randint(1, 9))
        ]
        for n in range(300)
    }
    rows = [
        (conv_id, turn, *row)
        for conv_id, chat in chats.items()
        for turn, row in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = {
        n: (chat, [text for role, text in chat if role == "assistant"])
        for n, chat in chats.items()
    }
    assert (
        decode_conversations(format_chats(spark.createDataFrame(rows, SCHEMA)))
        == expected
    )


def test_splits_long_conversation_into_bounded_parts(spark):
    role = F.when(F.col("id") % 3 == 0, "user").otherwise("assistant")
    turns_df = spark.range(5000).select(
        F.lit(1), "id", role, F.col("id").cast("string")
    )
    chats_df = format_chats(
        turns_df.toDF("conv_id", "turn", "role", "text"), rows_per_part=100
    )
    assert tuples(chats_df, "part", "is_whole") == [(part, False) for part in range(50)]
    assert decode_conversations(chats_df)[1][1] == [
        str(turn) for turn in range(5000) if turn % 3
    ]


def test_splits_null_tied_and_duplicate_turns_into_bounded_parts(spark):
    null_key_rows = [(None, None, "user", f"{i:03d}") for i in range(250)]
    duplicate_rows = [
        (1, 0, "user", "go"),
        *[(1, 1, "assistant", "again")] * 230,
        (1, 1, "user", "stop"),
    ]
    at_limit_rows = [(2, 7, "user", f"{i:03d}") for i in range(100)]
    chats_df = format_chats(
        spark.createDataFrame(
            (null_key_rows + duplicate_rows + at_limit_rows)[::-1], SCHEMA
        ),
        rows_per_part=100,
    )
    part_sizes_df = chats_df.withColumn(
        "rows", F.size(parse_rows("formatted", "open_role"))
    )
    assert tuples(part_sizes_df, "conv_id", "part", "rows", "is_whole") == [
        *[(1, 0, 100, False), (1, 1, 100, False), (1, 2, 32, False)],
        (2, 0, 100, True),
        *[(None, 0, 100, False), (None, 1, 100, False), (None, 2, 50, False)],
    ]
    assert decode_conversations(chats_df) == {
        None: ([row[2:] for row in null_key_rows], []),
        1: ([row[2:] for row in duplicate_rows], ["again"] * 230),
        2: ([row[2:] for row in at_limit_rows], []),
    }


def test_output_is_independent_of_turn_numbering(spark):
    messages = [("user", "a"), ("user", "b"), ("assistant", "c")]
    numberings = [(0, 1, 2), (511, 512, 513), (1000, 2000, 3000), (-9, 0, 2**62)]
    rows = [
        (n, turn, *row)
        for n, turns in enumerate(numberings)
        for turn, row in zip(turns, messages, strict=True)
    ]
    chats = collect_records(
        format_chats(spark.createDataFrame(rows, SCHEMA)).drop("conv_id")
    )
    assert chats == [chats[0]] * len(numberings) and chats[0]["n_merged_turns"] == 2


@pytest.mark.parametrize("rows_per_part", [1, 4])
def test_concatenated_parts_match_unsplit_text_and_mask(
    spark, many_slices, rows_per_part
):
    rng = random.Random(0)
    roles = [
        role
        for _ in range(12)
        for role in [rng.choice(["user", "assistant", "<say>"])] * rng.randint(1, 9)
    ]
    turns_df = spark.createDataFrame(
        [(1, 7 * n, role, f"<more>{n}") for n, role in enumerate(roles)], SCHEMA
    )
    text, spans, num_turns = "", [], 0
    for part in collect_records(
        format_chats(turns_df, rows_per_part=rows_per_part).orderBy("part")
    ):
        spans += [
            {"start": len(text) + span["start"], "length": span["length"]}
            for span in part["loss_spans"]
        ]
        text, num_turns = text + part["formatted"], num_turns + part["n_merged_turns"]
    (unsplit,) = collect_records(format_chats(turns_df))
    assert (text, spans, num_turns) == (
        unsplit["formatted"],
        unsplit["loss_spans"],
        unsplit["n_merged_turns"],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "<" + "\\" * 300_000 + "say>"
    rows = [
        (1, 0, "user", "tie"),
        *[(1, 0, "assistant", "twice")] * 2,
        (1, None, None, "first"),
        (1, -4, "assistant", None),
        (None, 1, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    assert decode_conversations(
        format_chats(with_clashing_columns(spark.createDataFrame(rows, SCHEMA)))
    ) == {
        1: (
            [
                ("", "first"),
                ("assistant", ""),
                *[("assistant", "twice")] * 2,
                ("user", "tie"),
            ],
            ["", "twice", "twice"],
        ),
        None: ([("user", ""), ("assistant", long_text)], [long_text]),
    }
    assert tuples(format_chats(spark.createDataFrame([], SCHEMA))) == []
