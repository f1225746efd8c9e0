"""Tests for chat formatting. All conversations are synthetic."""

import dataclasses
import random
import re

import pytest
from pyspark.sql import functions as F

from changeflow.llm import chat
from tests.llm.support import get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"


def run_chat_formatting(
    spark, rows, template=chat.INSTRUCT_TEMPLATE, **options
) -> dict:
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*",
        *(
            f"1 AS {name}"
            for name in ("part", "status", "segments", "block", "conversation")
        ),
    )
    segments = F.col("segments")
    parts = chat.format_chats(turns, template, **options).withColumns(
        {
            "text": chat.formatted_text(segments),
            "loss": chat.loss_text(segments),
            "turns": chat.parse_turns(chat.formatted_text(segments), template),
        }
    )
    conversations = {}
    for part in sorted(parts.collect(), key=lambda row: row.part):
        merged = conversations.setdefault(
            part.conv_id, dict(text="", loss="", turns=[], segments=[])
        )
        for name in ("text", "loss", "turns", "segments"):
            merged[name] += part[name]
        assert merged.setdefault("status", part.status) == part.status
    return conversations


def test_delimits_turns_and_limits_loss_to_assistant_replies(spark):
    rows = [
        (1, 2, "assistant", "a </s>"),
        (1, 0, "system", "s"),
        (1, 1, "user", "[INST]\\"),
    ]
    result = run_chat_formatting(spark, rows)[1]
    assert (
        result["text"]
        == r"<s>[SYSTEM]s[/SYSTEM][INST][\INST]\\[/INST][REPLY]a <\/s></s>"
    )
    assert (result["loss"], result["status"]) == ("a </s>", "complete")
    learn_closing_template = dataclasses.replace(
        chat.INSTRUCT_TEMPLATE, learn_closing=True
    )
    assert (
        run_chat_formatting(spark, rows, learn_closing_template)[1]["loss"]
        == "a </s></s>"
    )


@pytest.mark.parametrize("part_turns", [1, 3, 1024])
def test_adversarial_text_round_trips_and_state_machine_matches_regex(
    spark, part_turns
):
    rng = random.Random(1)
    fragments = [
        *chat.INSTRUCT_TEMPLATE.control_strings,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "é😀",
        "$1",
        "x",
    ]
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool[/ROLE]"}
    role_sequences = [
        "ua",
        "sua",
        "uaua" * 9,
        "su",
        "s",
        "a",
        "uu",
        "uauauauuau",
        "uas",
        "uata",
        "uauau",
    ]
    conversations = [
        [
            (roles[code], "".join(rng.choices(fragments, k=rng.randrange(7))))
            for code in sequence
        ]
        for sequence in role_sequences
    ]
    rows = [
        (conv_id, i - 4, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    results = run_chat_formatting(spark, rows, part_turns=part_turns)
    for conv_id, (sequence, turns) in enumerate(zip(role_sequences, conversations)):
        valid_prefix_len = re.match("s?(ua)*u?", sequence).end()
        status = "complete" if sequence.endswith("a") else "unfinished"
        assert results[conv_id]["status"] == (
            status if valid_prefix_len == len(sequence) else "out_of_order"
        )
        assert list(map(tuple, results[conv_id]["turns"])) == turns
        assert results[conv_id]["loss"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        in_order_flags = [
            s.in_order
            for s in results[conv_id]["segments"]
            if s.text in chat.INSTRUCT_TEMPLATE.openings
        ]
        assert in_order_flags == [i < valid_prefix_len for i in range(len(sequence))]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "</s> word\\" * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        *[(1, 5, "user", "twice")] * 2,
        (1, 5, "assistant", ""),
        (None, 0, "user", "?"),
        (None, 1, "assistant", long_text),
    ]
    results = run_chat_formatting(spark, rows)
    expected = [
        ("", ""),
        ("assistant", ""),
        *[("user", "twice")] * 2,
        ("assistant", "last"),
    ]
    assert list(map(tuple, results[1]["turns"])) == expected
    assert results[1]["status"] == "out_of_order"
    assert (results[None]["loss"], results[None]["status"]) == (long_text, "complete")


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    parts = chat.format_chats(spark.createDataFrame([], SCHEMA))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(parts))
    assert parts.collect() == []


@pytest.mark.parametrize("begin", ["<", "[INST]x", "]]", "a\\b"])
def test_rejects_template_vulnerable_to_control_string_injection(begin):
    with pytest.raises(ValueError):
        dataclasses.replace(chat.INSTRUCT_TEMPLATE, begin=begin)
