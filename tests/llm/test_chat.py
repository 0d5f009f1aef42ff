"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
import random
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from gridstar.llm.chat import ChatTemplate, audit_conversations, format_conversations
from gridstar.llm.chat_layouts import LAYOUTS, ChatLayout, TurnSpec, normalize_turns
from gridstar.sources.literals import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_executed_plan

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
MESSAGES = [
    {"role": "user", "content": "Q"},
    {"role": "assistant", "content": "A", "weight": 1},
]
CASES = [
    ({"prompt": "Q", "completion": "A"}, EXPECTED_TURNS),
    (
        {"response": "A", "meta": {"role": "none", "tags": [1, [2]]}, "prompt": "Q"},
        EXPECTED_TURNS,
    ),
    ({"instruction": "Q", "input": "", "output": "A", "system": None}, EXPECTED_TURNS),
    (
        {"instruction": "Q", "input": "x", "output": "A"},
        [("user", "Q\n\nx"), ("assistant", "A")],
    ),
    (
        {"question": "Q", "answer": 42, "system": "S"},
        [("system", "S"), ("user", "Q"), ("assistant", "42")],
    ),
    ({"messages": MESSAGES, "prompt": "Q"}, EXPECTED_TURNS),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "a"}, {"image": 1}, {"text": "b"}],
                }
            ]
        },
        [("user", "ab")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXPECTED_TURNS,
    ),
    ({"role": None, "text": None}, [("", "")]),
    ({"prompt": "Q"}, None),
    ({"messages": []}, None),
    ([1, 2], None),
]


def make_records_df(spark, rows):
    encoded = [
        (*row[:2], row[2] if isinstance(row[2], str | None) else json.dumps(row[2]))
        for row in rows
    ]
    return with_conflicting_columns(
        create_literal_df(spark, encoded, "conv_id long, position long, record string")
    )


def turn(role, text):
    return {"role": role, "text": text}


def test_normalizes_each_layout_to_canonical_turns(spark):
    rows = [
        (conv_id, 0, record)
        for conv_id, (record, _) in enumerate([*CASES, ("{broken", None), (None, None)])
    ]
    actual = normalize_turns(make_records_df(spark, rows)).orderBy("conv_id").collect()
    assert [row.turns and list(map(tuple, row.turns)) for row in actual] == [
        *(turns for _, turns in CASES),
        None,
        None,
    ]
    assert [row.layout is None for row in actual] == [
        row.turns is None for row in actual
    ]
    assert (
        actual[0].key == "extra" and len({row.fingerprint for row in actual[:9]}) == 9
    )


def test_accepts_struct_records(spark):
    df = spark.range(1).selectExpr(
        "('Q' AS instruction, string(NULL) AS input, 'A' AS output, id) AS record"
    )
    assert list(map(tuple, normalize_turns(df).first().turns)) == EXPECTED_TURNS


def test_supports_custom_layouts_and_rejects_conflicts(spark):
    nested = ChatLayout(
        "nested",
        ["in.ask", "out.say"],
        [],
        [TurnSpec("user", ["in.ask"]), TurnSpec("assistant", ["out.say"])],
    )
    df = make_records_df(spark, [(1, 0, {"out": {"say": "A"}, "in": {"ask": "Q"}})])
    assert (
        list(map(tuple, normalize_turns(df, [*LAYOUTS, nested]).first().turns))
        == EXPECTED_TURNS
    )
    with pytest.raises(ValueError, match="same paths"):
        normalize_turns(
            df, [nested, ChatLayout("rival", ["in.ask"], ["out.say"], nested.turns)]
        )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[SAYS]", "[/INST]")]
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(3)
    fragments = [
        *astuple(template),
        "\\",
        "\\\\",
        "<",
        "[",
        "/",
        "\n",
        "é𝔘",
        "$1",
        "\0",
    ]
    roles = ["user", "assistant", "assistant", f"x{template.separator}\\"]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(1 + i % 5)
        ]
        for i in range(60)
    ]
    conversations += [
        [("assistant", "long é " * 100_000)],
        [("assistant", str(i)) for i in range(3000)],
    ]
    rows = [
        (conv_id, position, turn(*message))
        for conv_id, turns in enumerate(conversations)
        for position, message in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_records_df(spark, rng.sample(rows, len(rows))), template
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "masked": template.masked_text(F.col("formatted"), F.col("loss_mask")),
        }
    )
    for row, turns in zip(
        parsed_df.orderBy("conv_id").collect(), conversations, strict=True
    ):
        assert list(map(tuple, row.turns)) == turns
        assert row.masked == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            row.formatted.count(template.opening)
            == row.formatted.count(template.closing)
            == len(turns)
        )
        encoded = row.formatted.encode()
        assert all(
            row.formatted[start:end].encode() == encoded[byte_start:byte_end]
            for start, end, byte_start, byte_end in row.loss_mask
        )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, turn("user", "last")),
        (1, 0, turn("user", "b")),
        (1, 0, turn("user", "a")),
        (1, 0, turn("user", "a")),
        (None, 0, turn("assistant", None)),
        (2, 0, None),
    ]
    actual = {
        row.conv_id: row
        for row in audit_conversations(
            format_conversations(make_records_df(spark, rows))
        ).collect()
    }
    assert actual[1].formatted == "".join(
        f"<turn>user<text>{text}</turn>\n" for text in ("a", "a", "b", "last")
    )
    assert (
        actual[None].n_turns,
        actual[None].loss_chars,
        len(actual[None].loss_mask),
    ) == (1, 0, 1)
    assert (actual[2].formatted, actual[2].n_turns, actual[2].n_unmatched) == ("", 0, 1)
    assert format_conversations(make_records_df(spark, [])).isEmpty()


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    df = make_records_df(
        spark, [(conv_id, 0, turn("user", "hello")) for conv_id in range(9)]
    )
    plan = get_executed_plan(audit_conversations(format_conversations(df))).split(
        "Initial Plan"
    )[0]
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "markers", ["### <t> <e>", "<a <ab <c", "< [t] [e]", "<\\ <t <e"]
)
def test_rejects_markers_that_allow_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())
