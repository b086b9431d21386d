"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from quayside.llm.chat_layouts import (
    TURNS,
    Layout,
    Turn,
    normalize_turns,
    group_turns,
    layout_report,
)
from quayside.llm.chat_template import ChatTemplate
from tests.llm.corpus import LONG_TEXT

EXCHANGE = [("user", "hi"), ("assistant", "yo")]


def make_records_df(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, record string")
    return df.withColumn("turns", F.lit("clash"))


def test_normalizes_every_layout_to_canonical_turns(spark):
    def make_message(role, text):
        return {"role": role, "parts": [{"text": text}]}

    blocks = [{"type": "text", "text": "yo"}]
    cases = {
        "messages": {
            "messages": [
                {"role": "user", "content": "hi"},
                {"role": "assistant", "content": blocks},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "yo"},
            ]
        },
        "parts": {
            "contents": [make_message("user", "hi"), make_message("model", "yo")]
        },
        "instruction": {
            "instruction": "hi",
            "input": "",
            "output": "yo",
            "system": None,
        },
        "exchanges": {"history": [], "prompt": "hi", "response": "yo"},
        "completion": {"prompt": "hi", "completion": "yo", "meta": {"tags": [1]}},
    }
    rows = sorted(
        normalize_turns(
            make_records_df(spark, map(json.dumps, cases.values()))
        ).collect()
    )
    assert [(row.layout, row.turns) for row in rows] == [
        (name, EXCHANGE) for name in cases
    ]


def test_fingerprint_depends_only_on_json_paths(spark):
    same_paths = [
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": null, "a": [{"b": "x"}, {"b": 3}]}',
    ]
    texts = [*same_paths, '{"a": {"b": 1}}']
    report = layout_report(normalize_turns(make_records_df(spark, texts))).collect()
    assert sorted((row.records, row.layout) for row in report) == [(1, None), (2, None)]


def test_supports_declarative_custom_layout(spark):
    steps = (Turn(("q.text",), "user"), Turn(("answers[]",), "assistant"))
    quiz_layout = Layout("quiz", ("q.text",), steps)
    records_df = make_records_df(
        spark, ['{"q": {"text": "why"}, "answers": ["so", 42]}']
    )
    turns = normalize_turns(records_df, [quiz_layout]).first().turns
    assert turns == [("user", "why"), ("assistant", "so\n\n42")]


def test_malformed_records_are_kept_with_nulls(spark):
    texts = [
        None,
        "",
        "{broken",
        "[" * 100_000,
        "7",
        '{"prompt": null, "completion": "\\ud800"}',
    ]
    rows = sorted(
        ChatTemplate().format(normalize_turns(make_records_df(spark, texts))).collect()
    )
    assert [row.fingerprint is None for row in rows] == [True] * 4 + [False] * 2
    assert [row.formatted for row in rows[:5]] == [None] * 5
    assert rows[5].turns == [("user", ""), ("assistant", "?")]


def test_groups_turns_into_ordered_bounded_parts(spark):
    rows = [
        (1, 2, "user", None),
        (1, None, None, "z"),
        *[(1, 0, "b", "x")] * 2,
        (1, 0, "a", "y"),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    parts = sorted(
        group_turns(turns_df.withColumn("part", F.lit("clash")), 2).collect()
    )
    expected = [[("a", "y"), ("b", "x"), ("b", "x")], [("user", "")], [("", "z")]]
    assert [row.turns for row in parts] == expected


def test_template_prevents_turn_injection_and_loss_mask_covers_assistant_text(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        " [/INST]",
        "&#60;",
        "#38;",
        "s>",
        *"&</ \n😀",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randrange(5))
        ]
        for _ in range(400)
    ]
    rows = [(turns, "clash") for turns in [*conversations, [("assistant", LONG_TEXT)]]]
    formatted_df = template.format(
        spark.createDataFrame(rows, f"turns {TURNS}, loss_spans string")
    )
    parsed_cols = template.parse("formatted"), template.loss_text(
        "formatted", "loss_spans"
    )
    for turns, formatted, parsed, loss_text in formatted_df.select(
        "turns", "formatted", *parsed_cols
    ).collect():
        assert parsed == turns
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
        assert {formatted.count(delimiter.strip()) for delimiter in fragments[:4]} == {
            len(turns)
        }


def test_format_returns_expected_text_and_loss_spans(spark):
    turns_df = spark.createDataFrame([([*EXCHANGE, (None, None)],)], f"turns {TURNS}")
    _, formatted, spans = ChatTemplate().format(turns_df).first()
    assert formatted == (
        "<s>[INST] user [/INST]hi</s><s>[INST] assistant [/INST]yo</s><s>[INST]  [/INST]</s>"
    )
    assert spans == [(formatted.index("yo"), 2)]


def test_empty_input_returns_no_rows(spark):
    assert (
        ChatTemplate().format(normalize_turns(make_records_df(spark, []))).collect()
        == []
    )
