"""Round-trip tests for chat formatting and parsing. All conversation turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tagrhythm.llm.chat import (
    ChatTemplate,
    format_conversations,
    split_longest_conversations,
)
from tagrhythm.llm.queries import conversation_digests
from tests.llm.samples import as_on_a_cluster

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CUSTOM_TEMPLATE = ChatTemplate(
    "{go}", {"user": ("<|user|>", "<|end|>"), "assistant": ("<|bot|>", "<|end|>")}
)


def make_turns_with_conflicting_columns(spark, rows):
    turns_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
        )
    )
    conflicting_columns = (
        "part",
        "content",
        "span",
        "formatted",
        "level",
        "id",
        "count",
    )
    return turns_df.withColumns(dict.fromkeys(conflicting_columns, lit("extra")))


def formatted(spark, rows, template=ChatTemplate(), **options):
    turns_df = make_turns_with_conflicting_columns(spark, rows)
    text = col("formatted")
    parsed_columns = {
        "turns": template.parse(text),
        "loss": template.masked_texts(text, col("loss_spans")),
    }
    return format_conversations(turns_df, template, **options).withColumns(
        parsed_columns
    )


def test_minimally_escapes_only_conflicting_content(spark):
    texts = ["a < b [1] & c", "é </s> <b>", "&#60; <s>"]
    rows = [
        (1, 0, "system", texts[0]),
        (1, 2, "user", texts[2]),
        (1, 1, "assistant", texts[1]),
    ]
    actual = formatted(spark, rows).first()
    assert (
        actual.formatted
        == "<s><<SYS>>a < b [1] & c<</SYS>>[REPLY]é &#60;/s> <b></s>[INST]&#38;#60; &#60;s>[/INST]"
    )
    assert (actual.n_escaped, actual.loss_spans, actual.loss) == (
        2,
        [(38, 15)],
        [texts[1]],
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(0)
    partial_controls = [
        part for control in template.controls for part in (control[:2], control[2:])
    ]
    fragments = [
        *template.controls,
        *partial_controls,
        "&",
        "&#60;",
        "&#38;",
        "#91;",
        "\n",
        " ",
        "\\",
        "$1",
        "𝒳",
        "\0",
        "word",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    actual = formatted(spark, rng.sample(rows, len(rows)), template).collect()
    assert len(actual) == len(conversations)
    for row in actual:
        assert row.turns == conversations[row.conv_id]
        assert row.loss == [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "[INST] again " * 50_000
    duplicate_row = (1, 1, "assistant", "b")
    rows = [
        (1, None, "user", "last"),
        duplicate_row,
        duplicate_row,
        (1, 1, "assistant", None),
        (1, 0, None, "x"),
    ]
    rows.append((None, 0, "user", long_text))
    actual = {row.conv_id: row for row in formatted(spark, rows).collect()}
    assert actual[1].turns == [
        ("", "x"),
        ("assistant", ""),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    assert (actual[None].turns, actual[None].loss) == ([("user", long_text)], [])
    assert formatted(spark, []).collect() == []


def test_splits_long_conversation_into_parts(spark):
    parts_df = formatted(
        spark, [(1, turn, "user", str(turn)) for turn in range(10)], turns_per_part=4
    ).orderBy("part")
    assert [[int(turn.text) for turn in row.turns] for row in parts_df.collect()] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]


def test_splitting_conversations_preserves_digests(spark):
    all_turns = [
        (turn, ("user", "assistant")[turn % 2], f"é</s>{turn}")
        for turn in range(-3, 40)
    ]
    all_turns += [(39, "user", "tie"), (None, "assistant", "last")]
    conversations = {
        None: all_turns,
        1: all_turns[1:],
        2: all_turns[:30],
        3: all_turns[:20],
        4: all_turns[:2],
    }
    turns_df = make_turns_with_conflicting_columns(
        spark,
        [
            (conv_id, *row)
            for conv_id, turns in conversations.items()
            for row in turns[::-1]
        ],
    )
    with as_on_a_cluster(spark):
        assert {
            row.conv_id for row in split_longest_conversations(turns_df, 4)[0].collect()
        } == {None, 1, 2}
        split_digests = conversation_digests(turns_df, turns_per_part=4).collect()
    assert len(split_digests) == len(conversations) and set(split_digests) == set(
        conversation_digests(turns_df).collect()
    )
    for row in split_digests:
        turns_text = "".join(
            f"{role}\n{text}\n" for _, role, text in conversations[row.conv_id]
        )
        loss_text = "".join(
            text for _, role, text in conversations[row.conv_id] if role == "assistant"
        )
        assert [row.turns_sha256, row.loss_sha256] == [
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        ]
    assert (
        conversation_digests(make_turns_with_conflicting_columns(spark, [])).collect()
        == []
    )


def test_parser_returns_null_for_malformed_text(spark):
    texts = ["[INST]a[/INST]", "<s>[INST]a</s>", "<s>[INST]a[/INST]b[REPLY]c</s>"]
    parsed = (
        spark.createDataFrame(pa.table({"text": texts}))
        .select(ChatTemplate().parse(col("text")))
        .collect()
    )
    assert [row[0] for row in parsed] == [None, [None], [None, ("assistant", "c")]]


def test_plan_has_no_python_udfs_and_one_shuffle(spark, capsys):
    formatted(spark, [(1, 0, "user", "a")]).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "roles",
    [
        {"user": ("User:", "</s>")},
        {"user": ("<s>x", "</s>")},
        {"a": ("[ROLE]", "</s>")},
    ],
)
def test_rejects_ambiguous_templates(roles):
    with pytest.raises(ValueError):
        ChatTemplate(roles=roles)
