"""Tests that every chat layout maps to the same canonical turns and that formatted conversations round-trip.

All chat turns are synthetic test data.
"""

import json
from random import Random

from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import physical_plan
from tunemill.llm.chat_format import ChatTemplate, format_conversations
from tunemill.llm.chat_layouts import Fields, canonical_turns, schema_catalog

RECORD_SCHEMA = "conv_id long, turn long, record string"
CANONICAL_SCHEMA = (
    "conv_id long, turn long, turns array<struct<role: string, text: string>>"
)

EXCHANGE = [("user", "Q"), ("assistant", "A")]

CASES = [
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant", "id": 1},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"type": "text", "text": "1"}, {"text": "2"}],
                }
            ]
        },
        [("user", "1\n2")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ],
            "text": "extra",
        },
        EXCHANGE,
    ),
    (
        {
            "contents": [
                {"role": "user", "parts": [{"text": "Q"}]},
                {"role": "model", "parts": [{"text": "A"}]},
            ]
        },
        EXCHANGE,
    ),
    (
        {"message": {"author": {"role": "tool"}, "content": {"parts": ["x", "y"]}}},
        [("tool", "x\ny")],
    ),
    (
        {
            "instruction": "Q",
            "input": "",
            "output": "A",
            "meta": {"prompt": "no", "completion": "no"},
        },
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": "C", "output": 4},
        [("user", "Q\n\nC"), ("assistant", "4")],
    ),
    ({"instruction": "Q", "response": "A"}, EXCHANGE),
    ({"system": "S", "prompt": "Q", "completion": "A"}, [("system", "S"), *EXCHANGE]),
    ({"question": "Q", "answer": None}, [("user", "Q"), ("assistant", "")]),
    ({"role": None, "text": '{"messages": [1]}'}, [("", '{"messages": [1]}')]),
    ({"messages": '[{"role": "user", "content": "only a string"}]'}, None),
    ({"title": "not a chat"}, None),
    ([1, 2], None),
]


def parse_formatted_conversations(formatted_df, template=ChatTemplate()):
    text = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        "part",
        template.read_turns(text),
        template.read_loss(text, F.col("loss_spans")),
    )
    return {
        (conv_id, part): (list(map(tuple, turns)), loss)
        for conv_id, part, turns, loss in parsed_df.collect()
    }


def test_detects_and_maps_each_layout_without_python_udfs(spark):
    texts = [*(json.dumps(record) for record, _ in CASES), "{broken", "", None]
    rows = [(n, None, text) for n, text in enumerate(texts)]
    records_df = table(spark, RECORD_SCHEMA, rows, clashing="layout fingerprint paths")
    canonical_df = canonical_turns(records_df)
    actual = [
        row.turns and list(map(tuple, row.turns))
        for row in sorted(canonical_df.collect())
    ]
    assert actual == [*(turns for _, turns in CASES), None, None, None]
    for turns_per_part in (None, 100):
        plan = physical_plan(
            format_conversations(canonical_df, turns_per_part=turns_per_part)
        )
        assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_schema_catalog_fingerprints_only_paths_and_supports_custom_layouts(spark):
    texts = [
        '{"a": {"b": [{"c": "x"}]}, "d": 1}',
        '{"d": "two", "a": {"b": [{"c": "y"}, {"c": "z"}]}}',
        '{"d": 1}',
    ]
    records_df = table(spark, RECORD_SCHEMA, [(1, 1, text) for text in texts])
    layouts = {"own": [Fields("user", ["a.b[].c"])]}
    catalog = {
        tuple(row.paths): (row.records, row.layout)
        for row in schema_catalog(records_df, layouts).collect()
    }
    assert catalog == {("a", "a.b", "a.b[].c", "d"): (2, "own"), ("d",): (1, None)}


def test_renders_chat_template_and_loss_mask(spark):
    records_df = table(
        spark, CANONICAL_SCHEMA, [(1, 0, [("user", "é <s>"), ("assistant", "a&b")])]
    )
    (row,) = format_conversations(records_df).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>é &#60;s><|im_end|><|im_start|>assistant<|im_sep|>a&#38;b<|im_end|>"
    )
    assert [
        row.formatted.encode()[start : start + length]
        for start, length in row.loss_spans
    ] == [b"a&#38;b"]


def test_special_tokens_in_text_and_roles_are_escaped_and_round_trip(spark):
    rng, template = Random(1), ChatTemplate()
    fragments = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        *template.reserved,
    ]
    fragments += [
        "&",
        "&#38;",
        "&#60;",
        "#60;s>",
        "<",
        "<|im_",
        "end|>",
        "s>",
        "\n",
        "😀",
        "\\",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    rows = [
        row
        for n, turns in enumerate(chats)
        for row in ((n, 1, turns[3:]), (n, 0, turns[:3]))
    ]
    formatted_df = format_conversations(table(spark, CANONICAL_SCHEMA, rows))
    assert parse_formatted_conversations(formatted_df) == {
        (n, 0): (turns, [text for role, text in turns if role == "assistant"])
        for n, turns in enumerate(chats)
    }
    assert not any(
        token in row.formatted
        for row in formatted_df.collect()
        for token in template.reserved
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word & " * 300_000
    rows = [
        (1, None, [("user", "last")]),
        (1, 2, [("user", "b")]),
        (1, 2, [("user", "a")]),
        (1, 2, [("user", "a")]),
        (1, 1, [(None, "no role"), ("assistant", None)]),
        (1, 0, None),
        (2, 0, []),
        (None, 0, [("assistant", long_text)]),
    ]
    formatted_df = format_conversations(
        table(spark, CANONICAL_SCHEMA, rows, clashing="part start segment"),
        turns_per_part=None,
    )
    expected_turns = [
        ("", "no role"),
        ("assistant", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parse_formatted_conversations(formatted_df) == {
        (1, 0): (expected_turns, [""]),
        (2, 0): ([], []),
        (None, 0): ([("assistant", long_text)], [long_text]),
    }


def test_splits_long_conversation_into_parts(spark):
    records_df = table(
        spark,
        CANONICAL_SCHEMA,
        [(1, turn, [("assistant", str(turn))]) for turn in range(2500)],
    )
    parts = parse_formatted_conversations(format_conversations(records_df))
    assert [text for part in range(3) for text in parts[1, part][1]] == [
        str(turn) for turn in range(2500)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(canonical_turns(table(spark, RECORD_SCHEMA, []))).collect()
        == []
    )
