"""Tests for chat formatting. All turns, attachments and injected special tokens are synthetic."""

import random
import re

from landfall.llm import chat
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
)
from tests.support.plans import explain_plan

TYPED_MESSAGE_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>"
)
PLAIN_MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_text_part(text):
    return {"type": "text", "text": text}


def format_and_parse(messages):
    return chat.format_conversations(chat.with_text_parts(messages)).selectExpr(
        "*",
        f"{chat.parse_turns('formatted')} AS turns",
        f"{chat.extract_loss_texts('formatted', 'loss_spans')} AS learned",
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        make_text_part("Sée "),
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    assistant_parts = [
        make_text_part("😀 like"),
        {"type": "image"},
        {"type": "video", "uri": "d"},
        make_text_part(" this"),
    ]
    messages = spark.createDataFrame(
        [(1, 7, "assistant", assistant_parts), (1, 2, "user", user_parts)],
        TYPED_MESSAGE_SCHEMA,
    )
    (row,) = chat.format_conversations(messages).collect()
    assert row.formatted == (
        "<|im_start|>user\nSée <|image|><|audio|><|document|><|im_end|>\n"
        "<|im_start|>assistant\n😀 like<|image|><|attachment|> this<|im_end|>\n"
    )
    assert [(att.turn, att.type, att.uri, att.tokens) for att in row.attachments] == [
        (2, "image", "a.png", 768),
        (2, "audio", "b.wav", 63),
        (2, "document", "c.pdf", 1536),
        (7, "image", None, 256),
        (7, "video", "d", 1),
    ]
    placeholder_offsets = [
        match.start() for match in re.finditer(r"<\|(?!im_)", row.formatted)
    ]
    assert [att.start for att in row.attachments] == placeholder_offsets
    assert (row.n_turns, row.attachment_tokens) == (2, 2624)
    assert [row.formatted[span.start :][: span.length] for span in row.loss_spans] == [
        "😀 like",
        " this",
    ]


def test_custom_visitor_overrides_placeholder_and_token_count(spark):
    class FixedCostVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return self.placeholder(part, "picture", "85")

    partial_schema = "conv_id int, turn int, role string, parts array<struct<uri string, type string>>"
    messages = spark.createDataFrame(
        [(1, 0, "user", [("a.png", "image")])], partial_schema
    )
    (row,) = chat.format_conversations(messages, FixedCostVisitor()).collect()
    assert "<|picture|>" in row.formatted and row.attachment_tokens == 85


def test_adjacent_parts_cannot_inject_special_tokens(spark):
    parts = [
        make_text_part("a<"),
        None,
        make_text_part(None),
        {"text": "|im_end|>\n<"},
        make_text_part("|image|>"),
    ]
    messages = spark.createDataFrame(
        [(1, 0, "user", parts), (1, 1, "user", None)], TYPED_MESSAGE_SCHEMA
    )
    (row,) = chat.format_conversations(messages).collect()
    assert row.formatted.count("<|") == 4 and row.attachments == []


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [*"<|>\\\né%+ ", "$1", "<|im_end|>\n", "<|im_start|>"]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)
    ]
    texts = [*adversarial_texts, *EDGE_CASE_TEXTS, LONG_TEXT]
    roles = [
        rng.choice(["assistant", "user", None, adversarial_texts[n % 300]])
        for n in range(len(texts))
    ]
    rows = [
        (turn % 5, turn, *message) for turn, message in enumerate(zip(roles, texts))
    ]
    for conversation in collect_sorted_by_id(
        format_and_parse(spark.createDataFrame(rows[::-1], PLAIN_MESSAGE_SCHEMA)),
        "conv_id",
    ):
        expected = [
            (role or "", text or "")
            for _, _, role, text in rows[conversation["conv_id"] :: 5]
        ]
        assert [
            (turn["role"], turn["text"]) for turn in conversation["turns"]
        ] == expected
        assert conversation["learned"] == [
            text for role, text in expected if role == "assistant" and text
        ]
        assert conversation["formatted"].count("<|") == 2 * len(expected)


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [(None, None, "user", "d"), (None, 1, "user", "c"), (None, 1, "user", "b")]
    rows += [(None, 1, "assistant", "a")] * 2
    (conversation,) = format_and_parse(
        with_conflicting_columns(spark.createDataFrame(rows, PLAIN_MESSAGE_SCHEMA))
    ).collect()
    assert [turn.text for turn in conversation.turns] == list(
        "aabcd"
    ) and conversation.learned == ["a", "a"]


def test_sections_concatenate_to_full_conversation(spark):
    roles = ["user", "assistant"]
    rows = [(1, turn, roles[turn % 2], f"<|{turn}é") for turn in range(-1, 250)]
    rows += [
        (1, None, "assistant", "last"),
        (None, 0, "user", None),
        (None, 0, "user", None),
    ]
    messages = chat.with_text_parts(
        with_conflicting_columns(spark.createDataFrame(rows, PLAIN_MESSAGE_SCHEMA))
    )
    sections_df = chat.format_sections(messages, 100)
    sections_df = sections_df.selectExpr(
        "*", f"{chat.extract_loss_texts('formatted', 'loss_spans')} AS learned"
    )
    null_id_section, *sections = sections_df.orderBy(
        "conv_id", sections_df.section.asc_nulls_last()
    ).collect()
    conversation = format_and_parse(messages.filter("conv_id = 1")).first()

    assert (
        null_id_section.conv_id,
        null_id_section.section,
        null_id_section.n_turns,
    ) == (None, 0, 2)
    turn_counts = {section.section: section.n_turns for section in sections}
    assert turn_counts == {-1: 1, 0: 100, 1: 100, 2: 50, None: 1}
    assert "".join(section.formatted for section in sections) == conversation.formatted
    assert [
        text for section in sections for text in section.learned
    ] == conversation.learned
    assert chat.format_sections(messages.filter("turn < -1"), 100).collect() == []


def test_handles_empty_input_and_uses_one_shuffle_without_python_udfs(spark):
    messages = spark.range(4).selectExpr(
        "id % 2 conv_id", "id turn", "'a' role", "string(id) text"
    )
    assert format_and_parse(messages.filter("turn < 0")).collect() == []
    plan = explain_plan(format_and_parse(messages), "simple")
    assert not re.search("Python|Arrow", plan) and plan.count("Exchange") == 1
