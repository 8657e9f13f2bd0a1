"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    LARGE_SCALE_CONF,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
    table,
)
from tests.llm.corpora import sha256, read_table_rows
from whalewatch.llm.chat import ChatTemplate, format_conversations
from whalewatch.llm.chat_parts import Escaper
from whalewatch.llm.queries import chat_round_trip
from whalewatch.sources.catalog import Catalog
from whalewatch.storage import settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = (
    "<s> </s> [INST] [/INST] [REPLY] [SYSTEM] [/SYSTEM] [ROLE] [SAYS] [/ROLE] [IMAGE]"
).split()


def reference_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sort_rows(
        (c, t, r or "", x or "") for c, t, r, x in rows
    ):
        conversations[conv_id].append((role, text))
    results = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        results.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return sort_rows(results)


def collect_round_trip_rows(turns) -> list[tuple]:
    return collect_sorted_rows(chat_round_trip(turns).drop("formatted_chars"))


def test_round_trip_preserves_catalog_conversations(spark, small):
    rows = read_table_rows(small, "conversations", "conv_id", "turn", "role", "text")
    assert collect_round_trip_rows(
        Catalog(spark, small)["conversations"]
    ) == reference_digests(rows)


def test_round_trip_preserves_adversarial_texts_and_roles(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        *"<[]>\\\\/s\n😀$1 ",
        "INST]",
        "/s>",
        "<\\/s>",
        "[\\\\INST]",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "assistant", "system", None]
    rows = [
        (n % 200, n, rng.choice([*roles, random_text()]), random_text())
        for n in range(2000)
    ]
    assert collect_round_trip_rows(
        table(spark, TURNS_SCHEMA, *rows)
    ) == reference_digests(rows)


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", ""),
        (1, None, "assistant", "last"),
    ]
    rows += [
        (1, -1, "tool", "first"),
        (None, 0, "user", "a"),
        (None, 0, "assistant", "tie"),
    ]
    rows += [(2, 0, "assistant", "twice")] * 2 + [
        (3, 0, "assistant", "long \\" * 200_000)
    ]
    rows += [(4, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(20_000)]
    conflicting_columns = {
        name: F.lit("x")
        for name in ("section", "body", "attachments", "parts", "turns")
    }
    assert collect_round_trip_rows(
        table(spark, TURNS_SCHEMA, *rows).withColumns(conflicting_columns)
    ) == reference_digests(rows)
    assert collect_round_trip_rows(table(spark, TURNS_SCHEMA)) == []


def test_template_delimits_turns_and_loss_spans_cover_only_the_reply(spark):
    turns = table(
        spark, TURNS_SCHEMA, (1, 1, "assistant", "é </s>"), (1, 0, "user", "[INST] hi")
    )
    (row,) = format_conversations(turns).collect()
    assert row.formatted == r"<s>[INST][\INST] hi[/INST][REPLY]é <\/s></s>"
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        r"é <\/s>"
    ]


def test_multimodal_parts_become_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "See [IMAGE]"},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 30},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"text": "</"},
        {"text": "s>"},
    ]
    answer = [
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "video"},
        None,
    ]
    turns = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
        "conv_id long, turn long, role string, content array<struct<type: string, text: string, "
        "uri: string, width: int, height: int, seconds: double, pages: int>>",
    )
    (row,) = format_conversations(turns, parts="content").collect()
    assert row.formatted == (
        "<s>[INST]See [\\IMAGE]\n[IMAGE]\n[AUDIO]\n</\ns>[/INST]"
        "[REPLY][DOCUMENT]\n[DOCUMENT]\n</s>[INST][/INST]"
    )
    assert [(a.turn, a.type, a.uri, a.tokens) for a in row.attachments] == [
        (0, "image", "cat.png", 4),
        (0, "audio", "purr.wav", 38),
        (1, "document", "cats.pdf", 1024),
        (1, "document", None, 256),
    ]
    assert row.attachment_tokens == 1322


def test_splits_long_conversation_into_sections(spark):
    turns = table(spark, TURNS_SCHEMA, *((1, n, "user", "x") for n in range(25)))
    sections = format_conversations(turns, section_turns=10)
    assert collect_sorted_rows(sections, "section", "n_turns") == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


@pytest.mark.parametrize("routes", [{}, LARGE_SCALE_CONF])
def test_caps_turns_per_row_with_duplicate_and_null_turn_numbers(spark, routes):
    roles = ("user", "assistant", "tool")
    rows = [(None, n % 2, roles[n % 3], f"é {n % 50} </s>") for n in range(600)]
    rows += [(1, None, roles[n % 3], "x" * n) for n in range(300)] + [
        (2, 0, "assistant", "alone")
    ]
    turns = table(spark, TURNS_SCHEMA, *rows)
    with settings(spark, routes):
        turn_counts = collect_sorted_rows(
            format_conversations(turns), "conv_id", "piece", "n_turns"
        )
        assert turn_counts[:3] == [(1, 0, 256), (1, 1, 44), (2, 0, 1)]
        assert turn_counts[3:] == [(None, 0, 256), (None, 1, 256), (None, 2, 88)]
        assert collect_round_trip_rows(turns) == reference_digests(rows)


def test_custom_template_round_trips(spark):
    role_delimiters = {
        "user": ("<|user|>", "<|end|>"),
        "assistant": ("<|bot|>", "<|end|>"),
    }
    template = ChatTemplate("<|begin|>", role_delimiters)
    turns = table(
        spark, TURNS_SCHEMA, (1, 0, "user", "a<|end|>"), (1, 1, "assistant", "<|bot|>")
    )
    formatted_df = format_conversations(turns, template=template)
    parsed_turns = formatted_df.select(template.read_turns(F.col("formatted"))).first()[
        0
    ]
    assert [tuple(turn) for turn in parsed_turns] == [
        ("user", "a<|end|>"),
        ("assistant", "<|bot|>"),
    ]


def test_rejects_control_tokens_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="first character"):
        Escaper(["###"])


def test_plan_has_no_python_udfs_and_shuffles_short_conversations_once(spark, small):
    plan = get_query_plan(
        chat_round_trip(Catalog(spark, small)["conversations"]), "simple"
    )
    first_sections_plan, later_sections_plan, _ = plan.split("FileScan")
    assert first_sections_plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    assert re.search(r"hashpartitioning\(conv_id#\d+L, section", later_sections_plan)


@pytest.mark.parametrize("routes", [{}, LARGE_SCALE_CONF])
def test_oversized_conversations_are_streamed_with_identical_digests(spark, routes):
    roles = ("user", "assistant", None)
    rows = [
        (conv_id, n - 5, roles[n % 3], f"é {n} </s>")
        for conv_id in (1, None)
        for n in range(700)
    ]
    rows += [(1, None, "assistant", "x" * n) for n in range(300)] + [
        (1, 3, "user", None)
    ]
    rows += [(2, 0, "assistant", "short"), (3, 0, "user", "unanswered " * 200)]
    turns = table(spark, TURNS_SCHEMA, *rows)
    with settings(spark, routes):
        streamed_df = chat_round_trip(turns, row_bytes=1000)
        baseline_df = chat_round_trip(turns)
        assert (
            "MapInArrow" in get_query_plan(streamed_df)
            and streamed_df.dtypes == baseline_df.dtypes
        )
        actual = collect_sorted_rows(streamed_df)
        assert actual == collect_sorted_rows(baseline_df) and [
            row[:-1] for row in actual
        ] == reference_digests(rows)
