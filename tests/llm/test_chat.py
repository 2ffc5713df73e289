"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from ledgerstar.llm.chat import compute_conversation_digests, format_conversations
from ledgerstar.llm.chat_templates import (
    TAGGED_TEMPLATE,
    ChatTemplate,
    Turn,
    locate_turns,
    parse_tagged_turns,
)
from ledgerstar.sources.literals import create_literal_df
from tests.llm.corpus import to_multiset, generate_text

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURNS = [
    Turn("user", "hi"),
    Turn("assistant", "(hm) hello"),
    Turn("user", "hi"),
    Turn("assistant", "(so) bye"),
]


def compute_expected_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_sha256, assistant_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        digests.append(
            (
                conv_id,
                len(turns),
                transcript_sha256,
                len(assistant_text),
                assistant_sha256,
            )
        )
    return digests


def test_escaping_round_trips_and_prevents_turn_injection():
    rng = random.Random(4)
    fragments = [
        *TAGGED_TEMPLATE.control_strings,
        "\\",
        "<",
        "|",
        ">",
        "/",
        "s",
        "\n",
        "😀",
        "x",
    ]
    for _ in range(500):
        turns = [
            Turn(*("".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in "rt"))
            for _ in range(3)
        ]
        escaped = [Turn(*map(TAGGED_TEMPLATE.escape, turn)) for turn in turns]
        assert not any(
            control in turn.text
            for turn in escaped
            for control in TAGGED_TEMPLATE.control_strings
        )
        output, spans, rewrites_history = locate_turns(TAGGED_TEMPLATE, escaped)
        assert parse_tagged_turns(output) == turns and not rewrites_history
        assert [output[span.text_start : span.text_end] for span in spans] == [
            turn.text for turn in escaped
        ]
        assert [
            parse_tagged_turns(output[span.start : span.end]) for span in spans
        ] == [[turn] for turn in turns]


def test_detects_history_rewrite_and_still_locates_turns():
    def render_without_earlier_reasoning(turns):
        texts = [
            *(turn.text.rpartition(") ")[2] for turn in turns[:-1]),
            turns[-1].text,
        ]
        return "".join(f"{turn.role}: {text}\n" for turn, text in zip(turns, texts))

    output, spans, rewrites_history = locate_turns(
        ChatTemplate(render_without_earlier_reasoning, ()), TURNS
    )
    assert rewrites_history
    assert [output[span.text_start : span.text_end] for span in spans] == [
        "hi",
        "hello",
        "hi",
        "(so) bye",
    ]


def test_turn_omitted_by_template_has_no_text_span():
    def render_user_turns_uppercase(turns):
        return "head" + "".join(
            f"[{turn.text.upper()}]" for turn in turns if turn.role == "user"
        )

    template = ChatTemplate(render_user_turns_uppercase, ())
    output, spans, rewrites_history = locate_turns(template, TURNS)
    assert (output, rewrites_history) == ("head[HI][HI]", False)
    assert spans == [
        (0, 8, 5, 7),
        (8, 8, None, None),
        (8, 12, 9, 11),
        (12, 12, None, None),
    ]


def test_edge_cases_and_skewed_conversation_round_trip(spark, like_a_cluster):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]\\"),
        (1, 0, "user", None),
        (1, 2, "assistant", ""),
        (1, None, "assistant", "last 😀"),
        (2, 0, None, "no role"),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "a tie"),
        (3, 0, "assistant", generate_text(1, 50_000)),
        *((None, None, "assistant", "the same") for _ in range(20)),
        *(
            (4, turn * 1000, ("user", "assistant")[turn % 2], generate_text(turn, 5))
            for turn in range(300)
        ),
    ]
    turns_df = create_literal_df(spark, rows, SCHEMA).withColumns(
        {"part": lit("x"), "conversation": lit("y")}
    )
    formatted_df = format_conversations(turns_df, turns_per_part=8)
    sizes_df = formatted_df.groupBy("conv_id").agg(count("*"), F.max(size("turns")))
    assert to_multiset(sizes_df) == to_multiset(
        [(1, 1, 4), (2, 1, 4), (3, 1, 1), (None, 3, 8), (4, 38, 8)]
    )
    assert to_multiset(
        row[:5] for row in compute_conversation_digests(formatted_df).collect()
    ) == to_multiset(compute_expected_digests(rows))


def test_empty_input(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_literal_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
