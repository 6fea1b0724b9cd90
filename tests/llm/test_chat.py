"""Example-based and round-trip tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm.chat import PARTS_SCHEMA, format_conversations, text_to_parts
from matinee.llm.chat_template import (
    CONTROL_STRINGS,
    ConversationRenderer,
    MediaTokenRates,
    escape,
    parse_turns,
    parse_parts,
    unescape,
)
from matinee.llm.documents import read_table
from matinee.llm.queries import compute_conversation_digests, format_and_verify
from tests.builders import make_df
from tests.comparing import collect_by_key, collect_dicts
from tests.llm.corpora import EDGE_CASE_TEXTS, with_colliding_columns

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")
FRAGMENTS = st.sampled_from(
    [
        *CONTROL_STRINGS,
        "[IN",
        "ST]",
        "<",
        "/s>",
        "&",
        "amp;",
        "&lt;",
        "&#91;",
        "\n",
        "😀",
    ]
)
ROLES = st.sampled_from(["user", "assistant", "system", "", "tool", "[SAYS]&lt;"])


def compute_digests(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(ROLES, st.lists(FRAGMENTS, max_size=6)), max_size=4))
def test_escaping_prevents_control_string_injection_even_across_parts(turns):
    renderer = ConversationRenderer(len, MediaTokenRates())
    for role, fragments in turns:
        renderer.add_turn(
            role,
            parse_parts({"type": "text", "text": fragment} for fragment in fragments),
        )
    expected = [(role, "".join(fragments)) for role, fragments in turns]
    assert list(parse_turns(renderer.formatted)) == expected
    assert not any(
        control in escape(text) for _, text in expected for control in CONTROL_STRINGS
    )
    loss_texts = [
        unescape(renderer.formatted[start:end]) for start, end in renderer.loss_spans
    ]
    assert loss_texts == [
        text for role, text in expected if role == "assistant" and text
    ]


def test_attachments_render_as_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Look"},
        {"type": "image", "uri": "a.png", "width": 33, "height": 16},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.02},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [
        {"type": "text", "text": "Yes"},
        {"type": "image"},
        {"type": "sticker", "text": "no"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "tool", None)]
    [row] = format_conversations(
        make_df(
            spark, f"conv_id long, turn int, role string, parts {PARTS_SCHEMA}", rows
        )
    ).collect()
    assert (
        row.formatted
        == "[INST]Look[IMG][AUDIO][DOC][/INST]<s>Yes[IMG]no</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert list(map(tuple, row.attachments)) == [
        ("image", "a.png", 10, 3),
        ("audio", "b.wav", 15, 51),
        ("document", "c.pdf", 22, 512),
        ("image", None, 40, 1),
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Yes", "no"]
    assert (row.n_turns, row.n_tokens) == (3, 4 + 7 + 3 + 51 + 512 + 1)


def test_edge_case_rows_and_colliding_columns(spark):
    long_text = "x" * 2_000_000
    rows = [
        *(
            (1, turn, "assistant", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, long_text, "after"])
        ),
        *[
            (2, None, "user", "last"),
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, 0, None, None),
        ],
        (None, 0, "system", "</s>"),
    ]
    assert collect_by_key(
        format_and_verify(with_colliding_columns(make_df(spark, MESSAGE_SCHEMA, rows))),
        "conv_id",
        *DIGEST_COLUMNS,
    ) == {
        1: compute_digests(
            [
                ("assistant", text or "")
                for text in [*EDGE_CASE_TEXTS, long_text, "after"]
            ]
        ),
        2: compute_digests(
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        None: compute_digests([("system", "</s>")]),
    }
    assert format_and_verify(make_df(spark, MESSAGE_SCHEMA, [])).collect() == []


def test_large_conversation_is_split_into_bounded_chunks_without_data_loss(
    salting_spark,
):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(600)]
    messages_df = make_df(
        salting_spark,
        MESSAGE_SCHEMA,
        [(1, i, *turn) for i, turn in enumerate(turns)][::-1],
    )
    chunks_df = format_conversations(
        messages_df.withColumn("parts", text_to_parts()), piece_chars=1_000
    )
    assert max(row.n_turns for row in chunks_df.collect()) < 30
    assert collect_by_key(
        compute_conversation_digests(chunks_df), "conv_id", *DIGEST_COLUMNS
    ) == {1: compute_digests(turns)}


def test_sample_conversations_round_trip(spark, sample_dir):
    messages_df = read_table(spark, sample_dir, "conversations")
    turns_by_conv_id = defaultdict(list)
    for row in collect_dicts(messages_df.orderBy("turn")):
        turns_by_conv_id[row["conv_id"]].append((row["role"], row["text"]))
    expected = {
        conv_id: compute_digests(turns) for conv_id, turns in turns_by_conv_id.items()
    }
    assert (
        collect_by_key(format_and_verify(messages_df), "conv_id", *DIGEST_COLUMNS)
        == expected
    )
