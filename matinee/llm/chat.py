"""Format multimodal conversations for training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from matinee.llm.batches import apply_sliced
from matinee.llm.chat_template import ConversationRenderer, MediaTokenRates, parse_parts
from matinee.llm.documents import sanitize_text
from matinee.llm.vocabulary import make_token_counter
from matinee.operators.frames import summarize
from matinee.operators.ordered import OrderedGroups, running_sum
from matinee.operators.skew import find_hot_keys

PARTS_SCHEMA = "array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>"

_FORMATTED_SCHEMA = """struct<
    formatted string,
    loss_spans array<struct<start long, end long>>,
    attachments array<struct<kind string, uri string, start long, n_tokens long>>,
    n_tokens long>"""
# Estimated turn length in characters, including a fixed overhead for the delimiters and for each part.
_TURN_CHARS_SQL = "ifnull(aggregate(parts, 16L, (chars, part) -> chars + 16 + ifnull(length(part.text), 0)), 16)"


def text_to_parts(column: str = "text") -> Column:
    """Convert a plain text column to a single-element array matching ``PARTS_SCHEMA``."""
    return array(struct(lit("text"), sanitize_text(column), *[lit(None)] * 5)).cast(
        PARTS_SCHEMA
    )


def format_conversations(
    messages: DataFrame,
    rank_path: str | None = None,
    rates: MediaTokenRates | None = None,
    piece_chars: int = 2**20,
) -> DataFrame:
    """Apply the chat template to each conversation and compute its loss mask, attachments and token count.

    Each conversation produces one row with ``piece`` 0. Conversations longer than about ``piece_chars`` characters are
    split at turn boundaries into rows with increasing ``piece`` numbers, so no task has to hold one in full.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and content. Duplicate rows become duplicate
    turns. Null roles, parts and texts are treated as empty, and all rows with a null ``conv_id`` form one
    conversation. Empty input returns an empty result, and other columns are ignored.

    Args:
        messages: DataFrame with ``conv_id``, ``turn``, ``role`` and ``parts`` (of type ``PARTS_SCHEMA``).
        rank_path: Path to the rank file used to count text tokens. Defaults to the one in ``TOKENIZER_DIR``.
        rates: Rates used to compute the token counts of attachments.
        piece_chars: Approximate length in characters at which a conversation is split.

    Returns:
        A DataFrame with ``conv_id``, ``piece`` and ``n_turns``, plus ``formatted``, ``loss_spans``, ``attachments``
        and ``n_tokens`` as documented on ``ConversationRenderer``.
    """
    token_counter = make_token_counter(messages.sparkSession, rank_path)
    result_type = to_arrow_type(StructType.fromDDL(_FORMATTED_SCHEMA))

    def render_turns(turns: list[dict]) -> tuple:
        renderer = ConversationRenderer(token_counter.get(), rates or MediaTokenRates())
        for turn in turns:
            renderer.add_turn(turn["role"], parse_parts(turn["parts"] or ()))
        return (
            renderer.formatted,
            renderer.loss_spans,
            renderer.attachments,
            renderer.n_tokens,
        )

    def render_pieces(pieces: pa.Array) -> pa.Array:
        return pa.array(map(render_turns, pieces.to_pylist()), result_type)

    turns = messages.selectExpr(
        "conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "ifnull(role, '') AS role",
        "parts",
        f"{_TURN_CHARS_SQL} chars",
    )
    [hot_keys] = find_hot_keys(turns, "conv_id")
    ordered = OrderedGroups.of(
        turns, ["conv_id"], ["is_unnumbered", "turn", "role", "parts"], hot_keys
    )
    turns_with_offsets = ordered.with_columns(reach=running_sum("chars")).rows
    pieces = summarize(
        turns_with_offsets.withColumn(
            "piece", expr(f"(reach - chars) DIV {piece_chars}")
        ),
        ["conv_id", "piece"],
        n_turns="count(1)",
        turns="sort_array(collect_list(struct(reach, role, parts)))",
    )
    rendered = pieces.withColumn(
        "flat", apply_sliced(render_pieces, "turns", _FORMATTED_SCHEMA)
    )
    return rendered.select("conv_id", "piece", "n_turns", "flat.*")
