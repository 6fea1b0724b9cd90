"""The chat template: typed content parts, a visitor that renders them, and a parser for the rendered output.

    [SYS]Be brief.[/SYS][INST]What is this? [IMG][/INST]<s>A ticket.</s>[ROLE]tool[SAYS]42[/ROLE]

Control strings in message text are escaped by replacing their first character with an entity, as in ``&#91;INST]``.
Text therefore cannot inject a turn delimiter or an attachment placeholder, and conversations round-trip exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import groupby

# Opening and closing delimiters by role. Other roles use CUSTOM_ROLE_DELIMITERS, with the role name after the opener.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}
CONTROL_STRINGS = (
    *(delim for delims in TURN_DELIMITERS.values() for delim in delims),
    *CUSTOM_ROLE_DELIMITERS,
    *PLACEHOLDERS.values(),
)

_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _CHAR_TO_ENTITY.items()}
_OPENER_TO_ROLE = {opener: role for role, (opener, _) in TURN_DELIMITERS.items()}


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


_ESCAPE_PATTERN = re.compile(_regex_alternation([*CONTROL_STRINGS, *_ENTITY_TO_CHAR]))
_ENTITY_PATTERN = re.compile(_regex_alternation(_ENTITY_TO_CHAR))
_TURN_DELIMITER_PATTERN = re.compile(
    f"({_regex_alternation(delim for delim in CONTROL_STRINGS if delim not in PLACEHOLDERS.values())})"
)


def escape(text: str) -> str:
    """Escape control strings and any entities that ``unescape`` would decode, leaving other text unchanged."""
    return _ESCAPE_PATTERN.sub(
        lambda match: _CHAR_TO_ENTITY[match[0][0]] + match[0][1:], text
    )


def unescape(text: str) -> str:
    """Restore text that was escaped by ``escape``."""
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn. Attachments appear as their placeholders."""
    segments = _TURN_DELIMITER_PATTERN.split(formatted)
    custom_role = ""
    for delim, content in zip(segments[1::2], segments[2::2], strict=True):
        if delim == CUSTOM_ROLE_DELIMITERS[0]:
            custom_role = unescape(content)
        elif delim == CUSTOM_ROLE_DELIMITERS[1] or delim in _OPENER_TO_ROLE:
            yield _OPENER_TO_ROLE.get(delim, custom_role), unescape(content)


@dataclass(frozen=True)
class MediaTokenRates:
    """Model-specific rates for converting attachment sizes to token counts."""

    pixels_per_patch_side: int = 16
    tokens_per_second: float = 25
    tokens_per_page: int = 256


@dataclass(frozen=True)
class Text:
    """A text content part."""

    text: str | None

    def accept(self, visitor: ConversationRenderer) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: ConversationRenderer) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment with its duration in seconds."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: ConversationRenderer) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment with its page count."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: ConversationRenderer) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_MEDIA_TYPES = {"image": Image, "audio": Audio, "document": Document}


def parse_parts(raw_parts: Iterable[dict | None]) -> Iterator[Part]:
    """Deserialize content parts from dicts, skipping nulls and treating unknown types as text.

    Adjacent text parts are concatenated so that a control string split across them is still escaped.
    """
    for part_cls, parts in groupby(
        filter(None, raw_parts), lambda part: _MEDIA_TYPES.get(part.get("type"), Text)
    ):
        if part_cls is Text:
            yield Text("".join(part.get("text") or "" for part in parts))
        else:
            yield from (
                part_cls(*(part.get(field.name) for field in fields(part_cls)))
                for part in parts
            )


class ConversationRenderer:
    """Visitor that renders the content parts of consecutive turns into a single string.

    Attributes:
        loss_spans: Start and end offsets, in code points, of assistant text, excluding delimiters and placeholders.
        attachments: The kind, URI, placeholder offset and token count of each attachment, in order.
        n_tokens: Total number of text tokens and attachment tokens, plus one token per delimiter.
    """

    def __init__(self, count_tokens: Callable[[str], int], rates: MediaTokenRates):
        self._count_tokens = count_tokens
        self._rates = rates
        self._written: list[str] = []
        self._length, self._is_learned = 0, False
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []
        self.n_tokens = 0

    @property
    def formatted(self) -> str:
        """The output rendered so far."""
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Render a turn and append it to the output."""
        opener, *_, closer = TURN_DELIMITERS.get(role, CUSTOM_ROLE_DELIMITERS)
        self._write(opener, 1)
        if role not in TURN_DELIMITERS:
            self._write_text(role)
            self._write(CUSTOM_ROLE_DELIMITERS[1], 1)
        self._is_learned = role == "assistant"
        for part in parts:
            part.accept(self)
        self._write(closer, 1)

    def visit_text(self, part: Text) -> None:
        """Append escaped text and record a loss span if it belongs to an assistant turn."""
        start = self._length
        self._write_text(part.text or "")
        if self._is_learned and self._length > start:
            self.loss_spans.append((start, self._length))

    def visit_image(self, part: Image) -> None:
        """Append an image placeholder, counting one token per patch."""
        patches_per_pixel = 1 / self._rates.pixels_per_patch_side
        self._attach(
            "image",
            part.uri,
            _ceil_units(part.width, patches_per_pixel)
            * _ceil_units(part.height, patches_per_pixel),
        )

    def visit_audio(self, part: Audio) -> None:
        """Append an audio placeholder, counting tokens by duration."""
        self._attach(
            "audio", part.uri, _ceil_units(part.seconds, self._rates.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        """Append a document placeholder, counting tokens by number of pages."""
        self._attach(
            "document",
            part.uri,
            _ceil_units(part.pages, 1) * self._rates.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self.attachments.append((kind, uri, self._length, n_tokens))
        self._write(PLACEHOLDERS[kind], n_tokens)

    def _write_text(self, text: str) -> None:
        escaped = escape(text)
        self._write(escaped, self._count_tokens(escaped))

    def _write(self, text: str, n_tokens: int) -> None:
        self._written.append(text)
        self._length += len(text)
        self.n_tokens += n_tokens


def _ceil_units(amount: float | None, rate: float) -> int:
    """Return ``ceil(amount * rate)``, or 1 if ``amount`` is missing or out of range."""
    return math.ceil(amount * rate) if amount is not None and 0 < amount < 2**31 else 1
