"""Heuristic quality rules: a table of thresholds, compiled into a single expression of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. All of them are computed per row, in about
O(n log n) time for n words, so evaluating a corpus takes one scan with no shuffle or Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from matinee.llm.documents import (
    ASCII_WHITESPACE_RANGES,
    ASCII_WHITESPACE,
    sanitize_text,
)


class ThresholdRule(NamedTuple):
    """A rule that a document passes if its ``measure`` is within the inclusive bounds. None means unbounded."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    ThresholdRule("too_short", "n_words", at_least=50),
    ThresholdRule("repetitive", "repeat_word_ratio", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    ThresholdRule("odd_word_length", "mean_word_length", at_least=3, at_most=12),
    ThresholdRule("many_symbols", "symbol_ratio", at_most=0.1),
    ThresholdRule("few_stop_words", "stop_word_ratio", at_least=0.02),
    ThresholdRule("shouting", "capital_ratio", at_most=0.4),
    ThresholdRule("repeated_lines", "dup_line_ratio", at_most=0.3),
    ThresholdRule("bullet_list", "bullet_line_ratio", at_most=0.9),
    ThresholdRule("cut_off_lines", "ellipsis_line_ratio", at_most=0.3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by are this have from
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine
    le la les de du et un une en que qui dans pour sur est au par avec
    el los las y del se por con no una su para es al lo
    """.split())


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[ThresholdRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct column with each row's ``measures``, ``failed_rules`` and ``kept`` flag.

    Words are delimited by ASCII whitespace. In addition to the ratios used by ``RULES``, the metrics are:

    - ``n_words`` and ``word_chars``, the number of words and their total length in code points;
    - ``n_symbols``, the number of ``#*$%&|<>`` characters;
    - ``n_lines``, the number of non-blank lines, and ``n_dup_lines``, how many of them duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by a trigram that occurs more than once.

    All metrics are 0 for a null or empty text, so it fails the rules with a lower bound. Bounds are inclusive. Rows are
    evaluated independently, so duplicate rows are preserved and empty input gives empty output. Other columns pass
    through, including nulls, but an existing ``quality`` column is overwritten.
    """
    parts = _bind_once(sanitize_text(), _split_text)
    counts = _bind_once(
        parts, lambda text_parts: _compute_counts(text_parts, stop_words)
    )
    return documents.withColumn(
        "quality",
        _bind_once(
            _bind_once(counts, _compute_metrics),
            lambda metrics: _evaluate_rules(metrics, rules),
        ),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once. The optimizer would inline a plain column at every use."""
    return transform(array(value), lambda x: func(x))[0]


def _split_text(text: Column) -> Column:
    return struct(
        text.alias("text"),
        regexp_extract_all(text, lit(f"[^{ASCII_WHITESPACE_RANGES}]+"), 0).alias(
            "words"
        ),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE_RANGES}]")
        ).alias("lines"),
    )


def _compute_counts(parts: Column, stop_words: Iterable[str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def count_lines(condition: Callable[[Column], Column]) -> Column:
        return size(
            F.filter(lines, lambda line: condition(btrim(line, lit(ASCII_WHITESPACE))))
        )

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_lines(
            lambda line: substring(line, 1, 1).isin("-", "*", "•")
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting integers is much cheaper than sorting strings, so trigrams are first sorted as longs that pack a 32-bit hash
    in the high bits and the position in the low bits. Only those with a duplicate hash are then sorted by their text.
    """

    def trigram_at(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(3)]

    def pack_hash_and_position(_: Column, position: Column) -> Column:
        return shiftleft(F.hash(*trigram_at(position)).cast("long"), 32) + position

    def to_trigram_struct(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(position)).alias("run"),
            position.alias("position"),
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_duplicate_keys(
        transform(first_words, pack_hash_and_position),
        lambda packed: shiftright(packed, 32),
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, to_trigram_struct), lambda trigram: trigram["run"]
    )
    covered_positions = transform(
        repeated, lambda trigram: sequence(trigram["position"], trigram["position"] + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return _bind_once(sort_array(values), keep_adjacent_duplicates)


def _compute_metrics(counts: Column) -> Column:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "capital_ratio": ("n_capitals", "word_chars"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    reported_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    return struct(
        *(counts[name].alias(name) for name in reported_counts),
        *(
            (counts[numerator] / greatest(counts[denominator], lit(1))).alias(name)
            for name, (numerator, denominator) in ratios.items()
        ),
    )


def _evaluate_rules(metrics: Column, rules: Sequence[ThresholdRule]) -> Column:
    def name_if_failed(rule: ThresholdRule) -> Column:
        value = metrics[rule.measure]
        return when(
            (value < lit(rule.at_least)) | (value > lit(rule.at_most)), rule.name
        )

    failed_rules = array_compact(
        array(*map(name_if_failed, rules)).cast("array<string>")
    )
    return struct(
        metrics.alias("measures"),
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )
