"""Fuzz tests comparing JSON Lines parsing with Python's JSON parser on synthetic, randomly corrupted lines."""

from __future__ import annotations

import json
import random

import pytest

from matinee.sources import json_lines
from tests.builders import make_df
from tests.comparing import collect_by_key

FIELD_TYPES = {"id": "string", "count": "bigint", "amount": "double", "flag": "boolean"}
FIELDS = json_lines.build_json_fields(FIELD_TYPES)
JSON_TEXT_VALUES = [
    '"x"',
    '""',
    '"a,b"',
    '"}"',
    '"\\u00e9\\n"',
    '"12"',
    '"NaN"',
    '"true"',
    "null",
]
JSON_VALUES = [
    *JSON_TEXT_VALUES,
    "0",
    "-7",
    "2.5",
    "2.0",
    "1e2",
    "true",
    "[1, 2]",
    '{"count": 1}',
    "{}",
    str(2**63 - 1),
    str(2**63),
]


@pytest.fixture(scope="module")
def lines() -> set[str]:
    rng, generated_lines = random.Random(5), set()
    for _ in range(6_000):
        names = rng.sample([*FIELD_TYPES, "extra", "Count"], rng.randint(0, 4))
        pairs = (
            f'"{name}": {rng.choice(JSON_TEXT_VALUES if name == "id" else JSON_VALUES)}'
            for name in names
        )
        line = "{" + rng.choice([",", " , "]).join(pairs) + "}"
        pos = rng.randint(0, len(line))
        noise_char = rng.choice("{}[],:\"' \t\\x")
        generated_lines.add(
            rng.choice(
                [
                    line,
                    line[:pos],
                    line[:pos] + line[pos + 1 :],
                    line[:pos] + noise_char + line[pos:],
                ]
            )
        )
    return {line for line in generated_lines if line.strip()}


def parse_non_null_fields(line: str) -> dict | None:
    try:
        parsed = json.loads(line)
    except ValueError:
        return None
    return (
        {name: value for name, value in parsed.items() if value is not None}
        if isinstance(parsed, dict)
        else None
    )


def coerce_to_declared_type(value, data_type: str):
    if data_type == "double":
        return float(value) if type(value) in (int, float) else None
    type_matches = (
        type(value) is {"string": str, "bigint": int, "boolean": bool}[data_type]
    )
    return (
        value
        if type_matches and (data_type != "bigint" or -(2**63) <= value < 2**63)
        else None
    )


def test_object_detection_and_present_fields_match_python_parser(spark, lines):
    result_df = json_lines.with_present_fields(
        make_df(spark, "line_text string", zip(lines))
    )
    for line, present_fields in collect_by_key(
        result_df, "line_text", "present"
    ).items():
        fields = parse_non_null_fields(line)
        assert present_fields == (None if fields is None else list(fields)), line
    assert result_df.count() == len(lines)


def test_fast_path_for_clean_lines_matches_python_parser(spark, lines):
    parsed_df = json_lines.with_parsed_record(
        make_df(spark, "line_text string, line string", zip(lines, lines)), FIELDS
    )
    for line, (record, other_fields) in collect_by_key(
        parsed_df, "line", "record", "other_fields"
    ).items():
        if (fields := parse_non_null_fields(line)) is None:
            assert other_fields is None, line
        else:
            assert [name for name, _ in other_fields] == [
                name for name in fields if name not in FIELD_TYPES
            ], line
            assert record == {
                name: coerce_to_declared_type(fields.get(name), dtype)
                for name, dtype in FIELD_TYPES.items()
            }, line
    assert parsed_df.count() == len(lines)


def test_inferred_types_match_python_parser(spark, lines):
    def infer_type(value) -> str:
        matching_types = (
            dtype
            for dtype in ("bigint", "double", "boolean")
            if coerce_to_declared_type(value, dtype) is not None
        )
        return next(matching_types, "string")

    edge_cases = {
        '{"a": {"twice": 1, "twice": 2}, "b": 1}',
        '{"a": "%s", "b": 2.5}' % ('\\"' * 50_000),
    }
    typed_df = make_df(spark, "line_text string", zip(lines | edge_cases)).withColumn(
        "types", json_lines.infer_value_types()
    )
    for line, types in collect_by_key(typed_df, "line_text", "types").items():
        fields = parse_non_null_fields(line)
        expected = (
            None
            if fields is None
            else [
                {"field_name": k, "value_type": infer_type(v)}
                for k, v in fields.items()
            ]
        )
        assert types == expected, line


def test_rejects_lines_that_close_the_wrapper_array(spark):
    injection_lines = [
        '{"id": "x"},{"__end_of_line__":0}]',
        '{"id": "x"},{"":0}]',
        '{"id": "x"}]',
    ]
    result_df = json_lines.with_present_fields(
        make_df(spark, "line_text string", zip(injection_lines))
    )
    assert collect_by_key(result_df, "line_text", "present") == dict.fromkeys(
        injection_lines
    )
