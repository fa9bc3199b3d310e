import json
import random

import pytest

from rillwork.functions.casts import strict_cast
from rillwork.functions.json_text import (
    MEMBER,
    OBJECT,
    get_case_insensitive,
    as_object,
    as_struct,
    as_text,
    document_as_member,
    has_key,
    json_type_of,
    member_at,
    struct_has_field,
    parse_object,
    text_at,
    as_text_map,
)
from rillwork.functions.sql import let, literal, struct
from tests.build import evaluate

PARSE_OBJECT_SQL = parse_object("value")


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def to_compact_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{to_compact_json(k)}:{to_compact_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_compact_json, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_strict_object(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def stringify_fields(parsed) -> list | None:
    if not isinstance(parsed, dict):
        return None
    return [
        (k, v if v is None or isinstance(v, str) else to_compact_json(v))
        for k, v in parsed.items()
    ]


def random_json(rng: random.Random, depth: int = 0) -> str:
    scalars = [
        *(
            "null",
            "true",
            "0",
            "-0",
            "-7",
            "1.50",
            "-0.0",
            "1e3",
            "2.5E-10",
            "12345678.5",
        ),
        *(
            "123456789012345678901234567890",
            '""',
            '"7"',
            '"a:1.5,"',
            '"é🦊"',
            r'"\u007bx"',
        ),
        *(r'"{\"a\": 1.50}"', '"[1.0]"', r'"\\uD83E"', r'"a\\"', r'"\/\t\""'),
        *(r'"\u00011"', r'"\u0002"'),
    ]
    node_type = (
        "object"
        if depth == 0
        else rng.choice(["object", "array"] + ["scalar"] * 2 * depth)
    )
    whitespace = rng.choice(["", "", " ", "\n  "])
    if node_type == "scalar":
        return rng.choice(scalars)
    if node_type == "array":
        return (
            "["
            + f",{whitespace}".join(
                random_json(rng, depth + 1) for _ in range(rng.randrange(3))
            )
            + "]"
        )
    keys = rng.sample(["alpha", "{beta", "1.50", "🦊 fox", "[list]"], rng.randrange(4))
    members = [
        f'"{key}"{whitespace}:{whitespace}{random_json(rng, depth + 1)}' for key in keys
    ]
    return "{" + whitespace + f"{whitespace},".join(members) + whitespace + "}"


@pytest.fixture(scope="module")
def documents() -> list[str]:
    rng = random.Random(7)
    documents = [random_json(rng) for _ in range(1500)]
    # Add two corrupted copies of each document: one with a character deleted or replaced, one truncated.
    for text in documents[:]:
        position = rng.randrange(len(text))
        documents.append(
            text[:position] + rng.choice(["", *'{}[]",:.0 \t\\']) + text[position + 1 :]
        )
        documents.append(text[:position])
    # Corruption can produce an unpaired surrogate, which Spark strings cannot represent.
    return [
        text
        for text in documents
        if "\ud83e" not in json.dumps(parse_strict_object(text), ensure_ascii=False)
    ]


def test_as_text_map_matches_strict_parser(spark, documents):
    for text, actual in zip(
        documents, evaluate(as_text_map(PARSE_OBJECT_SQL), documents)
    ):
        assert actual == stringify_fields(parse_strict_object(text)), text


def test_as_struct_matches_strict_parser(spark, documents):
    schema = {"alpha": OBJECT, "1.50": MEMBER, "{beta": {"alpha": MEMBER}}
    field_exprs = {
        "all": as_text_map("read.alpha"),
        "one": as_text("read.`1.50`"),
        "nested": as_text("read.`{beta`.alpha"),
        "named": struct_has_field(document_as_member("value"), "read", "alpha"),
    }
    struct_expr = let(
        "read",
        as_struct(document_as_member("value"), schema),
        f"IF(read IS NULL, NULL, {struct(field_exprs)})",
    )
    for text, actual in zip(documents, evaluate(struct_expr, documents)):
        parsed, expected = parse_strict_object(text), None
        if parsed is not None:
            expected = {
                "all": stringify_fields(parsed.get("alpha")),
                "one": dict(stringify_fields(parsed)).get("1.50"),
                "nested": dict(stringify_fields(parsed.get("{beta")) or {}).get(
                    "alpha"
                ),
                "named": "alpha" in parsed,
            }
        assert actual == expected, text


def test_parse_object_accepts_only_a_single_valid_object(spark):
    # Synthetic invalid JSON that lenient parsers accept.
    lenient_inputs = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},{"b":2}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid_inputs = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        '[{"a":1}]',
        '{"a":01}',
        '{"a":1,}',
    ]
    assert set(evaluate(PARSE_OBJECT_SQL, lenient_inputs + invalid_inputs)) == {None}
    assert evaluate(as_text_map(PARSE_OBJECT_SQL), ["{}", ' {"a":1}\n']) == [
        [],
        [("a", "1")],
    ]


def test_json_encoded_string_is_not_parsed_as_object(spark):
    values = ['{"a":{"b":1}}', r'{"a":"{\"b\":1}"}', '{"a":[{"b":1}]}']
    assert evaluate(text_at(PARSE_OBJECT_SQL, "a", "b"), values) == ["1", None, None]
    assert evaluate(
        f"{as_object(member_at(PARSE_OBJECT_SQL, 'a'))} IS NULL", values
    ) == [False, True, True]


def test_has_key_is_true_for_null_value(spark):
    assert evaluate(has_key(PARSE_OBJECT_SQL, "a"), ['{"a":null}', '{"A":1}', "x"]) == [
        True,
        False,
        False,
    ]


def test_case_insensitive_key_lookup(spark):
    values = ['{"NAME":"x"}', '{"Name":"x","name":"y"}', '{"other":"x"}']
    assert evaluate(
        get_case_insensitive(as_text_map(PARSE_OBJECT_SQL), "name"), values
    ) == ["x", "y", None]


def test_json_type_inference(spark):
    expected_types = {
        '"7"': "string",
        "7": "bigint",
        "-0": "bigint",
        "7.0": "double",
        "9223372036854775808": "double",
        '"true"': "string",
        "false": "boolean",
        "[]": "array",
        "{}": "struct",
        "null": None,
    }
    member = member_at(parse_object("value", with_kinds=True), "a")
    assert evaluate(
        json_type_of(member), [f'{{"a":{v}}}' for v in expected_types]
    ) == list(expected_types.values())


@pytest.mark.parametrize(
    ("type_name", "readable", "unreadable"),
    [
        (
            "int",
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", " 1", "1\n", "+1", "1.0", ""],
        ),
        (
            "bigint",
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "١", "-"],
        ),
        (
            "double",
            {"1.5": 1.5, "-2E3": -2000.0, "7": 7.0},
            ["NaN", "Infinity", "1d", ".5", "0x1"],
        ),
        ("boolean", {"true": True, "false": False}, ["TRUE", "yes", "1"]),
        ("timestamp", {}, ["9223372036854775807", "2025-03-04"]),
    ],
)
def test_strict_cast_returns_null_for_invalid_input(
    spark, type_name, readable, unreadable
):
    actual = evaluate(strict_cast("value", type_name), [*readable, *unreadable])
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_literal_round_trips_special_characters(spark):
    for text in [
        "it's",
        "a\\b\\",
        "100\\%",
        "${spark.master}",
        "line\nbreak",
        "\\u0041",
        "🦊",
    ]:
        assert spark.range(1).selectExpr(literal(text)).first()[0] == text
