"""Metric tag expressions. `host` has its own column; other tags are in `tags`, sorted by name."""

from __future__ import annotations

from rillwork.functions.sql import let, literal, struct

# Characters that are backslash-escaped in line protocol names and tag values.
_SEPARATORS = (",", " ", "=")

ESCAPED_NAME = r"(?:[^\\, =\n]++|\\[, =]?+)++"

_ESCAPED_TEXT = r"(?:[^\\,=]++|\\[,=]?+)*+"
_NEXT_PAIR = literal(rf"\G(({_ESCAPED_TEXT})=({_ESCAPED_TEXT})),?")


def tag_value(name: str, host_column: bool = True) -> str:
    """Return the value of a metric point's tag, or null if it is missing."""
    if name == "host" and host_column:
        return "host"
    return (
        f"get(tags.tag_value, int(array_position(tags.tag_name, {literal(name)})) - 1)"
    )


def tag_equals(name: str, value: str) -> str:
    return f"{tag_value(name)} = {literal(value)}"


def tag_matches(name: str, pattern: str) -> str:
    """Check whether the tag value contains a match for the regular expression."""
    return f"{tag_value(name)} RLIKE {literal(pattern)}"


def escape(text: str) -> str:
    for separator in _SEPARATORS:
        text = f"replace({text}, '{separator}', '\\\\{separator}')"
    return text


def has_escape(text: str) -> str:
    return f"contains({text}, '\\\\')"


def unescape(text: str) -> str:
    unescaped = text
    for separator in _SEPARATORS:
        unescaped = f"replace({unescaped}, '\\\\{separator}', '{separator}')"
    return f"IF({has_escape(text)}, {unescaped}, {text})"


def to_tag_set(tags: str) -> str:
    """Serialize tags as escaped, comma-separated `name=value` pairs."""
    pair = f"concat({escape('_tag.tag_name')}, '=', {escape('_tag.tag_value')})"
    return f"array_join(transform({tags}, _tag -> {pair}), ',')"


def from_tag_set(text: str) -> str:
    """Parse escaped `name=value` pairs into tags sorted by name, keeping the first of each name."""
    # Only the rare pairs that contain a backslash need regex extraction and unescaping.
    plain_tag = struct(
        {
            "tag_name": "substring_index(_pair, '=', 1)",
            "place": "_place",
            "tag_value": "substring_index(_pair, '=', -1)",
        }
    )
    escaped_tag = struct(
        {
            "tag_name": unescape(f"regexp_extract(_pair, {_NEXT_PAIR}, 2)"),
            "place": "_place",
            "tag_value": unescape(f"regexp_extract(_pair, {_NEXT_PAIR}, 3)"),
        }
    )
    pairs = f"regexp_extract_all({text}, {_NEXT_PAIR}, 1)"
    parsed = f"transform({pairs}, (_pair, _place) -> IF({has_escape('_pair')}, {escaped_tag}, {plain_tag}))"
    deduped = "filter(_sorted, (_tag, _i) -> _i = 0 OR _tag.tag_name <> _sorted[_i - 1].tag_name)"
    tags = f"transform({deduped}, _tag -> struct(_tag.tag_name, _tag.tag_value))"
    return let("_sorted", f"sort_array({parsed})", tags)
