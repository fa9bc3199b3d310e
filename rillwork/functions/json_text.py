"""Strict, lossless access to JSON objects of any shape, without leaving the JVM.

`parse_object` gives a map from field name to *member*, in document order. Read a member with
`as_text`, `as_object` or `as_array`. Where the wanted fields are known, `as_shape` reads several
levels in one pass.

`from_json` does the parsing. On its own it ignores text after the object, rewrites numbers
(1.50 becomes 1.5) and cannot tell a nested object from a string that holds one. So the object is
parsed in front of an end marker, and in the few documents that have such numbers or strings,
these are first marked with a prefix, which `as_text` takes off again.
"""

from __future__ import annotations

from collections.abc import Mapping

from rillwork.functions.sql import let, literal, quoted, struct

# A *shape* says what to take from a value: the member itself, all members of an object, or, as a
# mapping from field name to shape, only some of them.
MEMBER, OBJECT = "string", "map<string,string>"
Shape = str | Mapping[str, "Shape"]

# The marks are control characters. JSON can hold those only as escapes, which are easy to find.
_NUMBER_MARK, _STRING_MARK = r"\u0001", r"\u0002"
_END_FIELD = "\ufdd0"
_END_MARKER = f'{{"{_END_FIELD}":""}}'
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'trouble')"""

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_DIGITS = literal(r"\A-?\d++\z")
_AMBIGUOUS_STRING_PREFIX = r"[{\[]|\\u"
_SCALAR_LIKE_STRING = r'(?:-?\d++|true|false)"'
# Every document is searched for this. Two plain character sets in front rule out most places.
_NEEDS_MARKING_PATTERN = (
    r'[0123456789"-][.eE0{\[\\]'
    r'(?:(?<="[{\[\\])|(?:(?<=\d[.eE])[\deE+-]++|(?<=-0))\s*+[,}\]])'
)


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def _mark_strings(text: str, starting_with: str) -> str:
    """Mark the string values that start with a match. Each step skips whole tokens up to one."""
    skipped = rf'[^"]++|"(?!{starting_with}){_REST_OF_STRING}|"{_REST_OF_STRING}\s*+:'
    return _regexp_replace(
        text, rf'\G((?:{skipped})*+)"({_REST_OF_STRING})', f'$1"\\{_STRING_MARK}$2'
    )


def _mark_numbers(text: str) -> str:
    """Turn every number but a plain integer into a marked string, which keeps its spelling."""
    skipped = rf'[^"\d-]++|"{_REST_OF_STRING}|(?!-0)-?\d++(?![.eE])'
    pattern = rf"\G((?:{skipped})*+)({_NUMBER})(?=\s*+[,}}\]])"
    return _regexp_replace(text, pattern, f'$1"\\{_NUMBER_MARK}$2"')


def _unmark_nested(member: str) -> str:
    """The compact JSON of a nested object or array, with the marks within it undone."""
    marks = f'(?<=[:,\\[])(?:"\\{_NUMBER_MARK}([^"]*+)"(?!:)|(")\\{_STRING_MARK})'
    # Nested values come back with surrogate pairs escaped. Quoting all other escapes and
    # reading the result as one JSON string turns just those back into characters.
    as_string = f"to_json(array({_regexp_replace(member, marks, '$1$2')}))"
    unescaped = _regexp_replace(as_string, r"(\\{4})|\\(\\uD)", "$1$2")
    return f"get_json_object({unescaped}, '$[0]')"


_MEMBER_TEXT_SQL = f"""CASE
    WHEN startswith(_member, '{{') OR startswith(_member, '[') THEN {_unmark_nested("_member")}
    WHEN startswith(_member, '{_NUMBER_MARK}') OR startswith(_member, '{_STRING_MARK}')
        THEN substr(_member, 2)
    ELSE _member END"""


def document_as_member(text: str) -> str:
    """A whole text as a member."""
    marked = _mark_numbers(_mark_strings(text, _AMBIGUOUS_STRING_PREFIX))
    return f"IF({text} RLIKE {literal(_NEEDS_MARKING_PATTERN)}, {marked}, {text})"


def parse_object(text: str, with_kinds: bool = False) -> str:
    """The members of `text`, or null unless it is exactly one strict JSON object.

    `with_kinds` costs a little more and lets `kind_of` tell "7" from 7.
    """
    if not with_kinds:
        return _parse_single_object(document_as_member(text))
    doubtful = literal(f'"{_SCALAR_LIKE_STRING}')
    marked = _mark_numbers(
        _mark_strings(text, f"{_AMBIGUOUS_STRING_PREFIX}|{_SCALAR_LIKE_STRING}")
    )
    return _parse_single_object(
        f"IF({text} RLIKE {doubtful}, {marked}, {document_as_member(text)})"
    )


def _parse_single_object(member: str) -> str:
    parsed = f"from_json(concat('[', {member}, ',{_END_MARKER}]'), 'array<{OBJECT}>', {_STRICT_JSON_OPTIONS})"
    alone = f"size(_items) = 2 AND _items[1]['{_END_FIELD}'] IS NOT NULL"
    return let("_items", parsed, f"IF({alone}, _items[0], NULL)")


def as_struct(member: str, shape: Mapping[str, Shape]) -> str:
    """A struct of the fields in `shape`, or null unless the member is exactly one strict object.

    A field that should be an object but is not reads as null. Only documents with such a field,
    and malformed ones, are parsed again, level by level, to tell the two apart.
    """
    framed = f"""concat('{{"items":[', {member}, ',{_END_MARKER}]}}')"""
    layout = literal(f"items array<{_shape_to_ddl(shape)}>, trouble string")
    alone = f"size(_read.items) = 2 AND _read.items[1].`{_END_FIELD}` IS NOT NULL"
    by_level = _members_to_struct(_parse_single_object(member), shape, depth=0)
    return let(
        "_read",
        f"from_json({framed}, {layout}, {_STRICT_JSON_OPTIONS})",
        f"IF(_read.trouble IS NULL AND {alone}, _read.items[0], {by_level})",
    )


def _shape_to_ddl(shape: Shape) -> str:
    if isinstance(shape, str):
        return shape
    fields = {**shape, _END_FIELD: MEMBER}
    return f"struct<{', '.join(f'{quoted(n)}: {_shape_to_ddl(s)}' for n, s in fields.items())}>"


def _members_to_struct(members: str, shape: Mapping[str, Shape], depth: int) -> str:
    level, values = f"_level{depth}", {}
    for name, inner in {**shape, _END_FIELD: MEMBER}.items():
        value = f"{level}[{literal(name)}]"
        if inner != MEMBER:
            value = as_object(value)
        if not isinstance(inner, str):
            value = _members_to_struct(value, inner, depth + 1)
        values[name] = value
    return let(level, members, f"IF({level} IS NULL, NULL, {struct(values)})")


def struct_has_field(member: str, shaped: str, name: str) -> str:
    """Whether an object, read into the struct `shaped`, has this field, even holding null."""
    listed = (
        f"size(array_intersect(json_object_keys({member}), array({literal(name)}))) > 0"
    )
    return (
        f"({shaped} IS NOT NULL AND ({shaped}.{quoted(name)} IS NOT NULL OR {listed}))"
    )


def has_key(members: str, name: str) -> str:
    """Whether the object has this field, even holding null; false for a null object."""
    return f"(map_contains_key({members}, {literal(name)}) IS TRUE)"


def is_object(member: str) -> str:
    return f"(startswith({member}, '{{') IS TRUE)"


def as_object(member: str) -> str:
    """The members of a nested object; null for any other value."""
    return f"from_json(IF({is_object(member)}, {member}, NULL), '{OBJECT}')"


def as_array(member: str) -> str:
    """The members of a nested array; null for any other value."""
    return f"from_json(IF(startswith({member}, '['), {member}, NULL), 'array<string>')"


def as_text(member: str) -> str:
    """A string's content, or the compact JSON of any other value, with numbers as written."""
    return let("_member", member, _MEMBER_TEXT_SQL)


def as_text_map(members: str) -> str:
    """A map from each field's name to its text, in document order."""
    return f"transform_values({members}, (_name, _member) -> {_MEMBER_TEXT_SQL})"


def member_at(members: str, *path: str) -> str:
    """The member that a path of field names leads to, or null."""
    member = f"{members}[{literal(path[0])}]"
    return member_at(as_object(member), *path[1:]) if path[1:] else member


def text_at(members: str, *path: str) -> str:
    """The text that a path of field names leads to, or null."""
    return as_text(member_at(members, *path))


def get_case_insensitive(fields: str, name: str) -> str:
    """The entry of a map under `name`, spelled in any case; the exact spelling comes first."""
    matching = f"map_filter({fields}, (_name, _value) -> lower(_name) = {literal(name.lower())})"
    return f"coalesce({fields}[{literal(name)}], get(map_values({matching}), 0))"


def json_type_of(member: str) -> str:
    """`string`, `bigint`, `double`, `boolean`, `array`, `struct` or null; needs `with_kinds`."""
    return f"""CASE
        WHEN {member} IS NULL THEN NULL
        WHEN startswith({member}, '{{') THEN 'struct'
        WHEN startswith({member}, '[') THEN 'array'
        WHEN {member} IN ('true', 'false') THEN 'boolean'
        WHEN {member} = '{_NUMBER_MARK}-0' THEN 'bigint'
        WHEN startswith({member}, '{_NUMBER_MARK}') THEN 'double'
        WHEN {member} NOT RLIKE {_DIGITS} THEN 'string'
        ELSE IF(try_cast({member} AS bigint) IS NULL, 'double', 'bigint') END"""


def to_compact_json(row: str) -> str:
    """A struct as compact JSON with explicit nulls."""
    return f"to_json({row}, map('ignoreNullFields', 'false'))"


def is_wrapped(members: str) -> str:
    """Whether the object is a `{schema, payload}` envelope."""
    return f"({has_key(members, 'schema')} AND {has_key(members, 'payload')})"


def is_tombstone(text: str, members: str) -> str:
    """Whether a value deletes its key: it is null, or an envelope that holds nothing."""
    empty = f"{members}['schema'] IS NULL AND {members}['payload'] IS NULL"
    return f"({text} IS NULL OR ({is_wrapped(members)} AND {empty}))"
