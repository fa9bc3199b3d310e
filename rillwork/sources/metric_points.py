"""Parse metric points from line protocol and JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillwork.functions.json_text import as_text, parse_object, text_at
from rillwork.functions.sql import let, literal, in_list, struct
from rillwork.functions.tags import ESCAPED_NAME, from_tag_set, unescape
from rillwork.operators.json_tree import explode_members
from rillwork.operators.rows import derive, derive_once, expand_struct

# Line format: `measurement[,tag=value]... field=value[,field=value]... time_ns`.
_STRING_PATTERN = r'"(?:[^"\\\n]++|\\["\\]?+)*+"'
_NUMBER_PATTERN = r"-?\d++(?:i|(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
_SERIES_PATTERN = f"{ESCAPED_NAME}(?:,{ESCAPED_NAME}={ESCAPED_NAME})*+"
_LEADING_SERIES_PATTERN = literal(rf"\A{_SERIES_PATTERN}(?= [^\n]++\n?\z)")
_NEXT_FIELD_PATTERN = literal(
    rf"\G({ESCAPED_NAME})=({_STRING_PATTERN}|{_NUMBER_PATTERN})(?:,(?! )|(?= ))"
)
_TIMESTAMP_PATTERN = literal(r"\A -?\d++\z")
_MEASUREMENT_PATTERN = literal(rf"\A{ESCAPED_NAME}")
_STRING_ESCAPE_PATTERN = literal(r'\\(["\\])')
_NON_BLANK_PATTERN = literal(r"\S")

# Fast path: a line whose numbers are too short to overflow can be validated without parsing.
_SHORT_FIELD_PATTERN = (
    rf"{ESCAPED_NAME}=(?:{_STRING_PATTERN}|-?\d{{1,18}}+(?:i|\.\d++)?+)"
)
_FAST_PATH_LINE_PATTERN = literal(
    rf"\A{_SERIES_PATTERN} {_SHORT_FIELD_PATTERN}(?:,{_SHORT_FIELD_PATTERN})*+ [1-8]\d{{0,18}}+\n?\z"
)


def validate_lines(records: DataFrame) -> DataFrame:
    """Add `status` (ok, blank or rejected) and the parsed `series`, `fields` and `time_ns`.

    Each field has a name and one of value_long, value_double and value_string. Fields are
    deduplicated by name, keeping the last occurrence.
    """
    remainder = r"replace(substr(record_value, length(_series) + 2), '\n')"
    # Lines contain no newlines, so one can delimit names and values. The last token is the timestamp.
    tokens = (
        rf"split(regexp_replace({remainder}, {_NEXT_FIELD_PATTERN}, '$1\n$2\n'), '\n')"
    )
    timestamp = "element_at(_pieces, -1)"
    is_well_formed = f"_series != '' AND size(_pieces) > 1 AND {timestamp} RLIKE {_TIMESTAMP_PATTERN}"
    field = _typed_field("_pieces[_at]", "_pieces[_at + 1]")
    fields = f"transform(sequence(0, size(_pieces) - 3, 2), _at -> {field})"
    line_struct = struct(
        {
            "series": "_series",
            "fields": f"IF({is_well_formed}, {fields}, array())",
            "time_ns": f"IF({is_well_formed}, try_cast({timestamp} AS long), NULL)",
        }
    )
    series = f"regexp_extract(record_value, {_LEADING_SERIES_PATTERN}, 0)"
    parsed_df = expand_struct(
        records, let("_series", series, let("_pieces", tokens, line_struct))
    )
    in_range = """_f.value_long IS NOT NULL OR _f.value_string IS NOT NULL
        OR abs(_f.value_double) < double('Infinity')"""
    status = f"""CASE WHEN time_ns IS NOT NULL AND forall(fields, _f -> {in_range}) THEN 'ok'
        WHEN record_value RLIKE {_NON_BLANK_PATTERN} THEN 'rejected' ELSE 'blank' END"""
    is_last = "array_position(reverse(fields.field), _f.field) = size(fields) - _i"
    deduplicated_fields = f"""IF(size(array_distinct(fields.field)) = size(fields),
        fields, filter(fields, (_f, _i) -> {is_last}))"""
    return derive(parsed_df, status=status, fields=deduplicated_fields)


def _typed_field(name: str, value: str) -> str:
    is_long = f"endswith({value}, 'i')"
    is_string = f"""endswith({value}, '"')"""
    unquoted = f"regexp_replace(substr({value}, 2, length({value}) - 2), {_STRING_ESCAPE_PATTERN}, '$1')"
    return struct(
        {
            "field": unescape(name),
            "value_long": f"IF({is_long}, try_cast(replace({value}, 'i') AS long), NULL)",
            "value_double": f"IF({is_long} OR {is_string}, NULL, double({value}))",
            "value_string": f"IF({is_string}, {unquoted}, NULL)",
        }
    )


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return the records that are neither valid lines nor blank."""
    slow_path_df = records.where(f"record_value NOT RLIKE {_FAST_PATH_LINE_PATTERN}")
    return (
        validate_lines(slow_path_df)
        .where("status = 'rejected'")
        .select(records.columns)
    )


def parse_lines(records: DataFrame) -> DataFrame:
    """Return the valid lines, parsed into `measurement`, `tags`, `fields` and `time_ns`."""
    valid_df = validate_lines(records).where("status = 'ok'").drop("status")
    tags = from_tag_set("substr(series, length(_name) + 2)")
    series_struct = struct({"measurement": unescape("_name"), "tags": tags})
    raw_measurement = f"regexp_extract(series, {_MEASUREMENT_PATTERN}, 0)"
    return expand_struct(valid_df, let("_name", raw_measurement, series_struct)).drop(
        "series"
    )


def lines_to_points(lines: DataFrame) -> DataFrame:
    """Explode parsed lines into one row per field."""
    # `fields` is never empty. Using inline_outer stops Catalyst from inferring a redundant filter.
    return lines.selectExpr("*", "inline_outer(fields)").drop("fields")


def json_to_points(
    records: DataFrame,
    tag_keys: Sequence[str],
    name_suffix: str = "",
    name: str = "topic",
) -> DataFrame:
    """Flatten records into one point per JSON number, with measurement, tags, field and reading.

    The top-level `tag_keys` become tags. Each field name is its JSON path joined by underscores.
    The measurement is the SQL expression `name` followed by `name_suffix`.
    """
    parsed_df = derive_once(
        records, _object=parse_object("record_value", with_kinds=True)
    )
    tag_structs = ", ".join(
        struct({"tag_name": literal(key), "tag_value": text_at("_object", key)})
        for key in sorted(set(tag_keys))
    )
    tag_array = f"CAST(array({tag_structs}) AS array<struct<tag_name: string, tag_value: string>>)"
    tagged_df = derive(
        parsed_df, tags=f"filter({tag_array}, _tag -> _tag.tag_value IS NOT NULL)"
    )
    non_tag_members = (
        f"map_filter(_object, (_key, _member) -> NOT {in_list('_key', tag_keys)})"
    )
    members_df = explode_members(
        tagged_df, non_tag_members, separator="_", enter_arrays=True
    )
    return members_df.where("kind IN ('bigint', 'double')").selectExpr(
        *records.columns,
        f"concat({name}, {literal(name_suffix)}) AS measurement",
        "tags",
        "path AS field",
        f"try_cast({as_text('member')} AS double) AS reading",
    )


def to_metric_samples(points: DataFrame) -> DataFrame:
    """Convert JSON points to the parsed-line schema for the metric store, using `record_ts` as time."""
    field_struct = struct(
        {
            "field": "field",
            "value_long": "bigint(NULL)",
            "value_double": "reading",
            "value_string": "string(NULL)",
        }
    )
    return points.selectExpr(
        "seq",
        "measurement",
        "tags",
        "unix_micros(record_ts) * 1000 AS time_ns",
        f"array({field_struct}) AS fields",
    )
