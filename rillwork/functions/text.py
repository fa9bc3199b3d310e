"""String expressions for word extraction, length, pattern matching and label formatting."""

from __future__ import annotations

from rillwork.functions.sql import literal


def first_word(text: str) -> str:
    """Return the substring before the first comma or space, which may be empty."""
    return f"substring_index(substring_index({text}, ',', 1), ' ', 1)"


def utf16_length(text: str) -> str:
    """Return the length in UTF-16 code units, as on the JVM: non-BMP characters count as two."""
    return f"(octet_length(encode({text}, 'UTF-16BE')) div 2)"


def matches_whole(text: str, pattern: str) -> str:
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"


def window_start_label(key: str, start: str) -> str:
    """Format the key of a windowed table row as `KEY : Window{start=MILLIS end=-}`."""
    return f"concat({key}, ' : Window{{start=', unix_millis({start}), ' end=-}}')"


def window_span_label(key: str, start: str, end: str) -> str:
    """Format the key of a windowed count as `[KEY@START/END]`, in epoch milliseconds."""
    return (
        f"concat('[', {key}, '@', unix_millis({start}), '/', unix_millis({end}), ']')"
    )


def worker_name() -> str:
    """Return a worker name based on the row's partition id. The name contains no spaces."""
    return "concat('worker-', spark_partition_id())"
