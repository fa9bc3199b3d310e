"""Log pattern mining based on the frequency of each token at each position.

The method follows Nagappan and Vouk, "Abstracting log lines to log event types" (2010).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillwork.functions.sql import literal
from rillwork.operators.joins import lookup_join
from rillwork.operators.rows import aggregate, derive, derive_once
from rillwork.storage import materialize

WILDCARD = "<*>"

_WORD_WITH_DIGIT = literal(r"(?<!\S)[^\s\d]*+\d\S*+")
_WORD = literal(r"\S++")


def extract_log_patterns(
    logs: DataFrame, by: Sequence[str], min_frequency_ratio: float = 0.5
) -> DataFrame:
    """Return log_count, first_ts, last_ts and an example message per group and pattern.

    A token is replaced with a wildcard if it contains a digit, or if its frequency is below
    `min_frequency_ratio` times the median token frequency of its line. Frequencies are counted
    per position among lines with the same token count. Consecutive lines with the same pattern,
    as in a stack trace, are collapsed into one.
    """
    masked_message = f"regexp_replace(message, {_WORD_WITH_DIGIT}, '{WILDCARD}')"
    message_stats = materialize(
        aggregate(
            derive(logs.where("message IS NOT NULL"), masked=masked_message),
            [*by, "masked"],
            log_count="count(*)",
            first_ts="min(log_ts)",
            last_ts="max(log_ts)",
            example="min(message)",
        ).selectExpr("*", "unhex(sha2(masked, 256)) AS text_id")
    )
    messages = aggregate(message_stats, ["text_id", "masked"], weight="sum(log_count)")
    with_patterns = message_stats.join(
        _infer_patterns(messages, min_frequency_ratio), "text_id", "left"
    )
    return aggregate(
        derive(with_patterns, pattern="coalesce(pattern, '')"),
        [*by, "pattern"],
        log_count="sum(log_count)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        example="min(example)",
    )


def _infer_patterns(messages: DataFrame, min_frequency_ratio: float) -> DataFrame:
    lines = messages.selectExpr(
        "text_id", "weight", "posexplode(split(masked, '\\n')) (line_no, line)"
    )
    tokenized = derive_once(lines, words=f"regexp_extract_all(line, {_WORD}, 0)")
    tokens = derive(tokenized, length="size(words)").selectExpr(
        "text_id",
        "weight",
        "line_no",
        "length",
        "posexplode(words) AS (position, word)",
    )
    token_keys = ["length", "position", "word"]
    frequencies = materialize(aggregate(tokens, token_keys, frequency="sum(weight)"))
    # The collected tokens per line and lines per message are bounded by the message size.
    line_stats = aggregate(
        lookup_join(tokens, frequencies, token_keys, "inner", spread_by="text_id"),
        ["text_id", "line_no"],
        words="sort_array(collect_list(struct(position, word, frequency)))",
        ranked=f"sort_array(collect_list(IF(word = '{WILDCARD}', NULL, frequency)))",
    )
    with_threshold = derive(
        line_stats,
        rare_below=f"{min_frequency_ratio} * get(ranked, int(size(ranked) / 2))",
    )
    masked_tokens = (
        f"transform(words, _w -> IF(_w.frequency < rare_below, '{WILDCARD}', _w.word))"
    )
    line_patterns = aggregate(
        derive(with_threshold, line=f"array_join({masked_tokens}, ' ')"),
        ["text_id"],
        lines="sort_array(collect_list(struct(line_no, line))).line",
    )
    collapsed_lines = "filter(lines, (_line, _i) -> NOT _line <=> get(lines, _i - 1))"
    return line_patterns.selectExpr(
        "text_id", f"array_join({collapsed_lines}, '\\n') AS pattern"
    )
