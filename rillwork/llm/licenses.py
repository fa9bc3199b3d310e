"""Detect licence notices with an exact set-similarity join in pure Spark SQL.

Texts are split into *blocks*: sentences that may span multiple lines. A block matches a template
if it contains at least a `threshold` fraction of the template's distinct words, in any order. Words
are ranked by ascending block frequency across the corpus, and blocks are joined to templates only
on their prefixes in that order (Xiao et al., 2008). The prefix, length and positional filters
produce no false negatives, and candidates are then verified with an exact overlap count.

Texts are scanned once, and only words in the template vocabulary are kept. Templates are broadcast,
so frequent words or notices cannot cause partition skew.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rillwork.functions.sql import literal, in_list, struct
from rillwork.llm.documents import select_id_and_text
from rillwork.llm.license_templates import BASE_PHRASES, NOTICE_TEMPLATES, Template
from rillwork.llm.native_text import ascii_lower
from rillwork.operators.rows import aggregate, derive, derive_once
from rillwork.storage import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_END_PATTERN = r"[.!?]\s|\n[ \t\r]*\n"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NOTICE_TEMPLATES,
    threshold: float = 0.9,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the detected licences for each row of `docs`.

    `n_base` counts exact occurrences of `phrases`, `first_word` and `last_word` are the word
    offsets at which the first and last occurrences start, and `base_labels` holds their labels.
    `matches` lists every matching (block, template) pair with its `containment`. `labels` is the
    sorted union of phrase and template labels. `score` is 1 if a phrase matched, otherwise the
    highest containment, or 0 if nothing matched.

    Words are runs of digits, a-z and non-ASCII characters after ASCII lowercasing. Texts are never
    truncated, and a null or empty text has no words or labels. Tied templates are all reported.
    Each row is evaluated independently, even if its id is null or duplicated. Other columns are
    ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if not templates or not all(
        map(_tokenize, [*phrases, *[t.text for t in templates]])
    ):
        raise ValueError(
            "give at least one template, and no template or phrase without words"
        )
    vocabulary = sorted(
        {w for t in templates for w in _tokenize(f"{t.text} {t.unless}")}
    )
    tokenized_df = materialize(_tokenize_documents(docs, vocabulary, phrases))
    blocks = tokenized_df.selectExpr("row_no", "inline(blocks)")

    block_counts = dict(
        blocks.selectExpr("explode(words) AS word").groupBy("word").count().collect()
    )
    ranked_words = sorted(vocabulary, key=lambda word: block_counts.get(word, 0))
    matches = aggregate(
        _match_blocks_to_templates(
            blocks, templates, ranked_words, Fraction(str(threshold))
        ),
        ["row_no"],
        matches="sort_array(collect_list(struct(block_no, template_no, label, containment)))",
    )
    joined_df = derive(
        tokenized_df.join(matches, "row_no", "left"),
        matches="coalesce(matches, array())",
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "sort_array(array_distinct(base.label)) AS base_labels",
        "sort_array(array_union(base.label, matches.label)) AS labels",
        "IF(size(base) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
        "matches",
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _array_literal(values: Sequence[object], element_type: str) -> str:
    return f"CAST(array({', '.join(map(str, values))}) AS array<{element_type}>)"


def _tokenize_documents(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Return each row's word count, phrase positions and the vocabulary words in each block."""
    blocks_expr = f"split({ascii_lower('text')}, {literal(BLOCK_END_PATTERN)})"
    tokenized_df = derive_once(
        select_id_and_text(docs),
        text=f"transform({blocks_expr}, block -> regexp_extract_all(block, {literal(WORD_PATTERN)}, 0))",
    )
    vocab_words = (
        f"array_distinct(filter(block, word -> {in_list('word', vocabulary)}))"
    )
    indexed_blocks = f"transform(text, (block, i) -> {struct({'block_no': 'i', 'words': vocab_words})})"
    position_exprs = [
        _phrase_positions(_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    return derive_once(tokenized_df, words="flatten(text)").selectExpr(
        "monotonically_increasing_id() AS row_no",
        "doc_id",
        "bigint(size(words)) AS n_words",
        f"flatten({_array_literal(position_exprs, 'array<struct<start: bigint, label: string>>')}) AS base",
        f"filter({indexed_blocks}, block -> size(block.words) > 0) AS blocks",
    )


def _phrase_positions(phrase: list[str], label: str) -> str:
    """Build SQL for the phrase's start offsets in `words`, skipping texts without its longest word."""
    match_condition = " AND ".join(
        f"get(words, i + {k}) = {literal(w)}" for k, w in enumerate(phrase)
    )
    starts_expr = f"filter(sequence(0, size(words) - 1), i -> {match_condition})"
    match_struct = struct({"start": "i", "label": literal(label)})
    prefilter = f"array_contains(words, {literal(max(phrase, key=len))})"
    return f"IF({prefilter}, transform({starts_expr}, i -> {match_struct}), array())"


def _match_blocks_to_templates(
    blocks: DataFrame,
    templates: Sequence[Template],
    ranked_words: list[str],
    threshold: Fraction,
) -> DataFrame:
    """Return one row per matching (block, template) pair. `ranked_words` is ordered rarest first."""
    word_to_rank = {word: rank for rank, word in enumerate(ranked_words, start=1)}
    entries = []
    prefix_words = set()
    min_overlap = len(ranked_words)
    for template_no, template in enumerate(templates):
        ranks = sorted({word_to_rank[word] for word in _tokenize(template.text)})
        required_overlap = math.ceil(threshold * len(ranks))
        min_overlap = min(min_overlap, required_overlap)
        for pos, rank in enumerate(ranks[: len(ranks) - required_overlap + 1]):
            prefix_words.add(ranked_words[rank - 1])
            entry = {
                "rank": rank,
                "template_no": template_no,
                "label": literal(template.label),
                "needed": required_overlap,
                "template_place": pos,
                "template": _array_literal(ranks, "bigint"),
                "unless": _array_literal(
                    [word_to_rank[word] for word in _tokenize(template.unless)],
                    "bigint",
                ),
            }
            entries.append(struct(entry))
    prefixes = blocks.sparkSession.sql(f"SELECT inline(array({', '.join(entries)}))")

    prefilter = f"size(words) >= {min_overlap} AND exists(words, w -> {in_list('w', sorted(prefix_words))})"
    word_order = _array_literal([literal(word) for word in ranked_words], "string")
    ranked_blocks = derive_once(
        blocks.where(prefilter),
        ranks=f"sort_array(transform(words, w -> array_position({word_order}, w)))",
    )
    probes = ranked_blocks.selectExpr(
        "*",
        f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap} + 1)) AS (block_place, rank)",
    )
    length_filter = "size(ranks) >= needed"
    positional_filter = (
        "least(size(ranks) - block_place, size(template) - template_place) >= needed"
    )
    candidates = (
        probes.join(broadcast(prefixes), "rank")
        .where(length_filter)
        .where(positional_filter)
    )
    # The join emits a pair once per shared prefix word; deduplicate by keeping only the rarest.
    verified = derive_once(candidates, common="array_intersect(ranks, template)").where(
        "size(common) >= needed AND rank = array_min(common) AND NOT arrays_overlap(ranks, unless)"
    )
    return derive(verified, containment="size(common) / size(template)")
