"""Exact deduplication, using a Bloom filter to avoid shuffling most rows.

The first pass builds a filter of possibly duplicated digests. In the second pass, rows known to be
unique bypass the shuffle, and only the remaining candidates are grouped, with partial aggregation.
The filter never exceeds `max_filter_bytes`; the default lets most unique texts bypass the shuffle
for two billion rows with 10% duplicates. A more saturated filter shuffles more rows but does not
change the result.

Texts are compared after ASCII lowercasing, and null is treated as empty. Among duplicates, the row
with the largest `doc_id` is kept; null ids sort lowest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from rillwork.llm.batches import Columns, with_text_columns
from rillwork.llm.bloom import DuplicateBloomFilter
from rillwork.llm.documents import nest_row_with_text, select_id_and_text
from rillwork.llm.words import to_utf8_bytes
from rillwork.operators.joins import lookup_join
from rillwork.operators.rows import aggregate, derive
from rillwork.storage import materialize

MAX_FILTER_BYTES = 64 * 2**20

_DIGEST = "digest binary"
_SUSPECT = "suspect boolean"


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 text `digest` for each row.

    Texts are hashed without truncation. Exactly one row per group is kept, even with tied ids or
    identical rows, and every row counts towards `group_size`. Other columns are ignored, and empty
    input produces an empty result.
    """
    hashed_df = with_text_columns(
        select_id_and_text(docs), lambda t: {"digest": _compute_digests(t)}, _DIGEST
    )
    digests_df = materialize(
        derive(hashed_df.drop("text"), row_no="monotonically_increasing_id()")
    )
    bloom_filter = DuplicateBloomFilter.build(
        digests_df.select("digest"), to_utf8_bytes, max_filter_bytes
    )

    def flag_candidates(digests: pa.Array) -> Columns:
        return {"suspect": bloom_filter.may_repeat(digests.to_pylist())}

    unique_df, candidates_df = _split(
        with_text_columns(digests_df, flag_candidates, _SUSPECT, text="digest")
    )

    survivors_df = aggregate(
        candidates_df,
        ["digest"],
        stays="max(struct(doc_id, row_no))",
        group_size="count(*)",
    )
    joined_df = lookup_join(
        candidates_df,
        materialize(survivors_df),
        ["digest"],
        "inner",
        spread_by="row_no",
    )
    return unique_df.selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    ).union(
        joined_df.selectExpr(
            "doc_id", "stays.doc_id", "group_size", "row_no = stays.row_no", "digest"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one row per distinct text, preserving all original columns regardless of their names.

    Ties on `doc_id`, including identical rows, are broken arbitrarily.
    """
    bloom_filter = DuplicateBloomFilter.build(
        docs.select("text"), _compute_digests, max_filter_bytes
    )

    def flag_candidates(texts: pa.Array) -> Columns:
        digests = _compute_digests(texts)
        return {"digest": digests, "suspect": bloom_filter.may_repeat(digests)}

    flagged_df = with_text_columns(
        nest_row_with_text(docs), flag_candidates, f"{_DIGEST}, {_SUSPECT}"
    )
    unique_df, candidates_df = _split(flagged_df)
    survivors_df = aggregate(
        candidates_df, ["digest"], row="max_by(row, struct(row.doc_id))"
    )
    return unique_df.select("row.*").union(survivors_df.select("row.*"))


def _compute_digests(texts: pa.Array) -> list[bytes]:
    return [hashlib.sha256(text.lower()).digest() for text in to_utf8_bytes(texts)]


def _split(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those known to be unique and those that may be duplicates."""
    return flagged_df.where("NOT suspect"), flagged_df.where("suspect")
