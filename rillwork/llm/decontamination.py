"""Detect benchmark contamination in documents using fuzzy word-level matching.

The benchmark is indexed in blocks sized by bytes (see `benchmark_index`). Each block is broadcast
and every text is searched against it without a shuffle. For all but the last block, only the
matches are stored, keyed by text digest, and then joined back to the rows in a single join.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from rillwork.llm.batches import Columns, share, with_text_columns
from rillwork.llm.benchmark_index import MIN_CHARS, BenchmarkIndex
from rillwork.llm.documents import nest_row_with_text, restored
from rillwork.operators.joins import lookup_join
from rillwork.operators.rows import aggregate, derive, union_all
from rillwork.storage import materialize, temporary_tables

LEAKS_TYPE = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"

_DIGEST = "sha2(string(text), 256)"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.98,
    min_words: int = 5,
    block_bytes: int = 2**22,
    seed: int = 0,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) found in each `text`.

    A span matches an item if their word-level edit distance is at most `edit_share` times the
    item's word count. Case, punctuation and whitespace are ignored. Each leak records the span as a
    code point range, along with the exact number of `edits`. Exact copies are always found; copies
    at the edit limit are found with a probability of about `recall`.

    In scripts without spaces, such as Chinese, each character counts as a word. Items with fewer
    than `min_words` words require an exact match. If those words, joined by single spaces, also
    have fewer than `min_chars` code points, the item never matches, as it could occur by chance.

    Texts are never truncated, and null or empty texts and items match nothing. Tied items are all
    listed, and duplicate items are listed once. Each row of `docs` is searched independently. Its
    columns are preserved, except that an existing `leaks` is replaced. Either input may be empty.

    Items are indexed about `block_bytes` at a time; each extra block adds one scan of the texts.
    """
    if not 0 <= edit_share < 1:
        raise ValueError("edit_share must be at least 0 and below 1")
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    (total_bytes,) = items.selectExpr(
        "sum(coalesce(octet_length(text), 0) + 8)"
    ).first()
    n_blocks = -(-(total_bytes or 1) // block_bytes)

    def broadcast_index(block_no: int) -> Broadcast:
        block = items.where(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_no}"
        ).toArrow()
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        index = BenchmarkIndex.build(
            block, edit_share, recall, min_words, seed, min_chars
        )
        return share(docs.sparkSession, index)

    df = _with_cached_matches(
        nest_row_with_text(docs), map(broadcast_index, range(n_blocks - 1))
    )
    df = _search_index(df, broadcast_index(n_blocks - 1))
    return restored(
        df, docs, leaks="sort_array(concat(coalesce(earlier, array()), found))"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows for which `find_leaks` finds no matches, preserving all original columns."""
    annotated_df = find_leaks(nest_row_with_text(docs), benchmark, **options)
    return annotated_df.where(size("leaks") == 0).select("row.*")


def _with_cached_matches(df: DataFrame, indexes: Iterable[Broadcast]) -> DataFrame:
    """Search each index in turn and add the combined matches as `earlier` (null if there are none)."""
    with temporary_tables(df.sparkSession) as retain:
        match_dfs = []
        for index in indexes:
            matched_df = _search_index(df.select("text"), index).where(
                "size(found) > 0"
            )
            match_dfs.append(
                materialize(matched_df.selectExpr(f"{_DIGEST} AS digest", "found"))
            )
            index.destroy()
        if not match_dfs:
            return derive(df, earlier=f"CAST(NULL AS {LEAKS_TYPE})")
        matches_by_digest = aggregate(
            union_all(*match_dfs), ["digest"], earlier="flatten(collect_set(found))"
        )
        cached_matches = retain(matches_by_digest)
    keyed_df = derive(df, digest=_DIGEST, row_hash="xxhash64(string(row))")
    return lookup_join(
        keyed_df, cached_matches, ["digest"], "left", spread_by="row_hash"
    )


def _search_index(df: DataFrame, index: Broadcast) -> DataFrame:
    def search(texts: pa.Array) -> Columns:
        return {"found": index.value.search(texts)}

    return with_text_columns(df, search, f"found {LEAKS_TYPE}")
