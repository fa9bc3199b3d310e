"""Deduplicate lines across documents in pure Spark SQL.

Texts are split on line feeds; a null or empty text is one empty line. A line's *key* is the line
after trimming whitespace and ASCII lowercasing. A key of at least `min_length` code points is owned
by the smallest `doc_id` in the first batch that contains it. The owner keeps all lines with that
key, and they are removed from every other document. Keys are compared by a 128-bit hash.

Only hashes and line numbers are shuffled, except for one join of the line numbers back to the
texts. Frequent lines do not cause partition skew: they are partially aggregated to their owner
before any shuffle, and the subsequent lookup includes `doc_id` in the join key.
"""

from __future__ import annotations

import string
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, percentile_approx

from rillwork.functions.sql import literal
from rillwork.llm.documents import (
    TEXT_KEY,
    select_id_and_text,
    nest_row_with_text_key,
    restored,
)
from rillwork.llm.line_index import LineIndex
from rillwork.llm.native_text import ascii_lower
from rillwork.operators.joins import broadcast_if_small
from rillwork.operators.rows import aggregate, derive_once, null_safe_join, union_all
from rillwork.storage import materialize, scratch_path, temporary_tables


def dedup_lines(docs: DataFrame, min_length: int = 10, batches: int = 4) -> DataFrame:
    """Add `kept_text`, `n_lines` (before deduplication) and `n_dropped` to every row of a corpus.

    The corpus is loaded into a new index in `batches` ascending id ranges, so each key is owned by
    its smallest `doc_id` regardless of the batch count. Rows with the same id, including identical
    rows, share ownership of their keys. Rows with a null id are treated as one document that sorts
    last. Texts and lines are never truncated. Existing columns with the output names are replaced,
    and empty input produces an empty result.
    """
    spark = docs.sparkSession
    batch_predicates = dict(enumerate(_id_range_predicates(docs, batches)))
    with temporary_tables(spark) as retain:
        index = LineIndex(spark, scratch_path(spark, "line-index"))
        return _remove_lines(
            docs,
            retain(_find_duplicate_lines(docs, index, min_length, batch_predicates)),
        )


def dedup_line_batch(
    docs: DataFrame, index: LineIndex, batch_no: int | None = None, min_length: int = 10
) -> DataFrame:
    """Apply `dedup_lines` incrementally to the next batch of a corpus and add the batch to `index`.

    Reprocessing a batch with the same zero-based `batch_no` is idempotent.
    """
    batch_id = index.n_batches if batch_no is None else batch_no
    with temporary_tables(docs.sparkSession) as retain:
        return _remove_lines(
            docs,
            retain(_find_duplicate_lines(docs, index, min_length, {batch_id: "true"})),
        )


def _find_duplicate_lines(
    docs: DataFrame, index: LineIndex, min_length: int, batches: dict[int, str]
) -> DataFrame:
    """Return each text's `dropped` line numbers. `batches` maps batch numbers to SQL predicates."""
    lines = materialize(_hash_lines(docs, min_length))
    duplicates = union_all(
        *[
            _index_and_find_duplicates(lines.where(pred), index, i)
            for i, pred in batches.items()
        ]
    )
    return aggregate(duplicates, TEXT_KEY, dropped="collect_set(line_no)")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    explode_expr = r"posexplode(split(text, '\n')) AS (line_no, line)"
    lines = nest_row_with_text_key(docs).selectExpr(*TEXT_KEY, explode_expr)
    trimmed = derive_once(lines, line=f"btrim(line, {literal(string.whitespace)})")
    hash_expr = (
        f"substring(unhex(sha2({ascii_lower('line')}, 256)), 1, 16) AS line_hash"
    )
    return trimmed.where(length("line") >= min_length).selectExpr(
        *TEXT_KEY, "line_no", hash_expr
    )


def _id_range_predicates(docs: DataFrame, batches: int) -> list[str]:
    """Build SQL predicates that split the ids into ascending ranges with roughly equal row counts."""
    quantiles = [i / batches for i in range(1, batches)]
    bounds = (
        quantiles
        and select_id_and_text(docs)
        .select(percentile_approx("doc_id", quantiles))
        .first()[0]
    )
    predicates = [
        "false",
        *[
            f"coalesce(doc_id <= {bound}L, false)"
            for bound in sorted(set(bounds or ()))
        ],
    ]
    return [
        f"NOT {lower} AND {upper}" for lower, upper in pairwise([*predicates, "true"])
    ]


def _index_and_find_duplicates(
    lines: DataFrame, index: LineIndex, batch_no: int
) -> DataFrame:
    """Add a batch to the index and return the lines whose key is owned by another document."""
    owned_keys = index.add(
        aggregate(lines, ["line_hash"], owner="min(doc_id)"), batch_no
    )
    owned_keys = owned_keys.withColumnRenamed("owner", "doc_id")
    return null_safe_join(lines, owned_keys, ["line_hash", "doc_id"], "left_anti")


def _remove_lines(docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    joined_df = null_safe_join(
        nest_row_with_text_key(docs),
        broadcast_if_small(dropped_lines),
        TEXT_KEY,
        "left",
    )
    kept_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    return restored(
        derive_once(joined_df, lines=r"split(text, '\n')"),
        docs,
        kept_text=rf"IF(dropped IS NULL, text, array_join({kept_lines_expr}, '\n'))",
        n_lines="bigint(size(lines))",
        n_dropped="bigint(coalesce(array_size(dropped), 0))",
    )
