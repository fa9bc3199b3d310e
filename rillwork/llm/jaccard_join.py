"""Link near-duplicate documents by shingle similarity and cluster them into connected components.

Texts are ASCII-lowercased and split into words on ASCII whitespace. Each document is represented
by its set of distinct `width`-word shingles; a shorter document forms a single shingle. Two
documents are linked if the Jaccard similarity of their sets is at least `threshold` (inclusive).

Identical sets are deduplicated first. `shared_shingles` prunes shingles unique to one set,
`token_groups` finds all links among the remaining candidates, and `components` clusters them. There
is no sampling or capping. The result is exact, except that shingles and sets are compared by 64-bit
hashes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from rillwork.llm.documents import TEXT_KEY, nest_row_with_text_key
from rillwork.llm.shared_shingles import assign_set_ids, find_candidate_sets
from rillwork.llm.token_groups import GROUP_MEMBERS, link_sets
from rillwork.operators.joins import broadcast_if_small, lookup_join
from rillwork.operators.rows import aggregate, derive, null_safe_join, union_all
from rillwork.storage import materialize, temporary_tables

_ROW_KEY = f"struct({', '.join(TEXT_KEY)})"


def link_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    group_members: int = GROUP_MEMBERS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    `component_id` is the smallest id in the row's connected component, including its own, and
    `n_links` is the number of other rows directly linked to it. Texts are never truncated. A text
    that is null or has no words has no links. Each row is treated as a separate document, so
    identical rows link to each other. `component_id` is null only if every id in the component is
    null. Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_components(docs, threshold, width, group_members).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    group_members: int = GROUP_MEMBERS,
) -> DataFrame:
    """Keep one row with the smallest id per component, preserving all original columns."""
    clustered_df = _assign_components(docs, threshold, width, group_members)
    key_stats = aggregate(
        clustered_df, TEXT_KEY, stays=f"any(first = {_ROW_KEY})", n_rows="count(*)"
    )
    dup_keys = materialize(key_stats.where("NOT stays OR n_rows > 1"))
    keyed_df = nest_row_with_text_key(docs).drop("text")
    unaffected_df = null_safe_join(
        keyed_df, broadcast_if_small(dup_keys.select(*TEXT_KEY)), TEXT_KEY, "left_anti"
    )
    tied_df = null_safe_join(
        keyed_df, broadcast_if_small(dup_keys.where("stays")), TEXT_KEY, "left_semi"
    )
    deduped_df = aggregate(tied_df, TEXT_KEY, row="any_value(row)")
    return unaffected_df.select("row.*").union(deduped_df.select("row.*"))


def _assign_components(
    docs: DataFrame, threshold: float, width: int, group_members: int
) -> DataFrame:
    """Return each row's key, `n_shingles`, `n_links` and its component's representative key, `first`."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with temporary_tables(docs.sparkSession) as retain:
        doc_set_ids = materialize(assign_set_ids(docs, width))
        candidate_sets = materialize(
            find_candidate_sets(docs, doc_set_ids, width, min_similarity)
        )
        return retain(
            _with_components(
                doc_set_ids, link_sets(candidate_sets, min_similarity, group_members)
            )
        )


def _with_components(doc_set_ids: DataFrame, linked_sets: DataFrame) -> DataFrame:
    sort_key_expr = f"struct(doc_id IS NULL AS is_last, {_ROW_KEY} AS key) AS first"
    combined_df = union_all(
        doc_set_ids.where("set_id IS NOT NULL").selectExpr(
            "set_id", "1L AS n_links", sort_key_expr
        ),
        linked_sets,
    )
    set_stats = aggregate(
        combined_df,
        ["set_id"],
        n_links="sum(n_links) - 1",
        first="min(first)",
        root="coalesce(min(root), set_id)",
    )
    linked_df = materialize(set_stats.where("n_links > 0"))
    representatives = materialize(
        aggregate(linked_df, ["root"], first="min(first).key")
    )
    set_components = lookup_join(
        linked_df.drop("first"), representatives, ["root"], "inner", spread_by="set_id"
    )
    joined_df = lookup_join(
        doc_set_ids.drop("repeated"),
        set_components,
        ["set_id"],
        "left",
        spread_by="doc_id",
    )
    return derive(
        joined_df, first=f"coalesce(first, {_ROW_KEY})", n_links="coalesce(n_links, 0)"
    )
