"""Exact Jaccard self-join using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, and each group stores the union of its
members' tokens. A set's overlap with that union is an upper bound on its overlap with any member,
so a group's members are only compared with the sets whose bound reaches the threshold.

Queries are batched by group. Candidate group pairs come from the sparse (token, group) form of the
matrix, using prefix filtering: only each member's rarest tokens are considered, since two similar
sets always share one of them.

Equal-sized sets that differ only in tokens unique to each, such as pages built from one template,
have the same links and are collapsed into one member. Any other large cluster of near-duplicates
is split into many groups, so its comparisons are distributed across tasks, which emit rows per
member rather than per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rillwork.llm.batches import Columns, arrow_schema, map_groups, record_batch
from rillwork.llm.components import connected_components, local_connected_components
from rillwork.llm.shared_shingles import ceil_fraction
from rillwork.operators.joins import broadcast_if_small, lookup_join, skew_join
from rillwork.operators.rows import aggregate, derive, union_all
from rillwork.storage import materialize

GROUP_MEMBERS = 256
GROUP_TOKENS = 2**20

_TOKENS_PER_CHUNK = 2**13
_GROUP_SCHEMA = (
    "group_id bigint, smallest bigint, largest bigint, "
    "probed array<bigint>, indexed array<bigint>, "
    "content struct<members: binary, tokens: binary, holders: binary>"
)
_LINK_SCHEMA = "node bigint, other bigint, n_links bigint"


@dataclass(frozen=True)
class _Group:
    """Member ids, sizes and row counts, the sorted token union, and a token-by-member bitmap."""

    ids: np.ndarray
    sizes: np.ndarray
    n_rows: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    @classmethod
    def read(cls, content: dict[str, bytes]) -> _Group:
        members = np.frombuffer(content["members"], np.int64).reshape(3, -1)
        tokens = np.frombuffer(content["tokens"], np.int64)
        bitmap = np.frombuffer(content["holders"], np.uint8).reshape(len(tokens), -1)
        return cls(*members, tokens, bitmap)

    def rows(self, token_idx: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the unpacked bitmap rows for the given indices into the token union, in chunks."""
        for start in range(0, len(token_idx), _TOKENS_PER_CHUNK):
            packed = self.holders[token_idx[start : start + _TOKENS_PER_CHUNK]]
            yield np.unpackbits(packed, axis=1, count=len(self.sizes))


def link_sets(sets: DataFrame, threshold: Fraction, group_size: int) -> DataFrame:
    """Return `set_id`, the connected component `root` and `n_links` for each linked set.

    `n_links` is the number of rows whose set is linked to this one but not identical to it.
    """
    sets = derive(
        sets, member_id="xxhash64(n_shingles, shared)", n_shared="length(shared) div 8"
    )
    links = materialize(_link_members(sets, threshold, group_size))
    partial_stats = union_all(
        sets.select("member_id", "n_rows"),
        links.selectExpr("node AS member_id", "n_links"),
        connected_components(links).selectExpr("node AS member_id", "root"),
    )
    member_stats = aggregate(
        partial_stats,
        ["member_id"],
        twin_rows="sum(n_rows)",
        n_links="coalesce(sum(n_links), 0)",
        root="coalesce(min(root), member_id)",
    )
    joined = lookup_join(
        sets.drop("shared"), materialize(member_stats), ["member_id"], "inner", "set_id"
    )
    collapsed_sets_match = f"""n_shared * {threshold.denominator}
        >= (2 * n_shingles - n_shared) * {threshold.numerator}"""
    link_counts = derive(
        joined, n_links=f"n_links + IF({collapsed_sets_match}, twin_rows - n_rows, 0)"
    )
    return link_counts.where("n_links > 0").select("set_id", "root", "n_links")


def _link_members(sets: DataFrame, threshold: Fraction, group_size: int) -> DataFrame:
    """Return edges that preserve the members' connectivity, with linked row counts per `node`."""
    grouped = _assign_groups(sets, group_size)
    groups = materialize(
        map_groups(
            grouped, "group_id", lambda g: _serialize_group(g, threshold), _GROUP_SCHEMA
        )
    )
    queries = groups.selectExpr("group_id AS query_id", "content AS query")
    targets = groups.selectExpr("group_id AS target_id", "content AS target")
    group_pairs = (
        _candidate_group_pairs(groups, threshold)
        .join(queries, "query_id")
        .join(targets, "target_id")
    )
    schema = arrow_schema(_LINK_SCHEMA)

    def compare_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_links = [
                _compute_links(**pair, threshold=threshold)
                for pair in batch.to_pylist()
            ]
            yield record_batch(
                dict(zip(schema.names, np.hstack(batch_links), strict=True)), schema
            )

    links = (
        union_all(group_pairs, queries)
        .select("query", "target")
        .mapInArrow(compare_groups, _LINK_SCHEMA)
    )
    return aggregate(links, ["node", "other"], n_links="sum(n_links)")


def _assign_groups(sets: DataFrame, group_size: int) -> DataFrame:
    """Group members by anchor, splitting large groups to stay within the size limits on average."""
    sizes = sets.select("member_id", "anchor", "n_shared").distinct()
    load_expr = f"sum(greatest(n_shared / {GROUP_TOKENS}, 1 / {group_size}))"
    skewed_anchors = materialize(
        aggregate(sizes, ["anchor"], parts=f"ceil({load_expr})").where("parts > 1")
    )
    members = aggregate(
        sets,
        ["member_id", "anchor", "n_shingles"],
        shared="any_value(shared)",
        n_rows="sum(n_rows)",
    )
    return derive(
        members.join(broadcast_if_small(skewed_anchors), "anchor", "left"),
        group_id="xxhash64(anchor, pmod(member_id, coalesce(parts, 1)))",
    )


def _serialize_group(members: pa.Table, threshold: Fraction) -> Columns:
    metadata = np.array(
        [members[name].to_numpy() for name in ("member_id", "n_shingles", "n_rows")]
    )
    sizes = metadata[1]
    token_sets = [
        np.frombuffer(shared, np.int64) for shared in members["shared"].to_pylist()
    ]
    tokens = np.unique(np.concatenate(token_sets))
    bitmap = np.zeros((len(tokens), -(-len(token_sets) // 8)), np.uint8)
    for member_idx, token_set in enumerate(token_sets):
        bitmap[np.searchsorted(tokens, token_set), member_idx // 8] |= (
            128 >> member_idx % 8
        )

    def get_prefix_tokens(overlap_ratio: Fraction) -> np.ndarray:
        """Return the union of the members' prefixes (their rarest tokens).

        Any set containing at least `overlap_ratio` of a member's tokens includes one of these.
        """
        min_overlaps = ceil_fraction(overlap_ratio, sizes)
        prefixes = [
            token_set[: max(0, len(token_set) - n + 1)]
            for token_set, n in zip(token_sets, min_overlaps, strict=True)
        ]
        return np.unique(np.concatenate(prefixes))

    return {
        "group_id": [members["group_id"][0].as_py()],
        "smallest": [sizes.min()],
        "largest": [sizes.max()],
        "probed": [get_prefix_tokens(threshold)],
        # The smaller of two similar sets has a higher overlap ratio, so a shorter prefix suffices.
        "indexed": [get_prefix_tokens(2 * threshold / (1 + threshold))],
        "content": [(metadata.tobytes(), tokens.tobytes(), bitmap.tobytes())],
    }


def _candidate_group_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs of different groups that pass the prefix and length filters."""
    probed = groups.selectExpr(
        "group_id", "smallest", "largest", "explode(probed) AS token"
    )
    indexed = groups.selectExpr(
        "group_id AS other_id",
        "struct(smallest, largest) AS other",
        "explode(indexed) AS held",
    )
    join_condition = f"""group_id != other_id AND other.smallest <= largest
        AND other.largest * {threshold.denominator} >= smallest * {threshold.numerator}"""
    matches = skew_join(probed, indexed, {"token": "held"}, join_condition)
    return matches.selectExpr(
        "least(group_id, other_id) AS query_id",
        "greatest(group_id, other_id) AS target_id",
    ).distinct()


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _compute_links(query: dict, target: dict | None, threshold: Fraction) -> np.ndarray:
    """Return the `_LINK_SCHEMA` columns for two groups, or within `query` if `target` is None."""
    query_group = _Group.read(query)
    target_group = _Group.read(target or query)
    _, query_idx, target_idx = np.intersect1d(
        query_group.tokens, target_group.tokens, assume_unique=True, return_indices=True
    )
    upper_bounds = sum(
        rows.sum(axis=0, dtype=np.int64) for rows in query_group.rows(query_idx)
    )
    best_case_sizes = np.maximum(upper_bounds, target_group.sizes.min())
    candidates = np.flatnonzero(
        _meets_jaccard_threshold(
            upper_bounds, query_group.sizes + best_case_sizes, threshold
        )
    )
    if not len(candidates):
        return np.empty((3, 0), np.int64)

    overlaps = sum(
        (
            query_bits[:, candidates].T.astype(np.float32)
            @ target_bits.astype(np.float32)
        ).astype(np.int64)
        for query_bits, target_bits in zip(
            query_group.rows(query_idx), target_group.rows(target_idx), strict=True
        )
    )
    is_similar = _meets_jaccard_threshold(
        overlaps, query_group.sizes[candidates, None] + target_group.sizes, threshold
    )
    left, right = is_similar.nonzero()
    left = candidates[left]
    if target is None:
        left, right = left[left < right], right[left < right]
    else:
        right = right + len(query_group.sizes)

    ids = np.append(query_group.ids, target_group.ids)
    n_rows = np.append(query_group.n_rows, target_group.n_rows)
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, np.append(left, right), n_rows[np.append(right, left)])
    roots = local_connected_components(len(ids), left, right)
    return np.array([ids, ids[roots], n_links])[:, n_links > 0]
