import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from rillwork.llm import shared_shingles
from rillwork.llm.components import connected_components
from rillwork.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from rillwork.operators import joins
from tests.llm.build import (
    collect_multiset,
    documents,
    lower,
    random_text,
    with_clashing_columns,
    words,
)


def brute_force_jaccard_join(rows, threshold=0.8, width=5):
    shingle_sets = []
    for _, text in rows:
        tokens = lower(text).split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, 1))
            }
            - {()}
        )
    min_similarity = Fraction(str(threshold))
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    result = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {k for j in frontier for k in neighbors[j]} - visited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        result[doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])] += 1
    return result


def make_near_duplicate_clusters(rng):
    """Generate chains and dense clusters of edited copies near the threshold, many sharing boilerplate."""
    boilerplate, texts = words(rng, 60), []
    for size in [1] * 30 + [2, 3, 5, 8, 20, 120]:
        cluster = [words(rng, rng.randint(1, 150)) + boilerplate * (rng.random() < 0.5)]
        while len(cluster) < size:
            variant = list(rng.choice(cluster[-6:] + cluster[:1] * 3))
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(variant) + 1)
                variant[position : position + rng.randint(0, 3)] = words(
                    rng, rng.randint(0, 3)
                )
            cluster.append(variant)
        texts += cluster
    texts += [words(rng, rng.randint(0, 15)) + boilerplate for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_links_and_components_match_brute_force(spark):
    rows = make_near_duplicate_clusters(random.Random(1))
    expected = brute_force_jaccard_join(rows)
    assert (
        max(Counter(component_id for _, _, component_id, _ in expected).values()) > 20
    )
    assert collect_multiset(link_near_duplicates(documents(spark, rows))) == expected


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.55, 2)])
def test_finds_all_links_with_small_group_bucket_and_broadcast_limits(
    spark, monkeypatch, threshold, width
):
    monkeypatch.setattr(shared_shingles, "MAX_COMMON_SHINGLES", 20)
    monkeypatch.setattr(shared_shingles, "ENTRIES_PER_BUCKET", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows = make_near_duplicate_clusters(random.Random(width))
    linked_df = link_near_duplicates(
        documents(spark, rows, 8), threshold, width, group_members=5
    )
    assert collect_multiset(linked_df) == brute_force_jaccard_join(
        rows, threshold, width
    )


def test_multilevel_shuffle_finds_all_links_and_counts_scattered_duplicates_once(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_shingles, "MAX_COMMON_SHINGLES", 20)
    monkeypatch.setattr(shared_shingles, "ENTRIES_PER_BUCKET", 1000)
    monkeypatch.setattr(shared_shingles, "MAX_FAN_OUT", 4)
    rng = random.Random(5)
    rows = make_near_duplicate_clusters(rng)
    rows += [(1000 + i, rows[0][1]) for i in range(len(rows) // 2)] + [
        (None, None),
        (2000, ""),
    ]
    rng.shuffle(rows)
    assert collect_multiset(
        link_near_duplicates(documents(spark, rows, 8))
    ) == brute_force_jaccard_join(rows)


@pytest.mark.parametrize(
    ("n_buckets", "n_levels"),
    [(1, 1), (5_000, 1), (5_001, 2), (17_000_000, 2), (10**9, 3)],
)
def test_bucket_levels_respect_max_fan_out(n_buckets, n_levels):
    levels = shared_shingles.bucket_levels(n_buckets)
    assert len(levels) == n_levels and n_buckets <= levels[-1] < 2 * n_buckets
    for coarse, fine in pairwise([1, *levels]):
        assert fine % coarse == 0 and fine // coarse <= shared_shingles.MAX_FAN_OUT


def make_edge_case_rows():
    long_text = random_text(random.Random(2), 200_000)
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
        long_text,
    ]
    texts += [f"{long_text} end", long_text[:600_000]]
    texts += ["a b c d e f g h", "a b c d e f g h i", "b c d e f g h"]
    duplicate_id_rows = [
        (20, "same row"),
        (20, "same row"),
        (20, "other text"),
        (21, ""),
        (21, ""),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, "two words"),
        (None, "all alone"),
    ]


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    actual = collect_multiset(
        link_near_duplicates(
            with_clashing_columns(documents(spark, make_edge_case_rows()))
        )
    )
    assert actual == brute_force_jaccard_join(make_edge_case_rows())
    assert (12, 5, 11, 1) in actual


@pytest.mark.parametrize("with_the_template", [False, True])
def test_template_variants_link_directly_transitively_or_not_at_all(
    spark, with_the_template
):
    template = random_text(random.Random(4), 44)
    texts = [template] * with_the_template
    for suffix_length in (1, 5, 6, 10, 11):
        suffixes = [
            " ".join(f"{suffix_length}-{i}-{k}" for k in range(suffix_length))
            for i in (0, 1, 2, 2)
        ]
        texts += [f"{template} {suffix}" for suffix in suffixes]
    assert collect_multiset(
        link_near_duplicates(documents(spark, texts))
    ) == brute_force_jaccard_join(list(enumerate(texts)))


def test_drop_near_duplicates_keeps_first_row_per_component(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    id_counts = Counter(row.doc_id for row in deduped_df.collect())
    assert id_counts == Counter([0, 1, 2, 3, 5, 6, 7, 8, 10, 11, 13, 20, 20, 21, None])


def test_handles_empty_input(spark):
    assert link_near_duplicates(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_long_path_and_star_graphs(spark):
    shuffled = random.Random(3).sample(range(300), 300)
    edges = list(zip(shuffled, shuffled[1:], strict=False))
    edges += [(i, i + 1) for i in range(1000, 1300)] + [
        (2999, i) for i in range(2000, 2300)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    nodes = {node for edge in edges for node in edge if node % 1000}
    assert collect_multiset(components_df) == Counter(
        (node, node // 1000 * 1000) for node in nodes
    )
