from collections import Counter

import pytest

from rillwork.llm import mixing
from rillwork.llm.mixing import Mixture, mix_sources
from rillwork.operators import joins, ordered
from tests.llm.build import collect_multiset, with_clashing_columns


def corpus(spark, **sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate(sources)), "doc_id bigint, source string"
    )


def collect_ordered(mixed_df):
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


def test_every_prefix_is_within_one_block_of_target_shares(spark):
    weights = {"web": 5, "books": 3, "code": 9}
    sizes = {"web": 300, "books": 7, "code": 90}
    rows = collect_ordered(
        mix_sources(corpus(spark, **sizes), Mixture(weights), block_size=4)
    )
    source_counts = Counter()
    for row in rows:
        assert row.release <= row.slot == row.position // 4 < row.deadline
        assert row.epoch == source_counts[row.source] // sizes[row.source]
        assert row.target_share == weights[row.source] / 17
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[s] - source_counts.total() * weights[s] / 17) < 4
            for s in weights
        )
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(range(397))
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert rows[-4].epoch == 0


def test_supports_weighting_by_token_count(spark):
    docs = corpus(spark, short=60, long=20).selectExpr(
        "*", "IF(doc_id < 60, 5, 45) AS n_tokens"
    )
    mixed_df = mix_sources(
        docs, Mixture({"short": 1, "long": 1}), block_size=30, size="n_tokens"
    )
    tokens_by_source = Counter()
    for row in sorted(mixed_df.collect(), key=lambda row: row.position):
        assert abs(tokens_by_source[row.source] - row.position / 2) < 30
        tokens_by_source[row.source] += row.n_tokens
    assert tokens_by_source == {"short": 900, "long": 900}


def test_output_depends_on_seed_but_not_on_slicing_a_skewed_source(spark, monkeypatch):
    docs = corpus(spark, web=900, books=40)
    mixture = Mixture({"web": 3, "books": 1})
    baseline = collect_multiset(mix_sources(docs, mixture))
    assert collect_multiset(mix_sources(docs, mixture, seed=1)) != baseline
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 50)
    assert collect_multiset(mix_sources(docs.repartition(5), mixture)) == baseline


def test_slot_limit_with_zero_weight_unlisted_and_empty_sources(spark):
    docs = corpus(spark, web=100, spam=10, wiki=20, news=20)
    mixture = Mixture({"web": 2, "spam": 0, "absent": 7}, others=1)
    rows = collect_ordered(mix_sources(docs, mixture, block_size=2, n_slots=9))
    source_counts = Counter(row.source for row in rows)
    assert (
        source_counts["web"],
        source_counts["spam"],
        source_counts["wiki"] + source_counts["news"],
    ) == (12, 0, 6)


def test_tempered_weights_group_smallest_sources_as_others(spark):
    mixture = Mixture.tempered(
        corpus(spark, a=25, b=9, c=3, d=1), parts=100, max_listed=2
    )
    assert mixture == Mixture({"a": 50, "b": 30}, others=20)


def test_thousands_of_equal_sources_are_each_sampled_once(spark):
    docs = corpus(spark, **{f"host{i}": 1 for i in range(5_000)})
    rows = collect_ordered(mix_sources(docs, Mixture.tempered(docs), block_size=1))
    assert len(rows) == len({row.doc_id for row in rows}) == 5_000
    assert {row.target_share for row in rows} == {1 / 5_000}


def test_long_tail_sources_stay_within_one_block_of_target_share(spark):
    sizes = {"web": 400} | {f"host{i}": 1 + i % 3 for i in range(3_000)}
    docs = corpus(spark, **sizes)
    total_weight = sum(size**0.5 for size in sizes.values())
    rows = collect_ordered(mix_sources(docs, Mixture.tempered(docs), block_size=1))
    source_counts = Counter()
    for row in rows:
        assert (
            abs(row.target_share * total_weight / sizes[row.source] ** 0.5 - 1) < 0.01
        )
        assert row.release <= row.slot < row.deadline
        assert (
            -1
            < source_counts[row.source] - row.slot * row.target_share
            < row.target_share
        )
        source_counts[row.source] += 1
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(range(6_400))


@pytest.mark.parametrize("n_slots", [None, 17])
def test_dataframe_weights_match_dict_weights_without_broadcast(
    spark, monkeypatch, n_slots
):
    weights = dict(zip("abcdefghi", [14, 6, 6, 6, 4, 4, 2, 2, 0], strict=True))
    docs = corpus(
        spark, **{name: 30 - i for i, name in enumerate([*weights, "unlisted"])}
    )
    expected = collect_multiset(mix_sources(docs, Mixture(weights), 2, n_slots))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SLOTS", 0)
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight bigint"
    )
    assert (
        collect_multiset(mix_sources(docs, Mixture(weights_df), 2, n_slots)) == expected
    )


def test_edge_case_rows_are_each_sampled_once(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, None, ""),
        (2, None, "x" * 2_000_000),
    ]
    base_df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    docs = with_clashing_columns(base_df)
    mixed_df = mix_sources(docs, Mixture.tempered(docs), block_size=1)
    assert collect_multiset(mixed_df, *base_df.columns) == Counter(rows)
    assert {(row.rank, row.row, row["a.b"]) for row in collect_ordered(mixed_df)} == {
        ("mine",) * 3
    }
    assert mix_sources(corpus(spark), Mixture.tempered(corpus(spark))).count() == 0


@pytest.mark.parametrize("weight", [-1, 0.5, 10**7])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError, match="weights must"):
        Mixture({"web": weight})
