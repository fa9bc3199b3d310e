import hashlib
from collections import Counter, defaultdict

import pytest

from rillwork.llm.bloom import DuplicateBloomFilter
from rillwork.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from rillwork.operators import joins
from tests.llm.build import collect_multiset, documents, lower, with_clashing_columns

LONG_TEXT = "x" * 3_000_000
ROWS = [
    *enumerate(
        [
            "Same",
            "sAME",
            "same ",
            "É",
            "é",
            None,
            "",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "A",
        ]
    ),
    *[(20, "twice"), (20, "twice"), (20, "other")],
    *[(None, "same"), (None, "no id"), (None, "No id")],
    *[(100 + i, f"text {i}" if i % 3 else "hot") for i in range(600)],
]


def expected_dedup_rows():
    ids_by_digest = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_digest[hashlib.sha256(lower(text)).digest()].append(doc_id)
    for digest, doc_ids in ids_by_digest.items():
        doc_ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        for rank, doc_id in enumerate(doc_ids):
            yield doc_id, doc_ids[0], len(doc_ids), rank == 0, digest


@pytest.mark.parametrize(("filter_bytes", "broadcast_bytes"), [(2**20, 2**20), (8, 0)])
def test_marked_duplicates_match_brute_force_for_any_filter_size(
    spark, monkeypatch, filter_bytes, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    marked_df = mark_exact_duplicates(
        with_clashing_columns(documents(spark, ROWS)), filter_bytes
    )
    assert collect_multiset(marked_df) == Counter(expected_dedup_rows())


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(
        (r.doc_id, hashlib.sha256(lower(r.text)).digest()) for r in deduped_df.collect()
    ) == (
        Counter(
            (doc_id, digest)
            for doc_id, _, _, is_kept, digest in expected_dedup_rows()
            if is_kept
        )
    )


# 640 bytes is a quarter of a bit per row, the same ratio as the default size at two billion rows.
@pytest.mark.parametrize(("max_bytes", "max_suspects"), [(2**20, 400), (640, 3_600)])
def test_bloom_filter_has_few_false_positives_and_no_false_negatives(
    spark, max_bytes, max_suspects
):
    def compute_digests(values):
        return [hashlib.sha256(b"%d" % value).digest() for value in values.to_pylist()]

    df = spark.range(20_000, numPartitions=5).selectExpr("id % 19000")
    bloom_filter = DuplicateBloomFilter.build(df, compute_digests, max_bytes)
    values = df.toArrow()[0]
    candidate_counts = Counter(
        values.to_numpy()[bloom_filter.may_repeat(compute_digests(values))] < 1_000
    )
    assert candidate_counts[True] == 2_000 and candidate_counts[False] < max_suspects
    assert bloom_filter.repeated_bits.value.nbytes <= max_bytes


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
