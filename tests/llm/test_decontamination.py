"""Tests for benchmark decontamination. The benchmark items and their edited copies are synthetic."""

import random
from collections import Counter

from rillwork.llm.decontamination import drop_contaminated, find_leaks
from rillwork.llm.edit_distance import find_approximate_matches
from rillwork.operators import joins
from tests.llm.build import (
    collect_multiset,
    documents,
    random_text,
    with_clashing_columns,
    words,
)

QUESTION = "Which café, of all seven in town, opens first on a Sunday?"


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def apply_random_edits(rng, item, n_edits):
    edited = list(item)
    for _ in range(n_edits):
        position, (n_removed, n_added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[position : position + n_removed] = words(rng, n_added)
    return edited


def test_recall_and_precision_against_brute_force(spark):
    rng = random.Random(1)
    items = [
        words(rng, length)
        for length in (5, 8, 10, 14, 15, 21, 30, 44, 59, 70, 127, 300)
    ]
    texts = []
    for item in items * 30:
        edits = rng.choice(
            [0, len(item) // 10, len(item) // 5, len(item) // 5, len(item) // 3]
        )
        padding = [words(rng, rng.choice([0, 40])) for _ in range(2)]
        texts.append(padding[0] + apply_random_edits(rng, item, edits) + padding[1])
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for *_, edits in find_approximate_matches(item, text, len(item) // 5)
    }
    docs = documents(spark, map(" ".join, texts))
    leaks = find_leaks(docs, benchmark(spark, enumerate(map(" ".join, items))))
    actual = set(
        collect_multiset(
            leaks.selectExpr("doc_id", "inline(leaks)"), "doc_id", "item_id", "edits"
        )
    )
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 250
    assert all(edits for *_, edits in expected - actual)


def test_locates_all_leaks_in_long_text_ignoring_case_and_punctuation(spark):
    rng = random.Random(2)
    variants = [
        QUESTION[:-1].upper(),
        "which café of all SIX in\ntown — opens first on a sunday",
    ]
    text = f"{random_text(rng, 200_000)} {variants[0]}! {random_text(rng, 200_000)} “{variants[1]}”"
    (row,) = find_leaks(
        documents(spark, [text]), benchmark(spark, [(7, QUESTION)])
    ).collect()
    actual = [
        (leak.item_id, text[leak.start : leak.end], leak.edits) for leak in row.leaks
    ]
    assert actual == [(7, variants[0], 0), (7, variants[1], 1)]


def collect_leaks(spark, texts, items, **options):
    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, enumerate(items)), **options
    )
    return [
        [
            (leak.item_id, row.text[leak.start : leak.end], leak.edits)
            for leak in row.leaks
        ]
        for row in sorted(leaks.collect())
    ]


def test_short_items_match_only_with_zero_edits(spark):
    items = [
        "Photosynthesis",
        "Define entropy.",
        "Who wrote Hamlet?",
        "What is 2+2?",
        "No",
    ]
    texts = [
        "On PHOTOSYNTHESIS",
        "define\nentropy: who wrote Hamlet",
        "So what is 2 + 2, then?",
    ]
    texts.append("No, redefine entropy. Who read Hamlet? What is 2+3?")
    expected = [
        [(0, "PHOTOSYNTHESIS", 0)],
        [(1, "define\nentropy", 0), (2, "who wrote Hamlet", 0)],
    ]
    expected.append([(3, "what is 2 + 2", 0)])
    assert collect_leaks(spark, texts, items) == [*expected, []]
    assert collect_leaks(spark, texts, items, min_chars=1, edit_share=0.4) == [
        *expected,
        [(4, "No", 0)],
    ]


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    items = [
        "镇上七家咖啡馆中，哪一家星期天最早开门",
        "𠮷田さんはDNAを調べた",
        "ร้านไหนเปิดก่อน",
    ]
    edited = items[0].replace("七", "六")
    texts = [
        f"请问{items[0]}呢",
        f"问{edited}",
        f"昨日{items[1]}そうだ",
        f"ถามว่า{items[2]}ครับ",
    ]
    assert collect_leaks(spark, [*texts, "咖啡馆星期天不开门"], items) == [
        [(0, items[0], 0)],
        [(0, edited, 1)],
        [(1, items[1], 0)],
        [(2, items[2], 0)],
        [],
    ]


def test_handles_edge_case_rows_and_items_across_multiple_blocks(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (None, "one two three four five"),
    ]
    items = benchmark(spark, [*items, (3, None), (4, ""), (5, "too short")])
    rows = [
        (0, None),
        (1, ""),
        (2, QUESTION),
        (2, QUESTION),
        (None, "One two three four five"),
    ]
    rows += [(3, "too short"), (4, QUESTION[:28]), (5, QUESTION[28:])]
    docs = with_clashing_columns(documents(spark, rows, partitions=1))
    for block_bytes in (2**20, 80):
        leaks = find_leaks(docs, with_clashing_columns(items), block_bytes=block_bytes)
        actual = collect_multiset(leaks.selectExpr("doc_id", "explode(leaks.item_id)"))
        assert (
            actual == Counter({(2, 1): 2, (2, 2): 2, (None, None): 1})
            and leaks.count() == 8
        )
    assert collect_multiset(drop_contaminated(docs, items)) == collect_multiset(
        docs.where("doc_id != 2")
    )


def test_blocks_persist_only_matches_and_work_without_broadcast_join(
    spark, monkeypatch, scratch_tables
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(3)
    items = [random_text(rng, 12) for _ in range(12)]
    docs = documents(
        spark, [*[" ".join(items)] * 30, items[0], random_text(rng, 50), None]
    )
    tables_before = scratch_tables()
    leaks = find_leaks(docs, benchmark(spark, enumerate(items)), block_bytes=400)
    actual = dict(leaks.select("doc_id", "leaks.item_id").collect())
    assert actual == dict(enumerate([*[list(range(12))] * 30, [0], [], []]))
    (new_table_path,) = scratch_tables() - tables_before
    assert spark.read.parquet(str(new_table_path)).columns == ["digest", "earlier"]


def test_handles_empty_input(spark):
    assert (
        find_leaks(documents(spark, [QUESTION]), benchmark(spark, [])).first().leaks
        == []
    )
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, QUESTION)])).count() == 0
    )
