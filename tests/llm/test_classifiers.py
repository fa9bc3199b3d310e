"""Tests for the toxicity and quality classifiers. The insults and low-quality texts are synthetic."""

import random

import pytest

from rillwork.llm.quality import fit_quality, score_quality
from rillwork.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from rillwork.llm.training import sample_labelled_texts
from tests.llm.build import (
    collect_multiset,
    documents,
    random_text,
    with_clashing_columns,
    words,
)

INSULTS = ["blorgface", "blorghead", "blorgbrain", "snivet", "grumlout"]


def make_toxic_text(rng, count):
    tokens = words(rng, count) + rng.choices(INSULTS, k=2 + count // 60)
    rng.shuffle(tokens)
    return " ".join(tokens)


def make_low_quality_text(rng, count):
    return " ".join(
        word.upper() + rng.choice(["!!", "$$$", " |"]) for word in words(rng, count)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, mark int")


def fit_classifier(spark, fit, text_factories):
    rng = random.Random(1)
    label_values = [int(i % 5 == 0) for i in range(400)]
    texts = [text_factories[label](rng, rng.randint(20, 300)) for label in label_values]
    docs = documents(spark, [*texts, None, ""])
    edge_case_labels = [
        (400, 0),
        (401, 0),
        (None, 1),
        (3, None),
        (5, 1),
        (7, 9),
        (999, 1),
    ]
    return fit(
        with_clashing_columns(docs),
        labels(spark, [*enumerate(label_values), *edge_case_labels]),
        "mark",
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_classifier(spark, fit_toxicity, [random_text, make_toxic_text])


@pytest.fixture(scope="module")
def quality(spark):
    return fit_classifier(spark, fit_quality, [make_low_quality_text, random_text])


@pytest.fixture(params=["toxicity", "quality"])
def score(request):
    scorer = {"toxicity": score_toxicity, "quality": score_quality}[request.param]
    model = request.getfixturevalue(request.param)
    return lambda docs: scorer(docs, model)


def collect_by_doc_id(df, column="score"):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def test_toxicity_model_classifies_unseen_texts(spark, toxicity):
    rng = random.Random(2)
    texts = [
        make_text(rng, rng.randint(5, 2000))
        for make_text in [random_text, make_toxic_text] * 50
    ]
    scores = collect_by_doc_id(score_toxicity(documents(spark, texts), toxicity))
    assert [value >= 0.7 for value in scores] == [False, True] * 50


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, toxicity):
    rng = random.Random(3)
    toxic_passages = [
        "SNIVET, kalo “grumlout” snivet blorghead",
        "blorgnose snivet mi grumlout blorgfoot",
    ]
    text = f"{random_text(rng, 150_000)} {toxic_passages[0]}. {random_text(rng, 150_000)}\n{toxic_passages[1]}"
    (row,) = score_toxicity(documents(spark, [text]), toxicity).collect()
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages
    assert row.score >= 0.7 and all(passage.p_value < 0.05 for passage in row.passages)


def test_duplicate_toxic_texts_do_not_make_benign_words_toxic(spark):
    rng = random.Random(4)
    texts = [random_text(rng, 80) for _ in range(200)] + [
        make_toxic_text(rng, 80) for _ in range(40)
    ]
    texts += ["a lovely garden party, snivet"] * 60
    labels_df = labels(spark, [(i, int(i >= 200)) for i in range(300)])
    model = fit_toxicity(documents(spark, texts), labels_df, "mark")
    assert (
        score_toxicity(documents(spark, ["a lovely garden party"]), model).first().score
        < 0.1
    )


def test_drop_toxic_leaves_other_rows_unchanged(spark, toxicity):
    docs = with_clashing_columns(
        documents(spark, ["snivet grumlout", "ka lo mi", None])
    )
    assert collect_multiset(drop_toxic(docs, toxicity)) == collect_multiset(
        docs.where("doc_id > 0")
    )


def test_quality_model_classifies_unseen_texts(spark, quality):
    rng = random.Random(5)
    texts = [
        make_text(rng, rng.randint(20, 2000))
        for make_text in [make_low_quality_text, random_text] * 50
    ]
    scores = collect_by_doc_id(score_quality(documents(spark, texts), quality))
    assert [value >= 0.3 for value in scores] == [False, True] * 50


def test_long_low_quality_text_scores_low_despite_clean_prefix(spark, quality):
    rng = random.Random(6)
    text = f"{random_text(rng, 5_000)} {make_low_quality_text(rng, 300_000)}"
    assert score_quality(documents(spark, [text]), quality).first().score < 0.3


def test_edge_case_rows_get_valid_scores(spark, score):
    rows = [(0, None), (1, ""), (2, "ka lo"), (2, "ka lo"), (None, "ka lo"), (3, " \n")]
    docs = with_clashing_columns(documents(spark, rows))
    scored_df = score(docs)
    assert sorted(scored_df.columns) == sorted(docs.columns)
    scored_rows = scored_df.collect()
    assert len(scored_rows) == 6 and all(
        0 <= row.score <= 1 and row.row == "mine" for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert len({row.score for row in scored_rows if row.text == "ka lo"}) == 1
    assert score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("fit", "scorer"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_fit_handles_empty_or_single_class_labels(spark, fit, scorer):
    docs = documents(spark, ["ka lo", "mi ren", "tu sol", None])
    empty_model = fit(documents(spark, []), labels(spark, []), "mark")
    assert collect_by_doc_id(scorer(docs, empty_model)) == [0.5] * 4
    single_class_model = fit(docs, labels(spark, [(i, 0) for i in range(4)]), "mark")
    assert all(
        0 <= value < 0.3
        for value in collect_by_doc_id(scorer(docs, single_class_model))
    )


def test_training_sample_respects_size_limit(spark):
    labels_df = labels(spark, [(i, i % 2) for i in range(50)])
    assert (
        sample_labelled_texts(
            documents(spark, ["ka"] * 50), labels_df, "mark", 7
        ).count()
        == 7
    )
