"""Pipeline tests on a synthetic corpus with a targeted case per stage and shared edge-case rows."""

import random

import pytest

import corpus_pipeline
from rillwork.storage import materialize
from tests.llm.build import collect_multiset, random_text, with_clashing_columns
from tests.llm.test_classifiers import make_toxic_text

BENCHMARK_ITEM = (
    "How many moons has the fifth planet, and which of them is the largest one?"
)
TOXIC_DOC_IDS = list(range(200, 240))
DROPPED_IDS_BY_STAGE = {
    "toxicity": TOXIC_DOC_IDS,
    "exact_dedup": [1, 303, 305],
    "jaccard_join": [301, 307],
}
DROPPED_IDS_BY_STAGE["decontamination"] = [302]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    rng = random.Random(1)
    texts = [random_text(rng, 120) for _ in range(200)] + [
        make_toxic_text(rng, 120) for _ in TOXIC_DOC_IDS
    ]
    long_text = random_text(rng, 200_000)
    injected_texts = [
        texts[1].replace("a", "A"),
        f"{texts[2]} ka",
        f"{random_text(rng, 50)} {BENCHMARK_ITEM}",
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        *enumerate([*injected_texts, "twice", long_text, f"ka {long_text}"], 300),
    ]
    rows += [(305, "twice"), (None, "without an id")]
    rows_with_source = [
        (*row, ["web", "web", "books", None][i % 4]) for i, row in enumerate(rows)
    ]
    tables = {
        "documents": (rows_with_source, "doc_id bigint, text string, source string"),
        "labels": (
            [(i, 1, i // 200) for i in range(240)],
            "doc_id int, quality int, toxic int",
        ),
        "benchmark": ([(0, BENCHMARK_ITEM), (1, None)], "item_id bigint, text string"),
    }
    for name, rows_and_schema in tables.items():
        df = with_clashing_columns(spark.createDataFrame(*rows_and_schema))
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, corpus_dir))
        assert filtered_docs.dtypes == docs.dtypes and not collect_multiset(
            filtered_docs
        ) - collect_multiset(docs)
        assert (
            sorted(
                row[0]
                for row in (
                    collect_multiset(docs) - collect_multiset(filtered_docs)
                ).elements()
            )
            == DROPPED_IDS_BY_STAGE[name]
        )
        docs = filtered_docs


def test_run_mixes_retained_documents_and_cleans_up_intermediate_tables(
    spark, corpus_dir, scratch_tables
):
    tables_before = scratch_tables()
    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    retained_ids = {*range(200), 300, 304, 305, 306, None} - {1}
    assert collect_multiset(mixed_df.where("epoch = 0"), "doc_id") == {
        (doc_id,): 1 for doc_id in retained_ids
    }
    assert len(scratch_tables() - tables_before) == 1


def test_every_stage_handles_empty_input(spark, corpus_dir):
    empty_df = materialize(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").where("false")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, corpus_dir).count() == 0
