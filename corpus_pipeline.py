"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a session, the previous stage's output and the data directory. All stages but the
last are filters: they return input rows unchanged and preserve extra columns, regardless of their
names or null values. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillwork.llm.decontamination import drop_contaminated
from rillwork.llm.exact_dedup import drop_exact_duplicates
from rillwork.llm.jaccard_join import drop_near_duplicates
from rillwork.llm.mixing import Mixture, mix_sources
from rillwork.llm.queries import TOXIC_FROM, train_toxicity_model
from rillwork.llm.tables import read_table
from rillwork.llm.toxicity import drop_toxic
from rillwork.storage import materialize, temporary_tables


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`.

    Scores depend only on the text, so duplicate rows are all kept or all dropped. Null and empty
    texts score the same as any text with no toxic passage. Rows at the threshold are dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXIC_FROM)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest id.

    Matching ignores ASCII case and treats null text as empty. Null ids rank lowest. If ids tie or
    rows are identical, only one row is kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts match at a similarity of 0.8 or higher; null texts and texts with no words never match.
    Null ids sort last. Among rows with the same id and text, at most one is kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Matching depends only on the text, so duplicate rows are all kept or all dropped. Null and empty
    texts are kept, null and very short items never match, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document its positions in a mixture weighted by the square root of source size.

    Null is treated as a separate source. Rows with null or empty text, null or tied ids, and
    duplicate rows all get their own positions. Existing columns with the same name as an added
    column, such as `position`, are overwritten.
    """
    return mix_sources(docs, Mixture.tempered(docs))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("mixing", mix_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is materialized to shared storage; only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as persist_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
