"""Jobs that run each operator on a full table in a data directory and return a compact result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rillwork.llm.decontamination import find_leaks
from rillwork.llm.exact_dedup import mark_exact_duplicates
from rillwork.llm.jaccard_join import link_near_duplicates
from rillwork.llm.licenses import scan_licenses
from rillwork.llm.line_dedup import dedup_lines
from rillwork.llm.mixing import Mixture, mix_sources
from rillwork.llm.page_differencing import extract_main_text
from rillwork.llm.quality import fit_quality, score_quality
from rillwork.llm.tables import read_table
from rillwork.llm.token_counts import count_tokens
from rillwork.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

__all__ = [
    "benchmark_leaks",
    "exact_copies",
    "jaccard_components",
    "license_labels",
    "main_texts",
    "quality_scores",
    "repeated_lines",
    "source_mixture",
    "token_counts",
    "toxicity_scores",
]

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
CONTEXT_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

# Predicates selecting the documents whose labels are held out of training for evaluation.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({TOXICITY_HELD_OUT})")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and list its significant toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.selectExpr(
        *_prediction_exprs(TOXICITY_HELD_OUT, TOXIC_FROM), "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality by compressing it with good- and bad-text dictionaries."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({QUALITY_HELD_OUT})")
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.selectExpr(*_prediction_exprs(QUALITY_HELD_OUT, GOOD_FROM), "saving")


def _prediction_exprs(held_out_expr: str, threshold: float) -> list[str]:
    predicted_expr = f"int(score >= {threshold}D) AS predicted"
    return ["doc_id", f"{held_out_expr} AS held_out", "score", predicted_expr]


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all documents for training, with sources weighted by the square root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, Mixture.tempered(docs))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document. Return line counts and the remaining text's hash."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items found in each document, allowing up to 20% of words to differ."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "leaks",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences detected by name or by notice text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "array_join(base_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_lines",
        "n_shared_lines",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count tokens per document. The tokenizer defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    tokenizer_path = tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the highest `doc_id` with identical text, ignoring ASCII case."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )
