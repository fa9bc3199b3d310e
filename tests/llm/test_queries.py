"""Check each job on the provided tables against SQL, a Python reference or held-out labels."""

import html
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rillwork.llm import queries, queries_sql
from rillwork.llm.__main__ import main
from rillwork.llm.alignment import longest_common_subsequence
from rillwork.llm.html_lines import IN_ARTICLE, parse_page
from tests.build import append_to_table
from tests.compare import assert_same_rows, get_physical_plan, run_sql, capture_writes
from tests.llm.build import collect_multiset, lower


def table(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", ["exact_copies", "jaccard_components", "repeated_lines"]
)
def test_results_match_reference_sql(spark, data_dir, monkeypatch, name):
    written_dfs = capture_writes(monkeypatch)
    result = getattr(queries, name)(spark, data_dir)
    assert_same_rows(
        result, run_sql(getattr(queries_sql, name.upper()), data_dir, ["documents"])
    )
    plans = "\n".join(map(get_physical_plan, [*written_dfs, result]))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plans)
    assert ("Arrow" in plans) == (name != "repeated_lines")


@pytest.mark.parametrize(
    ("job", "label", "modulus", "remainder"),
    [
        (queries.toxicity_scores, "toxic", 3, 1),
        (queries.quality_scores, "quality", 5, 0),
    ],
)
def test_classifier_stays_accurate_when_held_out_labels_are_flipped(
    spark, data_root, tmp_path, job, label, modulus, remainder
):
    labels = pq.read_table(data_root / "sf0.1/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(lambda i: zlib.crc32(b"%d" % i) % modulus == remainder)
    true_labels = dict(
        zip(labels.doc_id[held_out], labels[label][held_out], strict=True)
    )
    labels.loc[held_out, label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    append_to_table(
        tmp_path, "documents", pq.read_table(data_root / "sf0.1/documents.parquet")
    )

    rows = [
        row for row in job(spark, str(tmp_path)).collect() if row.doc_id in true_labels
    ]
    assert all(row.held_out for row in rows)
    assert sum(row.predicted == true_labels[row.doc_id] for row in rows) >= 0.98 * len(
        true_labels
    )


def test_detects_all_verbatim_benchmark_leaks_with_few_extra_matches(spark, data_dir):
    verbatim_pairs = {
        (doc["doc_id"], item["item_id"])
        for item in table(data_dir, "benchmark")
        for doc in table(data_dir, "documents")
        if item["text"] in doc["text"]
    }
    leaks = queries.benchmark_leaks(spark, data_dir).where("contaminated")
    detected_pairs = set(
        collect_multiset(leaks.selectExpr("doc_id", "explode(leaks.item_id)"))
    )
    assert verbatim_pairs <= detected_pairs and 0 < len(detected_pairs) <= 1.2 * len(
        verbatim_pairs
    )


def test_license_phrases_match_brute_force_without_python_udfs(
    spark, data_dir, monkeypatch
):
    phrases = {b"under the mit license": "mit", b"apache license version 2": "apache-2"}
    phrases[b"cc by nc"] = "cc-by-nc"
    expected = Counter()
    for doc in table(data_dir, "documents"):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", lower(doc["text"]))
        matches = {
            i: phrases[ngram]
            for i in range(len(words))
            for ngram in (b" ".join(words[i : i + 3]), b" ".join(words[i : i + 4]))
            if ngram in phrases
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected[doc["doc_id"], len(words), len(matches), *position_bounds, labels] += 1
    written_dfs = capture_writes(monkeypatch)
    result = queries.license_labels(spark, data_dir)
    assert not re.search(
        "Python|Arrow", "\n".join(map(get_physical_plan, [*written_dfs, result]))
    )
    assert collect_multiset(result, *result.columns[:6]) == expected
    assert ("", "gpl-3") in collect_multiset(result, "base_labels", "labels")


def test_main_texts_match_article_content(spark, data_dir):
    def extract_article_text(page_html: str) -> str:
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    result = queries.main_texts(spark, data_dir)
    expected = Counter(
        (row["page_id"], extract_article_text(row["html"]))
        for row in table(data_dir, "pages")
    )
    assert collect_multiset(result, "page_id", "text") == expected


def test_shared_line_counts_match_reference_neighbour_comparison(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages_by_host = defaultdict(list)
    expected = Counter()
    for page in table(data_dir, "pages"):
        host, path = re.match("https?://([^/]*)([^#]*)", page["url"]).groups()
        pages_by_host[host].append((path, page["page_id"], parse_page(page["html"])))
    for pages in map(sorted, pages_by_host.values()):
        for i, (path, page_id, parsed_page) in enumerate(pages):
            neighbours = pages[max(i - 1, 0) : i] + pages[i + 1 : i + 2]
            *_, neighbour = max(
                neighbours, key=lambda page: len(os.path.commonprefix([path, page[0]]))
            )
            shared_lines = longest_common_subsequence(
                list(map(hash, parsed_page.lines)), list(map(hash, neighbour.lines))
            )
            expected[
                page_id,
                sum(not parsed_page.marks[line] & IN_ARTICLE for line in shared_lines),
            ] += 1
    assert (
        collect_multiset(
            queries.main_texts(spark, data_dir), "page_id", "n_shared_lines"
        )
        == expected
    )
    assert any(n_shared for _, n_shared in expected)


def test_token_counts_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    docs = table(data_dir, "documents")
    counts = [
        len(tokenizer.encode(doc["text"], add_special_tokens=False).ids) for doc in docs
    ]
    assert collect_multiset(queries.token_counts(spark, data_dir)) == Counter(
        (doc["doc_id"], len(doc["text"].encode()), count, count > 2048)
        for doc, count in zip(docs, counts, strict=True)
    )


def test_cli_writes_mixture_containing_all_documents(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("rillwork.__main__.cluster_session", lambda name: spark)
    main(["source_mixture", data_dir, "--output", f"{tmp_path}/mixture.parquet"])
    first_epoch_ids = [
        row["doc_id"] for row in table(tmp_path, "mixture") if row["epoch"] == 0
    ]
    assert sorted(first_epoch_ids) == sorted(
        doc["doc_id"] for doc in table(data_dir, "documents")
    )
