import math
import random
from collections import Counter

import pytest

from rillwork.llm.line_dedup import dedup_line_batch, dedup_lines
from rillwork.llm.line_index import LineIndex
from rillwork.operators import joins
from rillwork.storage import Folder
from tests.llm.build import (
    collect_multiset,
    documents,
    lower,
    random_text,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "kept_text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows):
    owner_by_line, result = {}, Counter()
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = lower(line).strip().decode()
            if len(key) < 10 or owner_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        result[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return result


def corpus(count):
    rng = random.Random(1)
    line_pool = [random_text(rng, rng.randint(0, 5)) for _ in range(120)] + [
        "a line in many texts"
    ] * 40
    line_pool += [
        " A Line in MANY texts\r\x0b",
        "\xa0a line in many texts",
        "É" * 10,
        "é" * 10,
        "é" * 9,
    ]
    return [
        (i - 5, "\n".join(rng.choices(line_pool, k=rng.randint(1, 8))))
        for i in range(count)
    ]


@pytest.mark.parametrize(("batches", "broadcast_bytes"), [(1, 2**20), (5, 0)])
def test_matches_brute_force_for_any_batch_count(
    spark, monkeypatch, batches, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_text = "\n".join(f"numbered line {i}" for i in range(50_000))
    rows = corpus(150)[::-1] + [
        (200, None),
        (201, ""),
        (202, "\n\n"),
        (203, long_text),
        (204, long_text),
    ]
    rows += [(205, "a repeated row")] * 2 + [(205, "x\na line in many texts")]
    rows += [(None, "a repeated row\nonly without an id"), (None, "only without an id")]
    result = dedup_lines(with_clashing_columns(documents(spark, rows)), batches=batches)
    assert collect_multiset(result, *RESULT_COLUMNS) == brute_force_line_dedup(rows)
    assert result.first().lines == "mine"


def test_index_resumes_and_compacts_by_level(spark, tmp_path):
    rows, actual, levels = corpus(100), Counter(), []
    for start in range(0, 100, 20):
        index = LineIndex(spark, str(tmp_path), buckets=3 + start, fan_in=2)
        actual += collect_multiset(
            dedup_line_batch(documents(spark, rows[start : start + 20]), index),
            *RESULT_COLUMNS,
        )
        levels.append([run.level for run in index.runs])
    assert actual == brute_force_line_dedup(rows)
    assert levels == [[0], [0, 0], [1, 0], [1, 0, 0], [2, 0]] and index.buckets == 3
    for file in (tmp_path / index.runs[0].name).glob("*.parquet"):
        hashes = [row.line_hash for row in spark.read.parquet(str(file)).collect()]
        assert hashes == sorted(set(hashes))


def test_batch_retry_is_idempotent_after_failure_or_success(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, corpus(20))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Folder, "write_text", lambda *_: 1 / 0)
        dedup_line_batch(docs, LineIndex(spark, str(tmp_path)))
    for _ in range(2):
        retry_result = dedup_line_batch(
            docs, LineIndex(spark, str(tmp_path)), batch_no=0
        )
        assert collect_multiset(
            retry_result, *RESULT_COLUMNS
        ) == brute_force_line_dedup(corpus(20))


def test_merging_a_batch_does_not_shuffle_index_runs(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path))
    plans = []
    original_write = LineIndex._write

    def capture_plan_and_write(self, rows, level):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_write(self, rows, level)

    monkeypatch.setattr(LineIndex, "_write", capture_plan_and_write)
    for count in (10, 20, 30):
        batch = spark.range(count).selectExpr(
            "binary(string(id)) AS line_hash", "id AS owner"
        )
        assert index.add(batch, index.n_batches).count() == 10
    assert plans[-1].count("SortMergeJoin") == 2 and plans[-1].count("Exchange") == 1


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
