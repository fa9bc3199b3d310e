import random
import statistics
from collections import Counter, defaultdict

import pytest

from rillwork.operators import ordered
from rillwork.operators.aggregates import exact_median
from rillwork.operators.keyed import first_n_by_key
from rillwork.operators.ordered import (
    latest,
    running_max,
    previous,
    with_running_aggregates,
    total,
)
from rillwork.operators.user_functions import Reducer, reduce_in_order
from rillwork.plans.user_logic import ROLLING_CHECKSUM
from tests.build import make_df, collect_sorted

INPUT_SCHEMA = "seq bigint, key string, value bigint"
RUNNING_AGGREGATES = {
    "n": total(),
    "top": running_max("value"),
    "now": latest("value"),
    "was": previous("value"),
}


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return shuffled rows: a third share a hot key, a fifth have a null key, many values are null."""
    rng = random.Random(3)
    keys = ["hot"] * 100 + [None] * 60 + [f"key{i}" for i in range(140)]
    sequence_numbers = rng.sample(range(-(10**12), 10**12), 64_000)
    return [
        (seq, rng.choice(keys), rng.choice([None, rng.randrange(-99, 9999)]))
        for seq in sequence_numbers
    ]


def compute_expected_aggregates(rows, initial_state=()):
    state = defaultdict(
        lambda: (0, None, None),
        {
            key: (count, max_value, latest_value)
            for key, count, max_value, latest_value, _ in initial_state
        },
    )
    for seq, key, value in sorted(rows):
        count, max_value, previous_value = state[key]
        max_value = max((x for x in (max_value, value) if x is not None), default=None)
        state[key] = count + 1, max_value, previous_value if value is None else value
        yield seq, *state[key], previous_value


@pytest.mark.parametrize("size", [0, 300, 64_000])
def test_running_aggregates_match_reference_implementation(spark, skewed, size):
    initial_state = [
        ("hot", 10, 10**6, 5, 5),
        (None, 1, None, None, None),
        ("unseen", 4, 1, 1, 1),
    ]
    initial_state_df = make_df(
        initial_state, "key string, n bigint, top bigint, now bigint, was bigint"
    )
    result = with_running_aggregates(
        make_df(skewed[:size], INPUT_SCHEMA),
        ["key"],
        ["seq"],
        initial_state_df,
        **RUNNING_AGGREGATES,
    )
    assert collect_sorted(result, "seq", *RUNNING_AGGREGATES) == list(
        compute_expected_aggregates(skewed[:size], initial_state)
    )


def test_only_hot_keys_are_split_into_small_slices(spark, skewed):
    positioned_df = ordered.with_position(make_df(skewed, INPUT_SCHEMA), ["seq"])
    slice_plan = ordered.plan_slices(positioned_df, ["key"])
    slice_sizes = Counter(collect_sorted(positioned_df, "key", slice_plan.slice_no))
    assert max(slice_sizes.values()) < len(skewed) / 12
    assert {key for key, slice_no in slice_sizes if slice_no} == {"hot", None}


def test_previous_value_is_forward_filled_across_all_null_slices(spark):
    rows = [(seq, "only", 42 if seq == 3 else None) for seq in range(20_000)]
    result = with_running_aggregates(
        make_df(rows, INPUT_SCHEMA), ["key"], ["seq"], was=previous("value")
    )
    assert collect_sorted(result, "seq", "was") == [
        (seq, 42 if seq > 3 else None) for seq in range(20_000)
    ]


def test_strings_sort_by_code_point_across_slices(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("aZé'\\🦊\uffff$", k=7)) for _ in range(12_000)}
    words_df = make_df([("all", word) for word in words], "key string, word string")
    numbered_df = with_running_aggregates(words_df, ["key"], ["word"], n=total())
    assert collect_sorted(numbered_df, "n", "word") == list(
        enumerate(sorted(words), start=1)
    )


@pytest.mark.parametrize("count", [2, 1500])
def test_first_n_by_key(spark, skewed, count):
    first_n_df = first_n_by_key(make_df(skewed, INPUT_SCHEMA), ["key"], ["seq"], count)
    expected = [
        (seq, row_no)
        for seq, row_no, *_ in compute_expected_aggregates(skewed)
        if row_no <= count
    ]
    assert collect_sorted(first_n_df, "seq", "row_no") == expected


def test_exact_median_matches_statistics_median(spark, skewed):
    rows = [(key, value / 4) for _, key, value in skewed if value is not None]
    rows += [
        ("one", 2.0),
        ("two", 1.0),
        ("two", 2.0),
        *[("tied", 5.0)] * 3,
        ("tied", 9.0),
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    medians_df = exact_median(
        make_df(rows, "key string, value double"), ["key"], "value"
    )
    assert dict(collect_sorted(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize(
    "reducer", [ROLLING_CHECKSUM, Reducer(lambda acc, value: value - acc)]
)
def test_user_defined_reducer_receives_values_in_order(spark, skewed, reducer):
    rows = [row for row in skewed if row[2] is not None] + [(0, "single", -5)]
    expected = {}
    for _, key, value in sorted(rows):
        count, result = expected.get(key, (0, None))
        expected[key] = count + 1, reducer.function(result, value) if count else value
    actual = collect_sorted(
        reduce_in_order(make_df(rows, INPUT_SCHEMA), "key", "value", reducer)
    )
    assert {key: (count, result) for key, count, result in actual} == expected
    assert len(actual) == len(expected)
