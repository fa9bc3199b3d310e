"""The algorithms that run within a task, against brute force."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rillwork.llm.alignment import longest_common_subsequence
from rillwork.llm.arrays import pack_int64, unpack_int64
from rillwork.llm.edit_distance import find_approximate_matches
from rillwork.llm.mixing import fair_schedule_period
from rillwork.llm.segments import maximal_segments
from rillwork.llm.training import Calibration
from rillwork.llm.words import Words
from tests.llm.build import lower

many = settings(max_examples=300, deadline=None, derandomize=True, database=None)
text_lists = st.lists(
    st.none() | st.text("aAbÉé日 \t\n\x0b\x00\xa0.“", max_size=60), max_size=6
)
symbol_lists = st.lists(st.integers(0, 3), max_size=14)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes, strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes))


@many
@given(text_lists)
def test_equal_words_and_only_they_have_equal_hashes(batch):
    found = Words.between_spaces(pa.array(batch, pa.string()))
    expected = [lower(text).split() for text in batch]
    assert found.counts.tolist() == list(map(len, expected))
    assert_one_to_one(sum(expected, []), found.hashes().tolist())


@many
@given(text_lists)
def test_spans_of_alphanumeric_words_are_in_code_points(batch):
    found = Words.alphanumeric(pa.array(batch, pa.string()))
    each = np.arange(len(found.starts))
    expected = [
        match.span() for text in batch for match in re.finditer(r"\w+", text or "")
    ]
    assert list(zip(*found.character_spans(each, each), strict=True)) == expected


@many
@given(st.lists(symbol_lists, min_size=1, max_size=5), st.integers(1, 5))
def test_shingle_sets_overlap_as_sets_of_words_do(sequences, width):
    joined = pa.array([" ".join(map(str, sequence)) for sequence in sequences])
    shingles, offsets = Words.between_spaces(joined).shingle_sets(width)
    found = np.split(shingles, offsets[1:-1])
    expected = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in sequences
    ]
    assert list(map(len, found)) == list(map(len, expected))
    overlaps = [len(set(a) & set(b)) for a in found for b in found]
    assert overlaps == [len(a & b) for a in expected for b in expected]


def brute_force_maximal_segments(scores):
    """Stretches that beat all their parts, and that no longer such stretch contains."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total = {(a, b): sum(scores[a:b]) for a, b in spans}

    def within(inner, outer):
        return inner != outer and outer[0] <= inner[0] and inner[1] <= outer[1]

    strong = [
        s
        for s in spans
        if total[s] > max([0, *[total[p] for p in spans if within(p, s)]])
    ]
    return [
        (s[0], s[1] - 1, total[s])
        for s in strong
        if not any(within(s, o) for o in strong)
    ]


@many
@given(st.lists(st.lists(st.integers(-4, 4), max_size=12), min_size=1, max_size=3))
def test_the_scan_finds_every_maximal_segment(sequences):
    offsets = np.cumsum([0, *map(len, sequences)])
    found = maximal_segments(np.array(sum(sequences, []), float), offsets)
    assert list(zip(*found, strict=True)) == [
        (offset + first, offset + last, score)
        for offset, scores in zip(offsets, sequences, strict=False)
        for first, last, score in brute_force_maximal_segments(scores)
    ]


def edit_distance(a, b, replacing=1):
    row = list(range(len(b) + 1))
    for x in a:
        above, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(
                min(row[j] + 1, above[j + 1] + 1, above[j] + replacing * (x != y))
            )
    return row[-1]


@many
@given(symbol_lists.filter(bool), symbol_lists)
def test_occurrences_have_their_exact_distance_and_include_the_closest(pattern, text):
    limit = len(pattern) // 2
    found = find_approximate_matches(pattern, text, limit)
    ends = range(len(text) + 1)
    closest = min(edit_distance(pattern, text[a:b]) for a in ends for b in ends[a:])
    assert [edits for *_, edits in found[:1]] == [closest] * (closest <= limit)
    assert all(
        edit_distance(pattern, text[a:b]) == edits <= limit for a, b, edits in found
    )


@many
@given(symbol_lists, symbol_lists)
def test_the_common_subsequence_is_a_longest_one(ours, theirs):
    places = longest_common_subsequence(ours, theirs)
    rest = iter(theirs)
    assert places == sorted(set(places)) and all(
        ours[place] in rest for place in places
    )
    assert 2 * len(places) == len(ours) + len(theirs) - edit_distance(
        ours, theirs, replacing=2
    )


@many
@given(st.lists(st.integers(0, 40), max_size=9))
def test_a_period_keeps_every_source_within_one_block_of_its_share(weights):
    placed = [0] * len(weights)
    for slot, (source, block, release, deadline) in enumerate(
        fair_schedule_period(weights)
    ):
        assert block == placed[source] and release <= slot < deadline
        placed[source] += 1
        for count, weight in zip(placed, weights, strict=True):
            assert abs(count * sum(weights) - (slot + 1) * weight) < sum(weights)
    assert placed == weights


@many
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_packed_integers_come_back(values):
    assert unpack_int64(pack_int64(np.array(values, np.int64))).tolist() == values


def test_calibration_recovers_a_known_curve():
    rng = np.random.default_rng(0)
    statistics = rng.normal(3, 2, 20_000)
    labels = rng.random(20_000) < Calibration(-4, 1.5).probability(statistics)
    fitted = Calibration.fit(statistics, labels.astype(int))
    assert abs(fitted.intercept + 4) < 0.2 and abs(fitted.slope - 1.5) < 0.1
