import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from rillwork.llm.license_templates import Template
from rillwork.llm.licenses import scan_licenses
from tests.llm.build import (
    collect_multiset,
    documents,
    random_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_block_matches_equal_brute_force(spark, threshold):
    rng = random.Random(1)
    word_pool = [f"w{int(rng.paretovariate(0.6)) % 25}" for _ in range(300)]
    templates = [
        Template(f"t{i}", " ".join(rng.sample(word_pool, 6 + 2 * i))) for i in range(10)
    ]
    texts = [
        [rng.sample(word_pool, rng.randint(1, 40)) for _ in range(4)]
        for _ in range(150)
    ]
    expected = Counter(
        (
            doc_id,
            block_no,
            template.label,
            len(template_words & set(block)) / len(template_words),
        )
        for doc_id, blocks in enumerate(texts)
        for block_no, block in enumerate(blocks)
        for template in templates
        for template_words in [set(template.text.split())]
        if len(template_words & set(block))
        >= Fraction(str(threshold)) * len(template_words)
    )
    docs = documents(spark, [". ".join(map(" ".join, blocks)) for blocks in texts])
    matches = scan_licenses(docs, templates, threshold, {}).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert (
        collect_multiset(matches, "doc_id", "block_no", "label", "containment")
        == expected
    )
    assert 50 < len(expected) < 5_500


def test_labels_license_notices_without_matching_similar_licenses(spark):
    labels_by_text = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under CC BY 4.0. All rights\nreserved.": [
            "all-rights-reserved",
            "cc-by",
        ],
        "Ein Satz mit Punkt.\nLicensed under the Apache License, Version 2.0.": [
            "apache-2"
        ],
        "Use it by version 3 of the GNU General Public License.": ["gpl-3"],
        "See the GNU Lesser General Public License, version 3.": ["lgpl"],
        "Redistribution and use in source and binary form, with or without\n * modification, are "
        "permitted provided that the following conditions are met:": ["bsd"],
        "All seats are reserved. Know your rights.": [],
    }
    rows = sorted(scan_licenses(documents(spark, list(labels_by_text))).collect())
    assert [row.labels for row in rows] == list(labels_by_text.values())
    assert 0.9 <= rows[-2].score < 1 and rows[-1].score == 0


def test_counts_phrases_in_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (0, None),
        (1, ""),
        (2, "?!"),
        (3, f"cc-BY-nc {long_text} under. The\n\nMIT_license"),
    ]
    rows += [
        (4, "cc by ncé cc by"),
        (5, "x cc cc by nc"),
        (5, "x cc cc by nc"),
        (None, "cc by nc"),
    ]
    scanned = scan_licenses(with_clashing_columns(documents(spark, rows)))
    result = scanned.selectExpr(
        *scanned.columns[:5], "array_join(base_labels, ',')", "score"
    )
    no_match = (0, None, None, "", 0.0)
    assert collect_multiset(result) == Counter(
        [(0, 0, *no_match), (1, 0, *no_match), (2, 0, *no_match), (4, 5, *no_match)]
        + [
            (3, 200_007, 2, 0, 200_003, "cc-by-nc,mit", 1.0),
            (None, 3, 1, 0, 0, "cc-by-nc", 1.0),
        ]
        + [(5, 5, 1, 2, 2, "cc-by-nc", 1.0)] * 2
    )
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert scan_licenses(documents(spark, [])).count() == 0
