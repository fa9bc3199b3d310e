"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sol", "vé", "dor", "ix", "pan", "qua", "ß"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def lower(text: str | None) -> bytes:
    """Encode the text as UTF-8 and lowercase only the ASCII letters."""
    return (text or "").encode().lower()


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(
        partitions
    )


# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row score passages saving digest suspect leaks found slot position rank lane lines dropped "
    "kept_text n_lines text_hash set_id first label words row_no host path count a.b"
).split()


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS])


def collect_multiset(df, *columns) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
