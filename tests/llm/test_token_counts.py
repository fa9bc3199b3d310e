import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillwork.llm.token_counts import count_tokens
from tests.llm.build import (
    collect_multiset,
    documents,
    random_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x0b",
    "\x1c",
    "\xa0",
    " ",
    "\x00",
    "'s",
    "'",
    ".",
]
TEXT_FRAGMENTS += [
    "the",
    "The",
    "ΟΔΟΣ",
    "İ",
    "e",
    "́",
    "日本",
    "🙂",
    "1984",
    "<|endoftext|>",
    "<s>",
    "▁",
]


def make_reference_token_counter(path):
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    ("name", "max_common"),
    [
        ("word_bpe_49k.json", 100_000),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 20),
        ("piece_bpe_32k.model", 20),
    ],
)
def test_counts_match_reference_tokenizer(spark, name, max_common):
    rng = random.Random(1)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 60))) for _ in range(400)
    ]
    rows = list(
        enumerate([*texts, None, "", " ", random_text(rng, 50_000), "x" * 20_000])
    )
    rows += [(1, "same row"), (1, "same row"), (None, "no id")]
    reference_count = make_reference_token_counter(path)
    expected = Counter(
        (i, len((text or "").encode()), reference_count(text or "")) for i, text in rows
    )
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_multiset(count_tokens(docs, path, max_common)) == expected


def test_counts_frequent_pre_tokens_too_long_to_broadcast_in_every_row(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    separator = "-=" * 40
    url = "https://a.example/" + "path/" * 12
    texts = [
        f"{separator} row{i} {url}{i // 2} " + f"{url} " * (i % 3) for i in range(900)
    ]
    reference_count = make_reference_token_counter(path)
    actual = collect_multiset(
        count_tokens(documents(spark, texts), path), "doc_id", "n_tokens"
    )
    assert actual == Counter(enumerate(map(reference_count, texts)))


def test_handles_empty_input(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert count_tokens(documents(spark, []), path).count() == 0
