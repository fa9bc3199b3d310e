"""Count tokens without materializing them.

A tokenizer never merges across *pre-token* boundaries; here a pre-token is a word plus adjacent
punctuation. Each distinct pre-token in the corpus is therefore encoded once, and a text's count is
the sum of frequency times token count over its pre-tokens. Token ids are never stored.

Joining texts to pre-token counts is inherently skewed, since a few words make up most of any text.
The most frequent pre-tokens are therefore broadcast and joined map-side. Only rare pre-tokens and
those too long to broadcast are shuffled; the long ones are salted, as they may still be frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillwork.llm.arrays import lengths_to_offsets
from rillwork.llm.batches import BATCH_BYTES, Columns, map_texts, share
from rillwork.llm.documents import select_id_and_text
from rillwork.llm.words import to_utf8_bytes
from rillwork.operators.rows import aggregate, derive
from rillwork.storage import materialize

_SPACE = ord(" ")
_MAX_COMMON_BYTES = 48
# The salts used for a pre-token are aggregated into a single 64-bit bitmask.
_NUM_SALTS = 64
_COUNTED_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_common bigint, "
    "rare array<struct<pre_token: string, frequency: bigint>>"
)
_PROBE_TEXT = (
    "It's  a\ttest:\n\n one, two 34 café <s> <|endoftext|> x \n y  z 日本 語.  "
)

PreTokenizer = Callable[[pa.Array], pa.ListArray]


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split on ASCII whitespace, for tokenizers that discard it."""
    return pc.ascii_split_whitespace(texts)


def split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split before each space that separates two visible ASCII characters.

    For tokenizers that attach a space to the following word.
    """
    utf8_texts = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(utf8_texts), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
    is_visible = (data > _SPACE) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = is_visible[:-2] & (data[1:-1] == _SPACE) & is_visible[2:]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets), pre_tokens.cast(pa.string())
    )


def split_dropping_spaces(texts: pa.Array) -> pa.ListArray:
    """Split like `split_before_spaces`, but drop the separating space.

    For tokenizers that add a prefix space to every input, which restores the dropped one.
    """
    pre_tokens = split_before_spaces(texts)
    is_first = np.zeros(len(pre_tokens.values) + 1, bool)
    is_first[pre_tokens.offsets.to_numpy()] = True
    stripped = pc.if_else(
        is_first[:-1], pre_tokens.values, pc.utf8_slice_codeunits(pre_tokens.values, 1)
    )
    return pa.ListArray.from_arrays(pre_tokens.offsets, stripped)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` .json file or a `sentencepiece` .model file."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Load the tokenizer and return a function that maps strings to their token counts."""
        if not self.is_json:
            model = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, model.encode(texts, num_threads=1)))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(t, add_special_tokens=False)) for t in texts
        ]

    def cutter(self) -> PreTokenizer:
        """Return the first pre-tokenizer that preserves this tokenizer's counts on probe texts."""
        count = self.counter()
        probes = [_PROBE_TEXT[:end] for end in range(len(_PROBE_TEXT) + 1)]
        for pre_tokenize in (
            split_on_whitespace,
            split_before_spaces,
            split_dropping_spaces,
        ):
            if [
                sum(count(pre_tokens))
                for pre_tokens in pre_tokenize(pa.array(probes)).to_pylist()
            ] == count(probes):
                return pre_tokenize
        raise ValueError(
            "this tokenizer merges across words, so it has no pre-tokens to count"
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, max_common: int = 500_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (the UTF-8 size of the text) and `n_tokens` for each row.

    Counts match the tokenizer's output without added special tokens, truncation or padding, for
    texts of any length; a null or empty text has zero tokens. Rows are counted independently, even
    with null or duplicate ids. Other columns are ignored, and empty input gives an empty result.

    The tokenizer file is read on the driver. At most `max_common` pre-tokens of up to 48 bytes
    are broadcast; the selection affects performance but never the result.
    """
    spark = docs.sparkSession
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    pre_tokenize = tokenizer_file.cutter()
    tokenizer_bc = share(spark, tokenizer_file)
    texts = select_id_and_text(docs)

    top_pre_tokens = (
        _count_repeated_pre_tokens(texts, pre_tokenize)
        .orderBy(desc("seen"))
        .limit(max_common)
    )
    repartitioned = top_pre_tokens.select("pre_token").repartition(
        spark.sparkContext.defaultParallelism
    )
    common_bc = share(spark, _with_token_counts(repartitioned, tokenizer_bc).toArrow())

    counted = map_texts(
        texts,
        lambda batch: _count_common_pre_tokens(batch, pre_tokenize, common_bc.value),
        _COUNTED_SCHEMA,
        8 * BATCH_BYTES,
    )
    counted = materialize(derive(counted, row_no="monotonically_increasing_id()"))
    rare_counts = _join_token_counts(
        counted.selectExpr("row_no", "inline(rare)"), tokenizer_bc
    )
    rare_totals = aggregate(rare_counts, ["row_no"], n_rare="sum(frequency * pieces)")
    return counted.join(rare_totals, "row_no", "left").selectExpr(
        "doc_id", "n_bytes", "n_common + coalesce(n_rare, 0) AS n_tokens"
    )


def _count_repeated_pre_tokens(
    texts: DataFrame, pre_tokenize: PreTokenizer
) -> DataFrame:
    """Count short pre-tokens as `seen`, including only the batches in which they repeat."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        pre_tokens, counts = (
            pre_tokenize(batch["text"]).flatten().value_counts().flatten()
        )
        lengths = pc.binary_length(pre_tokens).to_numpy()
        is_candidate = (counts.to_numpy() > 1) & (lengths <= _MAX_COMMON_BYTES)
        return {
            "pre_token": pre_tokens.filter(is_candidate),
            "seen": counts.filter(is_candidate),
        }

    partial_counts = map_texts(
        texts, count_batch, "pre_token string, seen bigint", 16 * BATCH_BYTES
    )
    return aggregate(partial_counts, ["pre_token"], seen="sum(seen)")


def _join_token_counts(occurrences: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Add the token count `pieces` to (`row_no`, `pre_token`) rows, encoding each pre-token once."""
    is_long = f"octet_length(pre_token) > {_MAX_COMMON_BYTES}"
    salted = derive(
        occurrences, salt=f"IF({is_long}, pmod(hash(row_no), {_NUM_SALTS}), 0)"
    )
    distinct_pre_tokens = aggregate(
        salted, ["pre_token"], salts="bit_or(shiftleft(1L, salt))"
    )
    salts_expr = f"IF(salts = 1, array(0), filter(sequence(0, {_NUM_SALTS - 1}), i -> getbit(salts, i) = 1))"
    token_counts = _with_token_counts(distinct_pre_tokens, tokenizer_bc).selectExpr(
        "pre_token", "pieces", f"explode_outer({salts_expr}) AS salt"
    )
    return salted.join(token_counts, ["pre_token", "salt"])


def _with_token_counts(pre_tokens: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in batches:
            count = count or tokenizer_bc.value.counter()
            yield batch.append_column(
                "pieces", pa.array(count(batch[0].to_pylist()), pa.int64())
            )

    return pre_tokens.mapInArrow(encode, f"{pre_tokens.schema.toDDL()}, pieces bigint")


def _count_common_pre_tokens(
    batch: pa.RecordBatch, pre_tokenize: PreTokenizer, common_lookup: pa.Table
) -> Columns:
    """Sum the token counts of each text's common pre-tokens and list the rest with frequencies."""
    pre_tokens = pre_tokenize(batch["text"])
    text_idx = pre_tokens.value_parent_indices().to_numpy()
    encoded = pre_tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    dictionary = encoded.dictionary
    lookup_idx = pc.index_in(
        dictionary, common_lookup["pre_token"].cast(dictionary.type)
    )
    token_counts = (
        common_lookup["pieces"].take(lookup_idx).fill_null(-1).to_numpy()[codes]
    )

    is_rare = token_counts < 0
    pairs, frequencies = np.unique(
        text_idx[is_rare] << 32 | codes[is_rare], return_counts=True
    )
    rare = pa.StructArray.from_arrays(
        [dictionary.take(pairs & 0xFFFFFFFF), frequencies], ["pre_token", "frequency"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["text"]),
        "n_common": np.diff(
            lengths_to_offsets(token_counts.clip(min=0))[pre_tokens.offsets.to_numpy()]
        ),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(pairs >> 32, range(len(batch) + 1)), rare
        ),
    }
