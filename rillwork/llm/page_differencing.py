"""Extract the main text of web pages by diffing each against its nearest page on the same site.

Pages with similar URLs typically share a template, so their common lines are boilerplate (menus,
footers and notices) regardless of markup. Each host's pages are sorted by path, each page is
aligned with its nearer neighbour using the longest common subsequence of their lines, and the
shared lines are removed. Paragraphs inside a declared article are preserved, since different
articles may quote the same text. Adjacent URLs that serve the same article form a run of
duplicates, whose pages are compared with the URLs on either side of the run.

Markup heuristics handle what diffing cannot detect: reader comments, rotating adverts, and
boilerplate on pages that have no neighbour.

Neighbours are compared using only line hashes, and large hosts are sorted in slices across many
tasks. Join keys are salted by page ID to avoid skew from duplicate or missing URLs.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_digest

from rillwork.functions.sql import literal
from rillwork.llm.alignment import longest_common_subsequence
from rillwork.llm.batches import Columns, map_texts, with_text_columns
from rillwork.llm.html_lines import (
    BOILERPLATE,
    IN_ARTICLE,
    IN_NAMED_WRAPPER,
    NAMED_BOILERPLATE,
    PROSE,
    Page,
    parse_page,
)
from rillwork.llm.words import to_utf8_bytes
from rillwork.operators.joins import lookup_join
from rillwork.operators.ordered import previous, with_running_aggregates, total
from rillwork.operators.rows import aggregate, union_all
from rillwork.storage import materialize

# A neighbour with the same title and at least this fraction of a page's text is a duplicate.
DUPLICATE_THRESHOLD = 0.8

_MIN_SLICE_PAGES = 200
_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_NUM_SALTS = 1024
_URL_KEYS = ["host", "path"]
_SALTED_URL_KEYS = [*_URL_KEYS, "salt"]
_EXTRACTED_SCHEMA = (
    "page_id bigint, url string, text string, n_lines bigint, n_shared_lines bigint"
)
_PAIRED_SCHEMA = (
    "host string, path string, outline binary, salts array<int>, "
    "before_path string, before_outline binary, before_salts array<int>, "
    "backward boolean, forward boolean, alike boolean"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each (`page_id`, `url`, `html`) row.

    Text blocks are joined with a single space. `n_lines` is the number of visible text blocks on
    the page, and `n_shared_lines` is the number removed by diffing.

    Pages are never truncated, and null or empty HTML produces empty text. A page with a null URL,
    or the only page on its host, is filtered by markup alone. Duplicate rows and pages with the
    same URL are not compared with each other, and any number of consecutive neighbours serving
    the same article are skipped. Ties between equally near neighbours go to the earlier one.
    Other columns are ignored, and empty input produces an empty result.
    """
    keyed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "string(html) AS text",
        f"lower(regexp_extract(url, {literal(_URL_PATTERN)}, 1)) AS host",
        f"regexp_extract(url, {literal(_URL_PATTERN)}, 2) AS path",
        f"pmod(hash(page_id), {_NUM_SALTS}) AS salt",
    )
    compressed = with_text_columns(keyed_pages, _compress_pages, "packed binary")
    joined = compressed.drop("text").join(
        _find_neighbours(keyed_pages), _SALTED_URL_KEYS, "left"
    )
    input_df = joined.selectExpr(
        "page_id", "url", "path", "neighbours", "packed AS text"
    )
    return map_texts(input_df, _extract_batch, _EXTRACTED_SCHEMA)


def _find_neighbours(keyed_pages: DataFrame) -> DataFrame:
    """Collect the paths and fingerprints of each salted URL's neighbours.

    These are the adjacent URLs, plus those on either side of its run of duplicates.
    """
    fingerprinted = with_text_columns(
        keyed_pages.where("host != ''"),
        _fingerprint_pages,
        "outline binary, sizes binary",
    )
    distinct_urls = aggregate(
        fingerprinted,
        _URL_KEYS,
        page="min(struct(outline, sizes))",
        salts="collect_set(salt)",
    )
    fingerprints = materialize(distinct_urls.select(*_URL_KEYS, "page.*", "salts"))
    page_struct = "struct(path, outline, sizes, salts)"
    adjacent = with_running_aggregates(
        fingerprints,
        ["host"],
        ["path"],
        min_slice_rows=_MIN_SLICE_PAGES,
        before=previous(page_struct),
    ).where(col("before").isNotNull())
    pairs = materialize(
        map_texts(
            adjacent.withColumnRenamed("outline", "text"),
            _compare_adjacent_pages,
            _PAIRED_SCHEMA,
        )
    )

    bidirectional_expr = (
        "stack(2, path, salts, before_path, before_outline,"
        " before_path, before_salts, path, outline) AS (path, salts, other, outline)"
    )
    adjacent_links = pairs.selectExpr("host", bidirectional_expr, "false AS fallback")
    links = union_all(
        adjacent_links, _find_neighbours_past_duplicates(pairs, fingerprints)
    )
    salted = links.selectExpr("*", "explode(salts) AS salt")
    neighbours_expr = "collect_list(struct(other AS path, outline, fallback))"
    return aggregate(salted, _SALTED_URL_KEYS, neighbours=neighbours_expr)


def _find_neighbours_past_duplicates(
    pairs: DataFrame, fingerprints: DataFrame
) -> DataFrame | None:
    """For each URL adjacent to a duplicate, find the first `other` path past the run on that side.

    Duplicate detection is asymmetric: a longer version of an article counts as a duplicate of a
    shorter one, but not the reverse. Runs are therefore built from the symmetric `alike` flag,
    with runs built from the directional flags as a `fallback`.
    """
    if pairs.where("backward OR forward").isEmpty():
        return None
    run_id_aggs = {
        f"{flag}_run": total(f"int(NOT {flag})")
        for flag in ("backward", "forward", "alike")
    }
    with_run_ids = with_running_aggregates(
        pairs.drop("outline", "before_outline"), ["host"], ["path"], **run_id_aggs
    )
    stack_rows = [
        f"0, '{flag}', {flag}, {flag}_run, path, salts, before_path"
        for flag in ("backward", "alike")
    ]
    stack_rows += [
        f"1, '{flag}', {flag}, {flag}_run - int(NOT {flag}), before_path, before_salts, path"
        for flag in ("forward", "alike")
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    edges = materialize(with_run_ids).selectExpr(
        "host", f"{stack_expr} AS (side, view, within, run, path, salts, other)"
    )

    run_keys = ["host", "side", "view", "run"]
    run_members = edges.where("within").select(*run_keys, "path", "salts")
    boundaries = edges.where("NOT within").select(*run_keys, "other")
    boundaries = materialize(
        lookup_join(
            boundaries,
            run_members.select(*run_keys).distinct(),
            run_keys,
            "inner",
            "other",
        )
    )
    matched = lookup_join(run_members, boundaries, run_keys, "inner", "path")
    links = aggregate(
        matched, [*_URL_KEYS, "salts", "other"], fallback="every(view != 'alike')"
    )
    neighbour_keys = ["host", "other"]
    neighbours = fingerprints.selectExpr("host", "path AS other", "outline")
    neighbours = lookup_join(
        neighbours,
        boundaries.select(*neighbour_keys).distinct(),
        neighbour_keys,
        "inner",
        "other",
    )
    return lookup_join(links, materialize(neighbours), neighbour_keys, "inner", "path")


def _parse_pages(htmls: pa.Array) -> list[Page]:
    return [
        parse_page(html.decode("utf-8-sig", "replace")) for html in to_utf8_bytes(htmls)
    ]


def _page_fingerprint(page: Page) -> bytes:
    """Return the concatenated 64-bit hashes of the title and each line."""
    return b"".join(xxh3_64_digest(line.encode()) for line in [page.title, *page.lines])


def _line_lengths(page: Page, candidates: list[int]) -> bytes:
    """Return the packed lengths of the title and each line, with 0 for non-candidate lines."""
    lengths = np.zeros(len(page.lines) + 1, np.int32)
    lengths[0] = len(page.title)
    lengths[1:][candidates] = [len(page.lines[i]) for i in candidates]
    return lengths.tobytes()


def _fingerprint_pages(htmls: pa.Array) -> Columns:
    pages = _parse_pages(htmls)
    return {
        "outline": [_page_fingerprint(page) for page in pages],
        "sizes": [
            _line_lengths(page, _candidate_content_lines(page)) for page in pages
        ],
    }


def _shared_lines(
    fingerprint: bytes, packed_lengths: bytes, other_fingerprint: bytes
) -> set[int] | None:
    """Return the indices of lines shared with another page, or None if that page is a duplicate."""
    title_hash, *hashes = np.frombuffer(fingerprint, np.int64).tolist()
    other_title_hash, *other_hashes = np.frombuffer(
        other_fingerprint, np.int64
    ).tolist()
    has_title, *lengths = np.frombuffer(packed_lengths, np.int32).tolist()
    shared = set(longest_common_subsequence(hashes, other_hashes))
    threshold = sum(lengths) * (
        DUPLICATE_THRESHOLD if has_title and title_hash == other_title_hash else 1
    )
    return shared if sum(lengths[i] for i in shared) < threshold else None


def _compare_adjacent_pages(batch: pa.RecordBatch) -> Columns:
    """Flag duplicates between each page and the previous one, in both directions.

    `backward` means the previous page duplicates the current one, and `forward` is the reverse.
    `alike` is true if either is, unless the match is one-way and a page has no content.
    """
    current_columns = {
        "outline": batch["text"],
        "path": batch["path"],
        "salts": batch["salts"],
    }
    flags = {"backward": [], "forward": [], "alike": []}
    for row in batch.select(["text", "sizes", "before"]).to_pylist():
        prev_page = row["before"]
        backward = (
            _shared_lines(row["text"], row["sizes"], prev_page["outline"]) is None
        )
        forward = (
            _shared_lines(prev_page["outline"], prev_page["sizes"], row["text"]) is None
        )
        has_content = (
            np.frombuffer(page["sizes"], np.int32)[1:].any()
            for page in (row, prev_page)
        )
        flags["backward"].append(backward)
        flags["forward"].append(forward)
        flags["alike"].append(backward if backward == forward else all(has_content))
    prev_columns = {
        f"before_{name}": batch["before"].field(name) for name in current_columns
    }
    return flags | current_columns | prev_columns | {"host": batch["host"]}


def _compress_pages(htmls: pa.Array) -> Columns:
    """Strip markup and compress each page to reduce shuffle size."""
    compress = zstandard.ZstdCompressor().compress
    records = (
        [page.marks.hex(), page.title, *page.lines] for page in _parse_pages(htmls)
    )
    return {"packed": [compress("\n".join(fields).encode()) for fields in records]}


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    decompress = zstandard.ZstdDecompressor().decompress
    columns = {"text": [], "n_lines": [], "n_shared_lines": []}
    for row in batch.select(["text", "path", "neighbours"]).to_pylist():
        flags_hex, title, *lines = decompress(row["text"]).decode().split("\n")
        page = Page(title, lines, bytes.fromhex(flags_hex))
        candidates = _candidate_content_lines(page)
        shared = _template_lines(page, candidates, row["path"], row["neighbours"] or [])
        columns["text"].append(
            " ".join(lines[i] for i in candidates if i not in shared)
        )
        columns["n_lines"].append(len(lines))
        columns["n_shared_lines"].append(len(shared))
    return columns | {"page_id": batch["page_id"], "url": batch["url"]}


def _template_lines(
    page: Page, candidates: list[int], path: str, neighbours: list[dict]
) -> set[int]:
    """Return the lines shared with the nearest non-duplicate neighbour, except article prose."""
    fingerprint = _page_fingerprint(page)
    packed_lengths = _line_lengths(page, candidates)
    protected_flags = IN_ARTICLE | PROSE
    by_path = sorted(neighbours, key=lambda entry: entry["path"])
    n_earlier = sum(entry["path"] < path for entry in by_path)
    by_proximity = by_path[:n_earlier][::-1] + by_path[n_earlier:]
    by_proximity.sort(
        key=lambda entry: (entry["fallback"], -len(commonprefix([path, entry["path"]])))
    )
    for neighbour in by_proximity:
        if (
            shared := _shared_lines(fingerprint, packed_lengths, neighbour["outline"])
        ) is not None:
            return {
                i
                for i in shared
                if page.marks[i] & ~IN_NAMED_WRAPPER != protected_flags
            }
    return set()


def _candidate_content_lines(page: Page) -> list[int]:
    """Return the indices of lines that the markup does not identify as boilerplate.

    If the page declares an article, only its lines are returned. An article inside an element with
    a boilerplate-like name, such as `sidebar-layout`, is used only if there is no other content.
    """
    for required, excluded in (
        (IN_ARTICLE, BOILERPLATE | NAMED_BOILERPLATE | IN_NAMED_WRAPPER),
        (0, BOILERPLATE | NAMED_BOILERPLATE | IN_NAMED_WRAPPER),
        (IN_ARTICLE, BOILERPLATE | NAMED_BOILERPLATE),
    ):
        candidates = [
            i
            for i, flags in enumerate(page.marks)
            if flags & (required | excluded) == required
        ]
        if candidates:
            return candidates
    return []
