"""Brute-force DuckDB reference queries that define the expected output of the `queries` jobs."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id DESC) = 1 AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWER}) AS text_sha256 FROM documents)
WINDOW equal AS (PARTITION BY text_sha256)
"""

REPEATED_LINES = rf"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no FROM texts
), keyed AS (
    SELECT *, regexp_replace({_LOWER}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^ \x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
