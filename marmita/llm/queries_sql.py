"""DuckDB equivalents of the queries in :mod:`marmita.llm.queries` that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle FROM texts WHERE len(words) > 1
    UNION
    SELECT doc_id, words[1] FROM texts WHERE len(words) = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# Covers only the URL verdict columns that are determined by the explicit rules.
URL_RULE_MATCHES = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(rules.host || rules.path, len(rules.host || rules.path))
    FROM rules
    WHERE ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
) AS rule
FROM parts
"""
