"""DuckDB reference SQL for the exact parts of the corpus queries, over a ``documents`` view."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format(text=_LOWER_TEXT_SQL)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM shared
    JOIN sizes of_a ON a = of_a.doc_id JOIN sizes of_b ON b = of_b.doc_id
    WHERE 100 * shared.size >= 85 * (of_a.size + of_b.size - shared.size)),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT b, origin FROM reached JOIN links ON doc_id = a WHERE origin < b)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""
