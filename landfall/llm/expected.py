"""Brute-force DuckDB reference queries that compute the expected results of the corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

_FOLDED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT DISTINCT item, width, unnest([array_to_string(words[i:i + width - 1], ' ')
                                         FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 13) AS width
          FROM benchmark)
    WHERE width > 0),
places AS (
    SELECT doc_id, width, unnest(starts) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts
          FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word
          FROM places JOIN windows USING (width, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_FOLDED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)),
reached AS (
    SELECT doc_id, doc_id AS target FROM docs
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(target) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""
