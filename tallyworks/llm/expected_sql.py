"""DuckDB reference SQL for the corpus queries whose expected results can be fully expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SEPARATED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
)

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
    item_windows AS (
        SELECT DISTINCT item_id, width, array_to_string(words[start:start + width - 1], ' ') AS passage
        FROM items, unnest(range(1, len(words) - width + 2)) AS starts(start)
        WHERE width > 0),
    widths AS (SELECT DISTINCT width FROM item_windows),
    text_windows AS (
        SELECT doc_id, unnest(starts) AS start,
            unnest(list_transform(starts, lambda n: array_to_string(words[n:n + width - 1], ' '))) AS passage
        FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM texts, widths)),
    hit_words AS (
        SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS word
        FROM text_windows JOIN item_windows USING (passage)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item) AS items_hit,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM hit_words GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items_hit, 0) AS n_items,
        sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_SEPARATED_WORDS} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words), 2)), lambda first: array_to_string(words[first:first + 1], ' '))) AS shingle
        FROM texts WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, other FROM reachable JOIN links ON reached = one)
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
        doc_id = min(reached) AS kept
    FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""
