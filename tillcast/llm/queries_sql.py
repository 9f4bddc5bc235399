"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT doc_id, item_id, is_item, size, unnest([
        {'first': first, 'phrase': array_to_string(words[first:first + size - 1], ' ')}
        FOR first IN range(1, len(words) - size + 2)
    ], recursive := true)
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.first, d.first + d.size)) AS word
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE NOT is_item
"""
