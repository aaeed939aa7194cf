"""DuckDB queries for the corpus reports that can be expressed in SQL."""

BENCHMARK_OVERLAP = r"""
    WITH texts AS (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    ), worded AS (
        SELECT side, id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM texts
    ), windows AS (
        SELECT id AS item_id, least(len(words), 10) AS n,
               unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
        FROM worded WHERE side = 'item' AND len(words) > 0
    ), runs AS (
        SELECT id AS doc_id, n, unnest(range(1, len(words) - n + 2)) AS first,
               unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
        FROM worded, (SELECT DISTINCT n FROM windows) WHERE side = 'document'
    ), hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM (
            SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + n)) AS word
            FROM runs JOIN windows USING (n, phrase)
        )
        GROUP BY doc_id
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
    FROM worded LEFT JOIN hits ON id = doc_id WHERE side = 'document'
"""

DOCUMENT_COMPONENTS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM worded WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
    ), reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON target = one
    )
    SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
