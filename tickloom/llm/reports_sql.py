"""Brute-force DuckDB reference queries for the corpus reports expressible in SQL. They compare all windows and pairs."""

BENCHMARK_DECONTAMINATION = r"""
    WITH texts AS (
        SELECT true AS is_document, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
        UNION ALL
        SELECT false, row_number() OVER (), item_id, text FROM benchmark
    ), worded AS MATERIALIZED (
        SELECT is_document, row_no, id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts
    ), items AS (
        SELECT id, words, least(len(words), 10) AS width FROM worded WHERE NOT is_document AND len(words) > 0
    ), item_windows AS (
        SELECT id AS item_id, unnest(list_transform(range(1, len(words) - width + 2),
            lambda place: array_to_string(words[place:place + width - 1], ' '))) AS passage
        FROM items
    ), document_windows AS (
        SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS start,
               unnest(list_transform(range(1, len(words) - width + 2),
                   lambda place: array_to_string(words[place:place + width - 1], ' '))) AS passage
        FROM worded, (SELECT DISTINCT width FROM items)
        WHERE is_document
    ), hits AS (
        SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
        FROM (
            SELECT row_no, item_id, unnest(range(start, start + width)) AS place
            FROM document_windows JOIN item_windows USING (passage)
        )
        GROUP BY row_no
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM worded LEFT JOIN hits USING (row_no)
    WHERE is_document
"""

SUBSTRING_DEDUP = r"""
    WITH worded AS (
        SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
        FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ), judged AS (
        SELECT doc_id, place, word,
               passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
        FROM windows
    ), marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""

EXACT_TOP_K = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
        WHERE query.vec_id % 100 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
           vec_id, score
    FROM scored
    QUALIFY rank <= 10
"""
