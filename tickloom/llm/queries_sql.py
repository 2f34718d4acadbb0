"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE {WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id,
        translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, n, size,
            concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
        FROM (
            SELECT doc_id, len(words) AS size, unnest(words) AS word,
                generate_subscripts(words, 1) AS n
            FROM words
        )
        WINDOW text AS (PARTITION BY doc_id ORDER BY n)
    )
    WHERE n <= greatest(size - 2, 1)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH {WORDS_CTE},
numbered AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS n
    FROM words
),
passages AS (
    SELECT *, CASE WHEN n + 34 <= size THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) END AS passage
    FROM numbered
),
repeats AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM passages),
judged AS (
    SELECT doc_id, n, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY n ROWS 34 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
