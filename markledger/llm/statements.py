"""Reference implementations of the queries in DuckDB SQL, over views named after the tables."""

EXACT_DUPLICATE_GROUPS = """
WITH folded AS (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
)
SELECT doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""

BENCHMARK_MATCHES = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM documents
),
item_terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM benchmark
),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, count(*) AS terms FROM doc_terms),
norms AS (
    SELECT doc_id, 50 + 50 * count(*) * (SELECT docs FROM corpus) // (SELECT terms FROM corpus) AS m
    FROM doc_terms
    GROUP BY doc_id
),
postings AS (
    SELECT term, doc_id, count(*) AS tf
    FROM doc_terms
    WHERE term IN (SELECT term FROM item_terms)
    GROUP BY ALL
),
weights AS (
    SELECT term,
        floor(1000 * ln((2 * (SELECT docs FROM corpus) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings
    GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM item_terms
    JOIN weights USING (term)
    JOIN postings USING (term)
    JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""
