-- The 50 best documents for each benchmark item, every document scored for every term.
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY ALL
), sizes AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY ALL
), totals AS (
    SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM sizes
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM wanted JOIN postings USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
