-- Every item is scored against every document that shares a term with it.
WITH occurrences AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark)
),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM occurrences WHERE NOT is_item GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS own_length FROM postings GROUP BY ALL),
corpus AS (SELECT count(*) AS n, sum(own_length) AS total_length FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM postings, corpus GROUP BY term, n
),
scores AS (
    SELECT id AS item_id, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * own_length * n // total_length))))::BIGINT AS score
    FROM occurrences JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), corpus
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
