-- Every document is put through every order of the five filters.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
),
applied AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_filter([1, 2, 3, 4, 5], lambda n: contains(failed, filter_order[n]))[1], 6) AS goes_at
    FROM judged, steps
),
counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (goes_at > step) AS kept,
           count(*) FILTER (goes_at = step) AS removed,
           count(*) FILTER (goes_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (goes_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (goes_at = step AND toxic = 1) AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
