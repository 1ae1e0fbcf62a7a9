WITH texts AS (
    SELECT doc_id,
           coalesce(source, '') AS part,
           coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id,
           part,
           if(len(words) < 50, 'A', '')
               || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
               || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
               || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
               || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts
), alike AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM judged LEFT JOIN labels USING (doc_id)
    GROUP BY part, failed
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT alike.*,
           filter_order,
           step::INTEGER AS step,
           filter_order[step] AS letter,
           contains(failed, filter_order[step]) AS fails_here,
           translate(failed, left(filter_order, step - 1), '') != failed AS gone_before
    FROM alike, orders, range(1, 6) steps(step)
), counts AS (
    SELECT part, filter_order, step, letter,
           sum(if(fails_here OR gone_before, 0, n))::BIGINT AS kept,
           sum(if(fails_here AND NOT gone_before, n, 0))::BIGINT AS removed,
           sum(if(fails_here AND gone_before, n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(fails_here AND NOT gone_before, good, 0))::BIGINT AS good_lost,
           sum(if(fails_here AND NOT gone_before, toxic, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
