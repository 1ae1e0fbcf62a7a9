WITH readers AS (
    SELECT book_id, member_id, count(*) OVER (PARTITION BY book_id) AS readers
    FROM (SELECT DISTINCT book_id, member_id FROM loans JOIN copies USING (copy_id))
    QUALIFY readers >= 5
)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS shared_readers,
       count(*) / (a.readers + b.readers - count(*)) AS similarity
FROM readers a
JOIN readers b ON a.member_id = b.member_id AND a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.readers, b.readers
HAVING similarity >= 0.5
