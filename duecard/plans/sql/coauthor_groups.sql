WITH RECURSIVE links AS (
    SELECT DISTINCT a.author_id AS a, b.author_id AS b FROM book_authors a JOIN book_authors b USING (book_id)
), reached(author_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = author_id WHERE origin < b
), grouped AS (
    SELECT author_id, min(origin) AS group_id FROM reached GROUP BY author_id
), sizes AS (
    SELECT group_id, count(DISTINCT author_id) AS group_size, count(DISTINCT book_id) AS book_count
    FROM book_authors JOIN grouped USING (author_id)
    GROUP BY group_id
)
SELECT author_id, group_id, group_size, book_count FROM grouped JOIN sizes USING (group_id)
