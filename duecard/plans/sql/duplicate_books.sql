WITH identities AS (
    SELECT book_id, trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS title, list_sort(list(author_id)) AS authors
    FROM books JOIN book_authors USING (book_id)
    GROUP BY ALL
)
SELECT book_id, min(book_id) OVER same AS keep_book_id, count(*) OVER same AS group_size
FROM identities
WINDOW same AS (PARTITION BY title, authors)
QUALIFY group_size > 1
