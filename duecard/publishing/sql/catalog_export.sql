WITH credited AS (
    SELECT book_id, list(name ORDER BY author_id) AS names
    FROM book_authors JOIN catalog_names ON name_id = author_id AND kind = 'author'
    GROUP BY book_id
), shelved AS (
    SELECT book_id, list_sort(list(DISTINCT shelf)) AS places FROM copies WHERE status = 'Disponible' GROUP BY book_id
)
SELECT book_id, title, publication_year, coalesce(names, []) AS authors, coalesce(places, []) AS shelves
FROM books
LEFT JOIN credited USING (book_id)
LEFT JOIN shelved USING (book_id)
