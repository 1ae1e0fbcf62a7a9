SELECT name AS author, count(*) AS title_count
FROM book_authors
JOIN catalog_names ON name_id = author_id AND kind = 'author'
GROUP BY name
ORDER BY title_count DESC, author
