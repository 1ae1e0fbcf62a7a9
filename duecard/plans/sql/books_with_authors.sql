-- DuckDB maps ß to ẞ, where Unicode's full rules give SS.
SELECT upper(replace(title, 'ß', 'SS')) AS title, name AS author
FROM book_authors
JOIN books USING (book_id)
JOIN catalog_names ON name_id = author_id AND kind = 'author'
