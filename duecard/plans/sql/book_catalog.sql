-- DuckDB maps ß to ẞ, where Unicode's full rules give SS.
SELECT b.book_id, upper(replace(b.title, 'ß', 'SS')) AS title, c.name AS category, p.name AS publisher
FROM books b
JOIN catalog_names c ON c.name_id = b.category_id AND c.kind = 'category'
JOIN catalog_names p ON p.name_id = b.publisher_id AND p.kind = 'publisher'
