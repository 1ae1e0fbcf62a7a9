SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, author_id)::INT AS place,
       author_id, name AS author, count(*) AS loan_count
FROM loans
JOIN copies USING (copy_id)
JOIN books USING (book_id)
JOIN book_authors USING (book_id)
JOIN catalog_names ON name_id = author_id AND kind = 'author'
GROUP BY category_id, author_id, name
QUALIFY place <= 10
