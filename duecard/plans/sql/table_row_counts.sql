SELECT 'categories' AS table_name, count(*) AS total FROM catalog_names WHERE kind = 'category'
UNION ALL SELECT 'publishers', count(*) FROM catalog_names WHERE kind = 'publisher'
UNION ALL SELECT 'authors', count(*) FROM catalog_names WHERE kind = 'author'
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'books', count(*) FROM books
UNION ALL SELECT 'book_authors', count(*) FROM book_authors
UNION ALL SELECT 'copies', count(*) FROM copies
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'loan_returns', count(*) FROM loan_returns
UNION ALL SELECT 'fines', count(*) FROM fines
UNION ALL SELECT 'reservations', count(*) FROM reservations
