WITH credits AS (
    FROM book_authors JOIN catalog_names ON name_id = author_id AND kind = 'author'
), returns AS (
    FROM loan_returns JOIN loans USING (loan_id) JOIN members USING (member_id)
), stock AS (
    FROM copies JOIN books USING (book_id)
)
SELECT 'book_catalog' AS report, count(*) AS row_count
FROM books
WHERE category_id IN (SELECT name_id FROM catalog_names WHERE kind = 'category')
  AND publisher_id IN (SELECT name_id FROM catalog_names WHERE kind = 'publisher')
UNION ALL SELECT 'books_with_authors', count(*) FROM credits JOIN books USING (book_id)
UNION ALL SELECT 'available_copies', count(*) FROM copies WHERE status = 'Disponible'
UNION ALL SELECT 'return_history', count(*) FROM returns JOIN stock USING (copy_id)
UNION ALL SELECT 'fine_ledger', count(*) FROM fines JOIN returns USING (return_id)
UNION ALL SELECT 'unpaid_fines', count(*) FROM fines JOIN returns USING (return_id) WHERE NOT paid
UNION ALL SELECT 'most_borrowed_titles', count(DISTINCT title) FROM loans JOIN stock USING (copy_id)
          WHERE loan_date >= DATE '2026-02-28'
UNION ALL SELECT 'author_title_counts', count(DISTINCT name) FROM credits
UNION ALL SELECT 'never_loaned_copies', count(*) FROM stock ANTI JOIN loans USING (copy_id)
UNION ALL SELECT 'employee_loans_latest_month', count(DISTINCT name) FROM loans JOIN employees USING (employee_id)
          WHERE last_day(loan_date) = (SELECT last_day(max(loan_date)) FROM loans)
