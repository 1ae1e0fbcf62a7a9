SELECT title, count(*) AS loan_count
FROM loans
JOIN copies USING (copy_id)
JOIN books USING (book_id)
WHERE loan_date >= DATE '2026-02-28'
GROUP BY title
ORDER BY loan_count DESC, title
