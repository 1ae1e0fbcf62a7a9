WITH due AS (
    SELECT book_id, min(due_date) AS next_due_date
    FROM loans JOIN copies USING (copy_id) ANTI JOIN loan_returns USING (loan_id)
    GROUP BY book_id
)
SELECT book_id,
       count(copy_id) AS copy_count,
       count(*) FILTER (status = 'Disponible') AS available,
       count(*) FILTER (status = 'Prestado') AS on_loan,
       copy_count - available - on_loan AS other_status,
       next_due_date
FROM books
LEFT JOIN copies USING (book_id)
LEFT JOIN due USING (book_id)
GROUP BY book_id, next_due_date
