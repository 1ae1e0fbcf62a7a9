WITH copies_in_demand AS (
    SELECT copy_id FROM loans WHERE loan_date >= DATE '2025-06-01'
    UNION SELECT copy_id FROM reservations WHERE reservation_date >= DATE '2025-06-01'
    UNION SELECT copy_id FROM loans ANTI JOIN loan_returns USING (loan_id)
)
SELECT book_id, title, count(DISTINCT copy_id) AS copy_count, max(loan_date) AS last_loan_date
FROM books
JOIN copies USING (book_id)
LEFT JOIN loans USING (copy_id)
WHERE book_id NOT IN (SELECT book_id FROM copies JOIN copies_in_demand USING (copy_id))
GROUP BY book_id, title
