WITH days_of_loans AS (
    SELECT copy_id, unnest(range(loan_date, coalesce(return_date, DATE '2026-06-01'), INTERVAL 1 DAY))::DATE AS day
    FROM loans LEFT JOIN loan_returns USING (loan_id)
)
SELECT copy_id, book_id,
       count(DISTINCT day) FILTER (day BETWEEN DATE '2025-06-01' AND DATE '2026-05-31')::INT AS days_out,
       days_out / 365 AS utilization
FROM copies
LEFT JOIN days_of_loans USING (copy_id)
GROUP BY copy_id, book_id
