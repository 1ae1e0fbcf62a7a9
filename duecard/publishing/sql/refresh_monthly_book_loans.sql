SELECT date_trunc('month', loan_date)::DATE AS loan_month, book_id, count(*) AS loan_count, max(loan_id) AS last_loan_id
FROM loans
JOIN copies USING (copy_id)
GROUP BY ALL
