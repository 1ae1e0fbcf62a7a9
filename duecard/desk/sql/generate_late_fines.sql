SELECT return_id, (return_date - due_date)::DECIMAL(10, 2) AS amount, false AS paid
FROM loan_returns
JOIN loans USING (loan_id)
WHERE return_date > due_date
