SELECT loan_id, count(fine_id) AS fine_count
FROM loans
LEFT JOIN loan_returns USING (loan_id)
LEFT JOIN fines USING (return_id)
GROUP BY loan_id
