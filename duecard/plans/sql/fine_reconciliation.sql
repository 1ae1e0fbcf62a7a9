SELECT return_id, loan_id,
       CASE WHEN return_date <= due_date THEN 'not_late'
            WHEN amount IS NULL THEN 'missing_fine'
            ELSE 'amount_differs' END AS finding,
       greatest(return_date - due_date, 0)::DECIMAL(10, 2) AS expected_amount,
       amount AS stored_amount
FROM loan_returns
JOIN loans USING (loan_id)
LEFT JOIN fines USING (return_id)
WHERE amount IS DISTINCT FROM CASE WHEN return_date > due_date THEN return_date - due_date END
