WITH debts AS (
    SELECT member_id, return_date, amount
    FROM fines JOIN loan_returns USING (return_id) JOIN loans USING (loan_id)
    WHERE NOT paid
)
SELECT loan_id, member_id, loan_date, count(*) AS fines_owed, sum(amount)::DECIMAL(20,2) AS amount_owed
FROM loans JOIN debts USING (member_id)
WHERE return_date < loan_date
GROUP BY ALL
