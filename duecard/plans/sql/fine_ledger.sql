SELECT fine_id, amount, paid, name AS member
FROM fines
JOIN loan_returns USING (return_id)
JOIN loans USING (loan_id)
JOIN members USING (member_id)
