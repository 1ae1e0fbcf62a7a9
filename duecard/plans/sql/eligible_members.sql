SELECT member_id
FROM members
LEFT JOIN loans USING (member_id)
LEFT JOIN loan_returns USING (loan_id)
LEFT JOIN fines USING (return_id)
GROUP BY member_id
HAVING count(loan_id) - count(return_id) < 3 AND count(*) FILTER (NOT paid) = 0
