SELECT member_id, count(loan_id) AS loan_count
FROM members
LEFT JOIN loans USING (member_id)
GROUP BY member_id
