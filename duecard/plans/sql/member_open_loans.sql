SELECT member_id, count(loan_id) AS open_loans
FROM members
LEFT JOIN (FROM loans ANTI JOIN loan_returns USING (loan_id)) USING (member_id)
GROUP BY member_id
