SELECT member_id,
       member_id IN (
           SELECT member_id FROM fines JOIN loan_returns USING (return_id) JOIN loans USING (loan_id) WHERE NOT paid
       ) AS has_unpaid_fines
FROM members
