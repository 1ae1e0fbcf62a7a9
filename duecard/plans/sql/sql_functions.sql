SELECT seq, member_id,
       (SELECT count(*) FROM loans l WHERE l.member_id = r.member_id) AS loan_count,
       EXISTS (
           FROM fines JOIN loan_returns USING (return_id) JOIN loans l USING (loan_id)
           WHERE NOT paid AND l.member_id = r.member_id
       ) AS has_unpaid_fines,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) FROM fines) AS total_fines
FROM (SELECT DISTINCT seq, member_id FROM desk_requests WHERE kind = 'loan') r
