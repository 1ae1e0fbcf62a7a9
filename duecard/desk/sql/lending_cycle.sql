WITH eligible AS (
    SELECT member_id, count(loan_id) AS earlier_loans, row_number() OVER (ORDER BY member_id) AS k
    FROM members
    LEFT JOIN loans USING (member_id)
    LEFT JOIN loan_returns USING (loan_id)
    LEFT JOIN fines USING (return_id)
    GROUP BY member_id
    HAVING count(loan_id) - count(return_id) < 3 AND count(*) FILTER (NOT paid) = 0
), available AS (
    SELECT copy_id, row_number() OVER (ORDER BY copy_id) AS k FROM copies WHERE status = 'Disponible'
)
SELECT member_id, copy_id,
       (SELECT min(m.member_id) FROM (FROM members ORDER BY member_id LIMIT 2) m WHERE m.member_id != eligible.member_id)
           AS reserver_id,
       (SELECT coalesce(max(loan_id), 0) FROM loans) + k AS loan_id,
       (SELECT coalesce(max(reservation_id), 0) FROM reservations) + k AS reservation_id,
       (SELECT coalesce(max(return_id), 0) FROM loan_returns) + k AS return_id,
       (SELECT coalesce(max(fine_id), 0) FROM fines) + k AS fine_id,
       3::DECIMAL(10, 2) AS amount, true AS paid, 'Disponible' AS status, earlier_loans + 1 AS loan_count
FROM eligible
JOIN available USING (k)
WHERE EXISTS (FROM employees) AND (SELECT count(*) FROM members) > 1
