WITH judged AS (
    SELECT seq,
           CASE WHEN request_date IS NULL OR loan_id IS NULL THEN 'null_value'
                WHEN due_date IS NULL THEN 'unknown_key'
                WHEN return_id IS NOT NULL OR count(request_date) OVER (PARTITION BY loan_id ORDER BY seq) > 1
                    THEN 'already_returned'
                ELSE 'accepted' END AS outcome,
           outcome = 'accepted' AND request_date > due_date AS fined,
           request_date - due_date AS days_late
    FROM (SELECT DISTINCT seq, request_date, loan_id FROM desk_requests WHERE kind = 'return')
    LEFT JOIN loans USING (loan_id)
    LEFT JOIN loan_returns USING (loan_id)
)
SELECT seq, outcome,
       CASE WHEN outcome = 'accepted' THEN
           (SELECT coalesce(max(return_id), 0) FROM loan_returns) + row_number() OVER (PARTITION BY outcome ORDER BY seq)
       END AS new_return_id,
       CASE WHEN fined THEN
           (SELECT coalesce(max(fine_id), 0) FROM fines) + row_number() OVER (PARTITION BY fined ORDER BY seq)
       END AS new_fine_id,
       CASE WHEN fined THEN days_late::DECIMAL(10, 2) END AS fine_amount
FROM judged
