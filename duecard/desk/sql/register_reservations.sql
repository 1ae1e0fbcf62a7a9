WITH judged AS (
    SELECT DISTINCT seq,
           CASE WHEN status IS NULL THEN 'copy_not_found'
                WHEN status != 'Prestado' THEN 'copy_not_on_loan'
                WHEN request_date IS NULL OR member_id IS NULL THEN 'null_value'
                WHEN name IS NULL THEN 'unknown_key'
                ELSE 'accepted' END AS outcome
    FROM desk_requests LEFT JOIN copies USING (copy_id) LEFT JOIN members USING (member_id)
    WHERE kind = 'reservation'
)
SELECT seq, outcome,
       CASE WHEN outcome = 'accepted' THEN
           (SELECT coalesce(max(reservation_id), 0) FROM reservations) + row_number() OVER (PARTITION BY outcome ORDER BY seq)
       END AS new_reservation_id
FROM judged
