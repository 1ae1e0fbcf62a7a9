WITH copies_out AS (
    SELECT copy_id, max(loan_date) AS out_since FROM loans ANTI JOIN loan_returns USING (loan_id) GROUP BY copy_id
), waiting AS (
    SELECT copy_id, member_id, reservation_id, reservation_date
    FROM reservations JOIN copies_out USING (copy_id)
    WHERE reservation_date >= out_since
    QUALIFY row_number() OVER (PARTITION BY copy_id, member_id ORDER BY reservation_date, reservation_id) = 1
)
SELECT *, row_number() OVER (PARTITION BY copy_id ORDER BY reservation_date, reservation_id)::INT AS queue_place
FROM waiting
