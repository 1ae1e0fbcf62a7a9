WITH requests AS (SELECT DISTINCT * FROM desk_requests),
lendings AS (
    SELECT *, CASE
        WHEN request_date IS NULL OR member_id IS NULL OR copy_id IS NULL
          OR kind = 'loan' AND (due_date IS NULL OR employee_id IS NULL) THEN 'null_value'
        WHEN kind = 'loan' AND due_date < request_date THEN 'invalid_dates'
        WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'unknown_member'
        WHEN copy_id NOT IN (SELECT copy_id FROM copies) THEN 'unknown_copy'
        WHEN kind = 'loan' AND employee_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_employee'
        ELSE 'inserted' END AS outcome
    FROM requests WHERE kind IN ('loan', 'reservation')),
all_loans AS (
    SELECT loan_id, copy_id, due_date, NULL::BIGINT AS since FROM loans
    UNION ALL
    SELECT (SELECT coalesce(max(loan_id), 0) FROM loans) + row_number() OVER (ORDER BY seq), copy_id, due_date, seq
    FROM lendings WHERE kind = 'loan' AND outcome = 'inserted'),
returns AS (
    SELECT r.seq, r.kind, l.copy_id, r.request_date - l.due_date AS days_late, CASE
        WHEN r.request_date IS NULL OR r.loan_id IS NULL THEN 'null_value'
        WHEN l.loan_id IS NULL THEN 'unknown_loan'
        WHEN r.loan_id IN (SELECT loan_id FROM loan_returns)
          OR count(r.request_date) OVER (PARTITION BY l.loan_id ORDER BY r.seq) > 1 THEN 'already_returned'
        ELSE 'inserted' END AS outcome
    FROM requests r LEFT JOIN all_loans l ON l.loan_id = r.loan_id AND (l.since IS NULL OR l.since < r.seq)
    WHERE r.kind = 'return'),
judged AS (
    SELECT seq, kind, copy_id, days_late, outcome FROM returns
    UNION ALL SELECT seq, kind, copy_id, NULL, outcome FROM lendings),
statuses AS (
    SELECT copy_id, arg_max(if(kind = 'loan', 'Prestado', 'Disponible'), seq) AS status
    FROM judged JOIN copies USING (copy_id) WHERE outcome = 'inserted' AND kind != 'reservation' GROUP BY copy_id)
SELECT seq, kind, outcome,
       if(outcome = 'inserted', row_number() OVER (PARTITION BY kind, outcome ORDER BY seq) + coalesce(CASE kind
           WHEN 'loan' THEN (SELECT max(loan_id) FROM loans)
           WHEN 'return' THEN (SELECT max(return_id) FROM loan_returns)
           ELSE (SELECT max(reservation_id) FROM reservations) END, 0), NULL) AS new_id,
       if(outcome = 'inserted' AND days_late > 0, days_late, NULL)::DECIMAL(10, 2) AS fine_amount,
       if(outcome = 'inserted' AND kind != 'reservation', status, NULL) AS final_status
FROM judged LEFT JOIN statuses USING (copy_id)
