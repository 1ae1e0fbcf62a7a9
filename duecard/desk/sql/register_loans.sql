-- The requests that can succeed at all are walked in order, carrying what has been lent so far.
WITH RECURSIVE accounts AS (
    SELECT member_id, count(*) - count(return_id) AS held, bool_or(NOT paid) AS in_debt
    FROM loans LEFT JOIN loan_returns USING (loan_id) LEFT JOIN fines USING (return_id)
    GROUP BY member_id
), requests AS MATERIALIZED (
    SELECT DISTINCT seq, member_id, copy_id, status, coalesce(held, 0) AS held, in_debt IS TRUE AS in_debt,
           CASE WHEN request_date IS NULL OR due_date IS NULL
                  OR member_id IS NULL OR copy_id IS NULL OR employee_id IS NULL THEN 'null_value'
                WHEN due_date < request_date THEN 'invalid_dates'
                WHEN m.name IS NULL OR status IS NULL OR e.name IS NULL THEN 'unknown_key' END AS fault
    FROM desk_requests
    LEFT JOIN members m USING (member_id)
    LEFT JOIN employees e USING (employee_id)
    LEFT JOIN copies USING (copy_id)
    LEFT JOIN accounts USING (member_id)
    WHERE kind = 'loan'
), hopeful AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY seq) AS turn
    FROM requests
    WHERE status = 'Disponible' AND held < 3 AND NOT in_debt AND fault IS NULL
), walk(turn, granted, borrowers, lent) AS (
    SELECT 0::BIGINT, false, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT h.turn,
           NOT list_contains(lent, copy_id) AND held + len(list_filter(borrowers, lambda b: b = member_id)) < 3 AS fits,
           if(fits, list_append(borrowers, member_id), borrowers),
           if(fits, list_append(lent, copy_id), lent)
    FROM walk w JOIN hopeful h ON h.turn = w.turn + 1
), new_loans AS MATERIALIZED (
    SELECT seq, member_id, copy_id,
           (SELECT coalesce(max(loan_id), 0) FROM loans) + row_number() OVER (ORDER BY seq) AS new_loan_id
    FROM hopeful JOIN walk USING (turn)
    WHERE granted
)
SELECT r.seq,
       CASE WHEN status != 'Disponible'
              OR EXISTS (FROM new_loans n WHERE n.copy_id = r.copy_id AND n.seq < r.seq) THEN 'copy_unavailable'
            WHEN held + (SELECT count(*) FROM new_loans n WHERE n.member_id = r.member_id AND n.seq < r.seq) >= 3
                THEN 'loan_limit'
            WHEN in_debt THEN 'unpaid_fines'
            ELSE coalesce(fault, 'accepted') END AS outcome,
       own.new_loan_id
FROM requests r
LEFT JOIN new_loans own ON own.seq = r.seq
