SELECT r.seq, c.status AS copy_status, l.copy_id AS loan_copy_id, l.due_date AS loan_due_date, f.paid AS fine_paid
FROM (SELECT DISTINCT * FROM desk_requests) r
LEFT JOIN copies c ON c.copy_id = r.copy_id
LEFT JOIN loans l ON l.loan_id = r.loan_id
LEFT JOIN fines f ON f.fine_id = r.fine_id
