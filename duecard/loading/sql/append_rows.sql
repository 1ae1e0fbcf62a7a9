FROM loans
UNION ALL
SELECT (SELECT coalesce(max(loan_id), 0) FROM loans) + row_number() OVER (ORDER BY seq),
       request_date, due_date, member_id, copy_id, employee_id
FROM (SELECT DISTINCT * FROM desk_requests WHERE kind = 'loan')
SEMI JOIN members USING (member_id)
SEMI JOIN copies USING (copy_id)
SEMI JOIN employees USING (employee_id)
WHERE due_date >= request_date
