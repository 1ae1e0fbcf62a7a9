SELECT loan_id, member_id, copy_id, due_date, (clock - due_date)::INT AS days_overdue
FROM (SELECT *, max(loan_date) OVER () AS clock FROM loans)
ANTI JOIN loan_returns USING (loan_id)
WHERE due_date < clock
