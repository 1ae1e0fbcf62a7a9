SELECT loan_id, member_id, lower(email) AS email, title,
       (DATE '2026-05-31' - due_date)::INT AS days_overdue,
       days_overdue::DECIMAL(10, 2) AS accrued_amount
FROM loans
LEFT JOIN members USING (member_id)
LEFT JOIN copies USING (copy_id)
LEFT JOIN books USING (book_id)
ANTI JOIN loan_returns USING (loan_id)
WHERE due_date < DATE '2026-05-31'
