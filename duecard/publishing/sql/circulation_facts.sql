SELECT loan_id, date_trunc('month', loan_date)::DATE AS loan_month, loan_date, member_id, book_id, title,
       name AS category, return_date,
       CASE WHEN return_date IS NOT NULL THEN greatest(return_date - due_date, 0)::INT END AS days_late,
       amount AS fine_amount, paid AS fine_paid
FROM loans
LEFT JOIN copies USING (copy_id)
LEFT JOIN books USING (book_id)
LEFT JOIN catalog_names ON name_id = category_id AND kind = 'category'
LEFT JOIN loan_returns USING (loan_id)
LEFT JOIN fines USING (return_id)
