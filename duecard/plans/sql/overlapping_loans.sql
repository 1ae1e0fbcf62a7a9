SELECT l.loan_id, l.copy_id, l.loan_date,
       count(*) AS blocking_loans,
       first(blocker.loan_id ORDER BY blocker.loan_date, blocker.loan_id) AS first_blocking_loan_id
FROM loans l
JOIN (FROM loans LEFT JOIN loan_returns USING (loan_id)) blocker
  ON blocker.copy_id = l.copy_id
 AND (blocker.loan_date < l.loan_date OR blocker.loan_date = l.loan_date AND blocker.loan_id < l.loan_id)
 AND (blocker.return_date IS NULL OR blocker.return_date > l.loan_date)
GROUP BY ALL
