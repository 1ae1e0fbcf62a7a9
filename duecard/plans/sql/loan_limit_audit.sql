SELECT l.loan_id, l.member_id, l.loan_date, count(*) AS held_before
FROM loans l
JOIN (FROM loans LEFT JOIN loan_returns USING (loan_id)) held
  ON held.member_id = l.member_id
 AND (held.loan_date < l.loan_date OR held.loan_date = l.loan_date AND held.loan_id < l.loan_id)
 AND (held.return_date IS NULL OR held.return_date > l.loan_date)
GROUP BY ALL
HAVING count(*) >= 3
