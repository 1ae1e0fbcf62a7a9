SELECT r.reservation_id, l.loan_id,
       CASE WHEN l.loan_id IS NULL THEN 'no_loan'
            WHEN l.return_date < r.reservation_date THEN 'already_back'
            WHEN l.member_id = r.member_id THEN 'own_loan'
            ELSE 'ok' END AS finding
FROM reservations r
LEFT JOIN (FROM loans LEFT JOIN loan_returns USING (loan_id)) l
  ON l.copy_id = r.copy_id AND l.loan_date <= r.reservation_date
QUALIFY row_number() OVER (PARTITION BY r.reservation_id ORDER BY l.loan_date DESC, l.loan_id DESC) = 1
