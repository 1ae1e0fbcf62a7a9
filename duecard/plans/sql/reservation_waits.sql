SELECT r.reservation_id, r.book_id, l.loan_id, (l.loan_date - r.reservation_date)::INT AS wait_days
FROM (FROM reservations JOIN copies USING (copy_id)) r
LEFT JOIN (FROM loans JOIN copies USING (copy_id)) l
  ON l.member_id = r.member_id AND l.book_id = r.book_id AND l.loan_date >= r.reservation_date
QUALIFY row_number() OVER (PARTITION BY r.reservation_id ORDER BY l.loan_date, l.loan_id) = 1
