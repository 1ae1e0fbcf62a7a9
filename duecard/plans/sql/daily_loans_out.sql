WITH lent AS (
    FROM loans JOIN copies USING (copy_id) JOIN books USING (book_id) LEFT JOIN loan_returns USING (loan_id)
), days AS (
    SELECT category_id, unnest(generate_series(DATE '2024-01-01', DATE '2026-05-31', INTERVAL 1 DAY))::DATE AS calendar_day
    FROM (SELECT DISTINCT category_id FROM lent)
)
SELECT d.category_id, calendar_day, count(loan_id) AS loans_out, count(*) FILTER (due_date < calendar_day) AS overdue
FROM days d
LEFT JOIN lent l
  ON l.category_id = d.category_id AND loan_date <= calendar_day AND coalesce(return_date, 'infinity') > calendar_day
GROUP BY ALL
