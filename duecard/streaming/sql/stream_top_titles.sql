SELECT loan_month,
       row_number() OVER (PARTITION BY loan_month ORDER BY count(*) DESC, title)::INT AS place,
       title, count(*) AS loan_count
FROM (SELECT copy_id, date_trunc('month', loan_date)::DATE AS loan_month FROM loans)
JOIN copies USING (copy_id)
JOIN books USING (book_id)
GROUP BY loan_month, title
QUALIFY place <= 10
