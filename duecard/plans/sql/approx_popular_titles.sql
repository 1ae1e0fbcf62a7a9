SELECT title, count(*) AS estimated_loans, (sum(count(*)) OVER ())::BIGINT AS total_loans
FROM loans
JOIN copies USING (copy_id)
JOIN books USING (book_id)
GROUP BY title
QUALIFY estimated_loans * 2000 >= total_loans
