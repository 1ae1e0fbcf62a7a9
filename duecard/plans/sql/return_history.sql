-- DuckDB maps ß to ẞ, where Unicode's full rules give SS.
SELECT return_id, upper(replace(name, 'ß', 'SS')) AS member, title, return_date
FROM loan_returns
JOIN loans USING (loan_id)
JOIN members USING (member_id)
JOIN copies USING (copy_id)
JOIN books USING (book_id)
