SELECT name AS employee, count(*) AS loan_count
FROM loans
JOIN employees USING (employee_id)
WHERE last_day(loan_date) = (SELECT last_day(max(loan_date)) FROM loans)
GROUP BY name
ORDER BY loan_count DESC, employee
