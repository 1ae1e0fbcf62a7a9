SELECT 'most_borrowed_titles' AS report, * FROM (
-- include most_borrowed_titles.sql
) ranking(name, loan_count)
UNION ALL
SELECT 'employee_loans_latest_month' AS report, * FROM (
-- include employee_loans_latest_month.sql
) ranking(name, loan_count)
