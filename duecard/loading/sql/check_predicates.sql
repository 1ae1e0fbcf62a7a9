-- include staged_cells.sql
SELECT line_id, table_name, 'publication_year' AS constraint_name
FROM cells
WHERE column_name = 'publication_year' AND try_cast(value AS INT) < 1000
UNION ALL
SELECT line_id, table_name, 'loan_dates'
FROM cells
GROUP BY line_id, table_name
HAVING max(value) FILTER (column_name = 'due_date') < max(value) FILTER (column_name = 'loan_date')
UNION ALL
SELECT line_id, table_name, 'fine_amount'
FROM cells
WHERE column_name = 'amount' AND try_cast(value AS DECIMAL(10, 2)) < 0
