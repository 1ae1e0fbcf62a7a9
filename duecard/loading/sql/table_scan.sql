-- include staged_cells.sql
SELECT line_id,
       max(value) FILTER (column_name = 'loan_id')::BIGINT AS loan_id,
       max(value) FILTER (column_name = 'loan_date')::DATE AS loan_date,
       max(value) FILTER (column_name = 'due_date')::DATE AS due_date,
       max(value) FILTER (column_name = 'member_id')::BIGINT AS member_id,
       max(value) FILTER (column_name = 'copy_id')::BIGINT AS copy_id,
       max(value) FILTER (column_name = 'employee_id')::BIGINT AS employee_id,
       count(column_name) = 0 OR count(text) > count(value) AS corrupt
FROM (SELECT DISTINCT line_id FROM import_rows WHERE table_name = 'loans')
LEFT JOIN cells USING (line_id)
GROUP BY line_id
