-- include staged_cells.sql
SELECT table_name, value AS shared_value, count(*) AS line_count, min(line_id) AS first_line_id
FROM cells
WHERE role = 'unique' AND value IS NOT NULL
GROUP BY table_name, value
HAVING count(*) > 1
