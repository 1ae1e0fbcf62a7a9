-- include staged_cells.sql
SELECT table_name, row_key, count(*) AS line_count, min(line_id) AS first_line_id
FROM (
    SELECT line_id, table_name, string_agg(value, ',' ORDER BY column_name DESC) AS row_key
    FROM cells
    WHERE role = 'key'
    GROUP BY line_id, table_name
    HAVING count(value) = count(*)
)
GROUP BY table_name, row_key
HAVING count(*) > 1
