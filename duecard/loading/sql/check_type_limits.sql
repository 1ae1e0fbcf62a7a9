-- include staged_cells.sql
SELECT line_id, column_name, table_name, if(type = 'string', 'too_long', 'bad_value') AS problem
FROM cells
WHERE text IS NOT NULL AND value IS NULL
