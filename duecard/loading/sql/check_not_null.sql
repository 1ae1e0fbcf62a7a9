-- include staged_cells.sql
SELECT line_id, column_name, table_name FROM cells WHERE text IS NULL AND column_name != 'paid'
