-- include staged_cells.sql
SELECT line_id, column_name, table_name, try_cast(value AS BIGINT) AS missing_id
FROM cells link
WHERE parent IS NOT NULL
  AND value IS NOT NULL
  AND NOT EXISTS (FROM cells k WHERE k.role = 'key' AND k.table_name = link.parent AND k.value = link.value)
