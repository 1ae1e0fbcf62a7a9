-- include staged_cells.sql
SELECT line_id, a.value::DECIMAL(10, 2) AS amount, if(p.present, p.value::BOOLEAN, false) AS paid, NOT p.present AS defaulted
FROM cells a
JOIN cells p USING (line_id)
WHERE a.column_name = 'amount' AND p.column_name = 'paid'
