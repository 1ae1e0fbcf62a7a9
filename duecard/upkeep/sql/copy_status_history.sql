WITH holds AS (
    SELECT copy_id, loan_id, loan_date, coalesce(min(return_date), DATE 'infinity') AS until
    FROM loans JOIN copies USING (copy_id) LEFT JOIN loan_returns USING (loan_id)
    GROUP BY ALL HAVING until > loan_date),
openings AS (
    SELECT *, (loan_date <= max(until) OVER (PARTITION BY copy_id ORDER BY loan_date, loan_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE AS opens
    FROM holds),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY copy_id ORDER BY loan_date, loan_id) AS spell FROM openings),
spells AS (SELECT copy_id, min(loan_date) AS since, max(until) AS until, count(*) AS loans FROM numbered GROUP BY copy_id, spell),
stretches AS (
    SELECT copy_id, 'Prestado' AS status, since AS valid_from, loans AS loan_count FROM spells
    UNION ALL SELECT copy_id, 'Disponible', until, 0 FROM spells WHERE isfinite(until)
    UNION ALL SELECT copy_id, 'Disponible', NULL, 0 FROM copies)
SELECT copy_id, (row_number() OVER in_time)::INT AS version, status, valid_from,
       lead(valid_from) OVER in_time AS valid_to, loan_count
FROM stretches WINDOW in_time AS (PARTITION BY copy_id ORDER BY valid_from NULLS FIRST)
