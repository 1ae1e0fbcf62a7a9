WITH rebuilt AS (
    SELECT copy_id, status AS old_status,
           if(copy_id IN (SELECT copy_id FROM loans ANTI JOIN loan_returns USING (loan_id)), 'Prestado', 'Disponible') AS status
    FROM copies
)
SELECT *, status != old_status AS changed FROM rebuilt
