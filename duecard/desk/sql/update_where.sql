WITH copies_out AS (
    SELECT copy_id FROM loans ANTI JOIN loan_returns USING (loan_id)
)
SELECT * REPLACE (if(copy_id IN (FROM copies_out), 'Prestado', status) AS status) FROM copies
