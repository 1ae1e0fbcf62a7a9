WITH returned AS (
    SELECT l.copy_id FROM desk_requests JOIN loans l USING (loan_id) WHERE kind = 'return'
)
SELECT * REPLACE (if(copy_id IN (FROM returned), 'Disponible', status) AS status) FROM copies
