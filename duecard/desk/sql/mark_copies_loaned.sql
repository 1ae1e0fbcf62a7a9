SELECT * REPLACE (if(copy_id IN (SELECT copy_id FROM desk_requests WHERE kind = 'loan'), 'Prestado', status) AS status)
FROM copies
