SELECT fine_id, amount, coalesce(named, f.paid) AS paid, return_id, named IS TRUE AND f.paid IS NOT TRUE AS changed
FROM fines f
LEFT JOIN (SELECT DISTINCT fine_id, true AS named FROM desk_requests WHERE kind = 'payment') USING (fine_id)
