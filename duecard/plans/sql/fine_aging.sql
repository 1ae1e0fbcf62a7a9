SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365' ELSE '366+' END
           AS age_band,
       count(*) AS fine_count,
       count(DISTINCT member_id) AS member_count,
       sum(amount)::DECIMAL(20, 2) AS unpaid_amount
FROM fines
JOIN (SELECT *, DATE '2026-05-31' - return_date AS age FROM loan_returns) USING (return_id)
JOIN loans USING (loan_id)
WHERE NOT paid
GROUP BY age_band
