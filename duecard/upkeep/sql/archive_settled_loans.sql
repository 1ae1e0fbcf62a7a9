WITH accounts AS (
    SELECT member_id, loan_date, sum(amount) AS amount,
           count(return_date) > 0 AND loan_date < DATE '2025-06-01' AND max(return_date) < DATE '2025-06-01'
               AND count(fine_id) = count(fine_id) FILTER (paid) AS archived
    FROM loans LEFT JOIN loan_returns USING (loan_id) LEFT JOIN fines USING (return_id)
    GROUP BY loan_id, member_id, loan_date)
SELECT member_id,
       count(*) FILTER (NOT archived) AS live_loans,
       count(*) FILTER (archived) AS archived_loans,
       coalesce(sum(amount) FILTER (NOT archived), 0)::DECIMAL(20, 2) AS live_fines,
       coalesce(sum(amount) FILTER (archived), 0)::DECIMAL(20, 2) AS archived_fines,
       min(loan_date) FILTER (NOT archived) AS oldest_live_date
FROM accounts GROUP BY member_id
