WITH durations AS (
    SELECT category_id, (due_date - loan_date)::INT AS term_days, count(*) AS loan_count,
           list_sort(list((return_date - loan_date)::INT)) AS days
    FROM loans JOIN loan_returns USING (loan_id) JOIN copies USING (copy_id) JOIN books USING (book_id)
    WHERE return_date >= loan_date
    GROUP BY ALL
)
SELECT category_id, term_days, loan_count,
       days[(loan_count * 50 + 99) // 100] AS p50_days,
       days[(loan_count * 90 + 99) // 100] AS p90_days,
       days[(loan_count * 99 + 99) // 100] AS p99_days
FROM durations
