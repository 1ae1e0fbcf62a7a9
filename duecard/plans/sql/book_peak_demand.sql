-- A peak is first reached on a day when a loan starts.
WITH lent AS (
    FROM loans JOIN copies USING (copy_id) LEFT JOIN loan_returns USING (loan_id)
), levels AS (
    SELECT d.book_id, d.loan_date AS peak_date, count(*) AS peak_loans
    FROM (SELECT DISTINCT book_id, loan_date FROM lent) d
    JOIN lent l
      ON l.book_id = d.book_id AND l.loan_date <= d.loan_date AND (l.return_date IS NULL OR l.return_date > d.loan_date)
    GROUP BY ALL
)
SELECT book_id, peak_loans, peak_date, (SELECT count(*) FROM copies c WHERE c.book_id = levels.book_id) AS copy_count
FROM levels
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY peak_loans DESC, peak_date) = 1
