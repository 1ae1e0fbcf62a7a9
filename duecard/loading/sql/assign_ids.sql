WITH last_ids(target, last_id) AS (
    SELECT 'names', max(name_id) FROM catalog_names
    UNION ALL SELECT 'employees', max(employee_id) FROM employees
    UNION ALL SELECT 'members', max(member_id) FROM members
    UNION ALL SELECT 'books', max(book_id) FROM books
    UNION ALL SELECT 'copies', max(copy_id) FROM copies
    UNION ALL SELECT 'loans', max(loan_id) FROM loans
    UNION ALL SELECT 'loan_returns', max(return_id) FROM loan_returns
    UNION ALL SELECT 'fines', max(fine_id) FROM fines
    UNION ALL SELECT 'reservations', max(reservation_id) FROM reservations
), lines AS (
    SELECT DISTINCT line_id, table_name,
           if(table_name IN ('categories', 'publishers', 'authors'), 'names', table_name) AS target
    FROM import_rows
    WHERE table_name != 'names'
)
SELECT line_id, table_name, coalesce(last_id, 0) + row_number() OVER (PARTITION BY target ORDER BY line_id) AS new_id
FROM lines
JOIN last_ids USING (target)
