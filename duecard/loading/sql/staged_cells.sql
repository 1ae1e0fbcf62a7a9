-- Opens a query with `cells`: one row per readable staged line and declared column.
-- `value` is the text in its plain form if it fits the column, and null otherwise.
WITH declared(table_name, column_name, type, max_length, role, parent) AS (
    VALUES
        ('categories', 'category_id', 'bigint', NULL, 'key', NULL),
        ('categories', 'name', 'string', 50, NULL, NULL),
        ('publishers', 'publisher_id', 'bigint', NULL, 'key', NULL),
        ('publishers', 'name', 'string', 100, NULL, NULL),
        ('authors', 'author_id', 'bigint', NULL, 'key', NULL),
        ('authors', 'name', 'string', 100, NULL, NULL),
        ('employees', 'employee_id', 'bigint', NULL, 'key', NULL),
        ('employees', 'name', 'string', 100, NULL, NULL),
        ('employees', 'job_title', 'string', 50, NULL, NULL),
        ('members', 'member_id', 'bigint', NULL, 'key', NULL),
        ('members', 'name', 'string', 100, NULL, NULL),
        ('members', 'phone', 'string', 15, NULL, NULL),
        ('members', 'email', 'string', 100, 'unique', NULL),
        ('books', 'book_id', 'bigint', NULL, 'key', NULL),
        ('books', 'title', 'string', 150, NULL, NULL),
        ('books', 'publication_year', 'int', NULL, NULL, NULL),
        ('books', 'category_id', 'bigint', NULL, NULL, 'categories'),
        ('books', 'publisher_id', 'bigint', NULL, NULL, 'publishers'),
        ('book_authors', 'book_id', 'bigint', NULL, 'key', 'books'),
        ('book_authors', 'author_id', 'bigint', NULL, 'key', 'authors'),
        ('copies', 'copy_id', 'bigint', NULL, 'key', NULL),
        ('copies', 'copy_number', 'int', NULL, NULL, NULL),
        ('copies', 'status', 'string', 20, NULL, NULL),
        ('copies', 'shelf', 'string', 50, NULL, NULL),
        ('copies', 'book_id', 'bigint', NULL, NULL, 'books'),
        ('loans', 'loan_id', 'bigint', NULL, 'key', NULL),
        ('loans', 'loan_date', 'date', NULL, NULL, NULL),
        ('loans', 'due_date', 'date', NULL, NULL, NULL),
        ('loans', 'member_id', 'bigint', NULL, NULL, 'members'),
        ('loans', 'copy_id', 'bigint', NULL, NULL, 'copies'),
        ('loans', 'employee_id', 'bigint', NULL, NULL, 'employees'),
        ('loan_returns', 'return_id', 'bigint', NULL, 'key', NULL),
        ('loan_returns', 'return_date', 'date', NULL, NULL, NULL),
        ('loan_returns', 'loan_id', 'bigint', NULL, 'unique', 'loans'),
        ('fines', 'fine_id', 'bigint', NULL, 'key', NULL),
        ('fines', 'amount', 'amount', NULL, NULL, NULL),
        ('fines', 'paid', 'boolean', NULL, NULL, NULL),
        ('fines', 'return_id', 'bigint', NULL, 'unique', 'loan_returns'),
        ('reservations', 'reservation_id', 'bigint', NULL, 'key', NULL),
        ('reservations', 'reservation_date', 'date', NULL, NULL, NULL),
        ('reservations', 'member_id', 'bigint', NULL, NULL, 'members'),
        ('reservations', 'copy_id', 'bigint', NULL, NULL, 'copies')
), readable AS MATERIALIZED (
    SELECT DISTINCT line_id, table_name, payload
    FROM import_rows
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), texts AS (
    SELECT line_id, declared.*, json_exists(payload, column_name) AS present, payload ->> column_name AS text
    FROM readable JOIN declared USING (table_name)
), cells AS MATERIALIZED (
    SELECT *,
           CASE WHEN type = 'string' AND length(rtrim(text, ' ')) <= max_length THEN left(text, max_length)
                WHEN type = 'bigint' AND regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS BIGINT)::VARCHAR
                WHEN type = 'int' AND regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS INT)::VARCHAR
                WHEN type = 'amount' AND regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(text AS DECIMAL(10, 2))::VARCHAR
                WHEN type = 'date' AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
                    THEN try_cast(text AS DATE)::VARCHAR
                WHEN type = 'boolean' AND text IN ('true', 'false') THEN text END AS value
    FROM texts
)
