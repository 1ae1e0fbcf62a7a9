WITH moves AS (
    SELECT book_id, lead(book_id) OVER (PARTITION BY member_id ORDER BY loan_date, loan_id) AS next_book_id
    FROM loans JOIN copies USING (copy_id)
)
SELECT book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, next_book_id)::INT AS place,
       next_book_id, count(*) AS move_count
FROM moves
WHERE next_book_id != book_id
GROUP BY book_id, next_book_id
QUALIFY place <= 3
