WITH RECURSIVE lent AS (
    SELECT member_id, book_id, loan_date, loan_id NOT IN (SELECT loan_id FROM loan_returns) AS is_open
    FROM loans LEFT JOIN copies USING (copy_id)
), waiting AS (
    SELECT reservation_id, reservation_date, r.member_id, c.book_id
    FROM reservations r JOIN members USING (member_id) JOIN copies c USING (copy_id)
    WHERE NOT EXISTS (
        FROM lent l WHERE l.member_id = r.member_id AND l.book_id = c.book_id AND (is_open OR loan_date >= reservation_date)
    )
    QUALIFY row_number() OVER (PARTITION BY r.member_id, c.book_id ORDER BY reservation_date, reservation_id) = 1
), stock AS (
    SELECT book_id, copy_id, shelf, row_number() OVER (PARTITION BY book_id ORDER BY copy_id) AS place
    FROM copies WHERE status = 'Disponible'
), queue AS MATERIALIZED (
    SELECT *,
           row_number() OVER (ORDER BY reservation_date, reservation_id) AS turn,
           (SELECT count(*) FROM stock s WHERE s.book_id = w.book_id) AS shelved,
           (SELECT count(*) FROM lent l WHERE l.member_id = w.member_id AND is_open) AS held,
           member_id IN (
               SELECT member_id FROM fines JOIN loan_returns USING (return_id) JOIN loans USING (loan_id) WHERE NOT paid
           ) AS in_debt
    FROM waiting w
), walk(turn, outcome, books, members) AS (
    SELECT 0::BIGINT, '', []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT q.turn,
           CASE WHEN len(list_filter(books, lambda taken: taken = book_id)) >= shelved THEN 'no_copy'
                WHEN len(list_filter(members, lambda taker: taker = member_id)) + held >= 3 THEN 'loan_limit'
                WHEN in_debt THEN 'unpaid_fines'
                ELSE 'assigned' END AS answer,
           if(answer = 'assigned', list_append(books, book_id), books),
           if(answer = 'assigned', list_append(members, member_id), members)
    FROM walk JOIN queue q ON q.turn = walk.turn + 1
)
SELECT reservation_id, member_id, q.book_id, outcome, copy_id, shelf
FROM queue q
JOIN walk USING (turn)
LEFT JOIN stock s
  ON s.book_id = q.book_id AND place = if(outcome = 'assigned', len(list_filter(books, lambda b: b = q.book_id)), 0)
