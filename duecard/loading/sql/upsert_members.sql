-- include staged_cells.sql
, offered AS (
    SELECT line_id,
           max(value) FILTER (column_name = 'name') AS name,
           max(value) FILTER (column_name = 'phone') AS phone,
           max(value) FILTER (column_name = 'email') AS email
    FROM cells
    WHERE table_name = 'members' AND column_name != 'member_id'
    GROUP BY line_id
    HAVING count(value) = 3
), winners AS (
    FROM offered QUALIFY line_id = max(line_id) OVER (PARTITION BY email)
)
SELECT coalesce(
           m.member_id,
           (SELECT coalesce(max(member_id), 0) FROM members) + row_number() OVER (PARTITION BY m.member_id ORDER BY line_id)
       ) AS member_id,
       coalesce(w.name, m.name) AS name,
       coalesce(w.phone, m.phone) AS phone,
       email,
       CASE WHEN m.member_id IS NULL THEN 'inserted'
            WHEN w.name != m.name OR w.phone != m.phone THEN 'updated'
            ELSE 'unchanged' END AS action
FROM members m
FULL JOIN winners w USING (email)
