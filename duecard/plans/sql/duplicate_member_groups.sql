WITH RECURSIVE contacts AS (
    SELECT member_id, lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone FROM members
), links AS (
    SELECT a.member_id AS a, b.member_id AS b FROM contacts a JOIN contacts b USING (email) WHERE email != ''
    UNION
    SELECT a.member_id, b.member_id FROM contacts a JOIN contacts b USING (phone) WHERE length(phone) >= 7
), reached(member_id, origin) AS (
    SELECT member_id, member_id FROM members
    UNION
    SELECT b, origin FROM reached JOIN links ON a = member_id WHERE origin < b
), grouped AS (
    SELECT member_id, min(origin) AS group_id FROM reached GROUP BY member_id
), held AS (
    SELECT member_id, count(*) AS open_loans FROM loans ANTI JOIN loan_returns USING (loan_id) GROUP BY member_id
)
SELECT member_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(open_loans) OVER (PARTITION BY group_id), 0)::BIGINT AS group_open_loans
FROM grouped
LEFT JOIN held USING (member_id)
QUALIFY group_size > 1
