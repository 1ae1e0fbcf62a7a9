SELECT min(member_id) AS member_id
FROM members
WHERE member_id != (SELECT arg_max(member_id, loan_id) FROM loans)
HAVING count(*) > 0
