SELECT max(loan_id) AS loan_id,
       arg_max(member_id, loan_id) AS member_id,
       arg_max(copy_id, loan_id) AS copy_id,
       arg_max(due_date, loan_id) AS due_date,
       (SELECT max(fine_id) FROM fines) AS fine_id,
       (SELECT paid FROM fines ORDER BY fine_id DESC LIMIT 1) AS paid
FROM loans
