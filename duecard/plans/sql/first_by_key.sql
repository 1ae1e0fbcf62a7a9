SELECT 'available_copy' AS subject, min(copy_id) AS picked_id FROM copies WHERE status = 'Disponible'
UNION ALL SELECT 'employee', min(employee_id) FROM employees
UNION ALL SELECT 'member', min(member_id) FROM members
