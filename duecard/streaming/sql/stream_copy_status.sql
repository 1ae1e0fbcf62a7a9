SELECT copy_id, if(return_id IS NULL, 'Prestado', 'Disponible') AS status
FROM loans
LEFT JOIN loan_returns USING (loan_id)
QUALIFY row_number() OVER (PARTITION BY copy_id ORDER BY loan_date DESC, loan_id DESC) = 1
