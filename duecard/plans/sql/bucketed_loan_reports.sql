SELECT 'return_history' AS report, * FROM (
-- include return_history.sql
)
UNION ALL BY NAME
SELECT 'fine_ledger' AS report, * FROM (
-- include fine_ledger.sql
)
UNION ALL BY NAME
SELECT 'unpaid_fines' AS report, * FROM (
-- include unpaid_fines.sql
)
UNION ALL BY NAME
SELECT 'member_open_loans' AS report, * FROM (
-- include member_open_loans.sql
)
