WITH joined AS (
    SELECT member_id, date_trunc('month', min(loan_date))::DATE AS cohort_month FROM loans GROUP BY member_id
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM joined
)
SELECT cohort_month,
       date_diff('month', cohort_month, loan_date)::INT AS months_since,
       count(DISTINCT member_id) AS active_members,
       cohort_size,
       active_members / cohort_size AS retention
FROM loans
JOIN cohorts USING (member_id)
GROUP BY cohort_month, months_since, cohort_size
