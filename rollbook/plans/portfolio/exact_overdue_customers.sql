-- The true counts that approx_overdue_customers estimates.
SELECT days.as_of, threshold, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT as_of FROM loan_snapshot) AS days
JOIN (${scoped_rows}) AS listed
    ON listed.as_of BETWEEN date_trunc('month', days.as_of) AND days.as_of
JOIN (${bucket_table}) ON dpd >= threshold
WHERE eligible AND customer_id IS NOT NULL
GROUP BY ALL
