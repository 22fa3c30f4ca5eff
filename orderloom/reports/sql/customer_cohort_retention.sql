-- uses: fact_orders
WITH dated AS (
    SELECT customer_key, date, date_trunc('month', min(date) OVER (PARTITION BY customer_key)) AS first_month
    FROM fact_orders WHERE date IS NOT NULL
), sizes AS (
    SELECT first_month, count(DISTINCT customer_key) AS cohort_size FROM dated GROUP BY ALL
)
SELECT strftime(first_month, '%Y-%m') AS cohort, date_diff('month', first_month, date)::INTEGER AS months_since,
       count(DISTINCT customer_key) AS active_customers, cohort_size,
       100 * active_customers / cohort_size AS retention_pct
FROM dated JOIN sizes USING (first_month)
GROUP BY cohort, months_since, cohort_size
