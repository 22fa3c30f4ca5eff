-- uses: labelled_facts
-- returns: pending_revenue DOUBLE
SELECT employee_key, emp_norm,
       CASE WHEN age > 365 THEN 'over 365' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90'
            WHEN age >= 0 THEN '0-30' ELSE 'undated' END AS age_band,
       count(*) AS pending_orders, sum(revenue) AS pending_revenue
FROM (SELECT *, max(date::DATE) OVER () - date::DATE AS age FROM labelled_facts)
WHERE delivered = 0
GROUP BY ALL
