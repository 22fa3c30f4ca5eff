-- uses: orders_with_both_keys, dim_employees
-- returns: revenue DOUBLE, legacy_revenue DOUBLE
WITH credits AS (
    SELECT revenue, if(customer_key IS NULL, NULL, employee_key) AS right_key,
           if(legacy_customer_key IS NULL, NULL, legacy_employee_key) AS legacy_key
    FROM orders_with_both_keys
), rightly AS (
    SELECT right_key AS employee_key, count(*) AS orders, sum(revenue) AS revenue,
           count(*) FILTER (right_key IS DISTINCT FROM legacy_key) AS moved
    FROM credits GROUP BY ALL
), formerly AS (
    SELECT legacy_key AS employee_key, count(*) AS orders, sum(revenue) AS revenue,
           count(*) FILTER (right_key IS DISTINCT FROM legacy_key) AS moved
    FROM credits GROUP BY ALL
)
SELECT employee_key, emp_norm, coalesce(r.orders, 0) AS orders, coalesce(r.revenue, 0) AS revenue,
       coalesce(f.orders, 0) AS legacy_orders, coalesce(f.revenue, 0) AS legacy_revenue,
       coalesce(f.moved, 0) AS wrongly_gained, coalesce(r.moved, 0) AS wrongly_lost
FROM dim_employees LEFT JOIN rightly r USING (employee_key) LEFT JOIN formerly f USING (employee_key)
WHERE r.orders > 0 OR f.orders > 0
