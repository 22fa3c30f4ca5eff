-- uses: dim_customers, dim_employees, fact_orders, dim_date
-- returns: total_revenue DOUBLE
SELECT 'fact_orders' AS table_name, count(*) AS row_count, max(fact_key) AS max_key,
       year(min(date))::INTEGER AS min_year, year(max(date))::INTEGER AS max_year,
       coalesce(sum(revenue), 0) AS total_revenue
FROM fact_orders
UNION ALL SELECT 'dim_customers', count(*), max(customer_key), NULL, NULL, NULL FROM dim_customers
UNION ALL SELECT 'dim_employees', count(*), max(employee_key), NULL, NULL, NULL FROM dim_employees
UNION ALL SELECT 'dim_date', count(*), NULL, min(year), max(year), NULL FROM dim_date
