-- uses: sales_by_year_client_employee, revenue_by_year, top_employees, delivery_status_share, top_countries
-- returns: total_revenue DOUBLE, total_orders BIGINT
SELECT * FROM (
    SELECT 'sales_by_year_client_employee' AS dataset, count(*) AS row_count, sum(total_revenue) AS total_revenue,
           sum(order_count) AS total_orders
    FROM sales_by_year_client_employee
    UNION ALL SELECT 'revenue_by_year', count(*), sum(revenue), NULL FROM revenue_by_year
    UNION ALL SELECT 'top_employees', count(*), sum(revenue), NULL FROM top_employees
    UNION ALL SELECT 'delivery_status_share', count(*), NULL, sum(orders) FROM delivery_status_share
    UNION ALL SELECT 'top_countries', count(*), NULL, sum(order_count) FROM top_countries
)
WHERE EXISTS (SELECT 1 FROM delivery_status_share)
