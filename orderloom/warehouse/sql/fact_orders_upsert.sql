-- uses: fact_orders, latest_order_updates, order_revenue, customer_crosswalk, employee_crosswalk
-- returns: revenue DOUBLE
SELECT * FROM fact_orders
WHERE source <> 'sql' OR orderid NOT IN (SELECT order_id::VARCHAR FROM latest_order_updates)
UNION ALL
SELECT coalesce(f.fact_key,
                (SELECT count(*) FROM fact_orders) + row_number() OVER (PARTITION BY f.fact_key ORDER BY order_id)),
       order_id::VARCHAR, order_date, shipped_date, (shipped_date IS NOT NULL)::INTEGER, 'sql', customerid, employeeid,
       coalesce(r.revenue, 0), c.customer_key, e.employee_key
FROM latest_order_updates
JOIN customer_crosswalk c ON c.source = 'sql' AND customerid = customer_id
JOIN employee_crosswalk e ON e.source = 'sql' AND employeeid = employee_id::VARCHAR
LEFT JOIN order_revenue r ON r.source = 'sql' AND r.orderid = order_id::VARCHAR
LEFT JOIN fact_orders f ON f.source = 'sql' AND f.orderid = order_id::VARCHAR
WHERE NOT is_deleted
