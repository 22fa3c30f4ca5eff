-- uses: stage_orders
SELECT order_id::VARCHAR AS orderid, order_date AS date, shipped_date AS shipped,
       (shipped_date IS NOT NULL)::INTEGER AS delivered, 'sql' AS source,
       coalesce(customer_id, '') AS c_ref, coalesce(employee_id::VARCHAR, '') AS e_ref
FROM sql_orders
UNION ALL
SELECT order_source_id, orderdate, shippeddate, delivered, 'access', customer_id_ref, employee_id_ref FROM stage_orders
