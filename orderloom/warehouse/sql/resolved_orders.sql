-- uses: order_candidates, order_revenue, customer_crosswalk, employee_crosswalk
-- returns: revenue DOUBLE
SELECT o.*, coalesce(revenue, 0) AS revenue, customer_key, employee_key
FROM order_candidates o
LEFT JOIN order_revenue r ON r.source = o.source AND r.orderid = o.orderid AND r.orderid <> ''
LEFT JOIN customer_crosswalk c ON c.source = o.source AND customerid = c_ref
LEFT JOIN employee_crosswalk e ON e.source = o.source AND employeeid = e_ref
