-- uses: fact_orders
-- returns: revenue DOUBLE
SELECT customer_key, date::DATE AS order_day, revenue,
       count(*) FILTER (source = 'sql') AS sql_orders, count(*) FILTER (source = 'access') AS access_orders,
       min(orderid) FILTER (source = 'sql') AS sql_orderid, min(orderid) FILTER (source = 'access') AS access_orderid
FROM fact_orders WHERE date IS NOT NULL AND revenue <> 0
GROUP BY customer_key, order_day, revenue
HAVING count(DISTINCT source) = 2
