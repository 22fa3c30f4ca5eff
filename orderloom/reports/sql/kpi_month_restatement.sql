-- uses: fact_orders, fact_orders_upsert
-- returns: old_delivered BIGINT, new_delivered BIGINT, old_revenue DOUBLE, new_revenue DOUBLE
SELECT strftime(date, '%Y-%m') AS period,
       count(*) FILTER (NOT is_new) AS old_orders, count(*) FILTER (is_new) AS new_orders,
       sum(if(is_new, 0, delivered)) AS old_delivered, sum(if(is_new, delivered, 0)) AS new_delivered,
       sum(if(is_new, 0, revenue)) AS old_revenue, sum(if(is_new, revenue, 0)) AS new_revenue
FROM (SELECT *, false AS is_new FROM fact_orders UNION ALL SELECT *, true FROM fact_orders_upsert)
WHERE date IS NOT NULL
GROUP BY period
HAVING old_orders <> new_orders OR old_delivered <> new_delivered OR old_revenue <> new_revenue
