-- uses: fact_orders
-- returns: total_revenue DOUBLE
SELECT count(*) AS total_orders, count(*) FILTER (delivered = 1) AS delivered,
       count(*) FILTER (delivered <> 1) AS not_delivered, coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(100 * avg(delivered), 0) AS delivered_rate
FROM fact_orders
