-- uses: fact_orders
-- returns: delivered BIGINT, total_revenue DOUBLE, not_delivered BIGINT
SELECT strftime(date, '%Y-%m') AS period, count(*) AS total_orders, sum(delivered) AS delivered,
       sum(revenue) AS total_revenue, sum(1 - delivered) AS not_delivered
FROM fact_orders WHERE date IS NOT NULL GROUP BY period
