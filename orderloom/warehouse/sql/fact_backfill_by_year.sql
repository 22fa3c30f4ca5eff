-- uses: fact_orders
-- returns: delivered BIGINT, total_revenue DOUBLE
SELECT coalesce(year(date)::VARCHAR, 'undated') AS order_year, count(*) AS row_count, sum(delivered) AS delivered,
       sum(revenue) AS total_revenue, min(fact_key) AS min_fact_key, max(fact_key) AS max_fact_key
FROM fact_orders GROUP BY ALL
