-- uses: fact_orders
-- returns: revenue DOUBLE
SELECT year(date)::INTEGER AS year, sum(revenue) AS revenue FROM fact_orders WHERE date IS NOT NULL GROUP BY ALL
