-- uses: fact_orders
-- returns: revenue_to_date DOUBLE
SELECT fact_key, customer_key, source, date, row_number() OVER timeline AS order_number,
       (date::DATE - lag(date::DATE) OVER timeline)::INTEGER AS days_since_previous,
       sum(revenue) OVER timeline AS revenue_to_date
FROM fact_orders WHERE date IS NOT NULL
WINDOW timeline AS (PARTITION BY customer_key ORDER BY date, fact_key)
