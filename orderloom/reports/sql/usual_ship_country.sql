-- returns: order_count BIGINT
WITH counted AS (
    SELECT customer_id, nullif(ship_country, '') AS country, count(*) AS orders
    FROM sql_orders WHERE customer_id <> '' GROUP BY ALL
)
SELECT customer_id, coalesce(country, 'mixed') AS usual_country, if(country IS NULL, 0, orders) AS usual_count,
       sum(orders) OVER (PARTITION BY customer_id) AS order_count
FROM counted
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY country IS NULL, orders DESC, country) = 1
