-- returns: gross_revenue DOUBLE, discount_amount DOUBLE, net_revenue DOUBLE
WITH lines AS (
    SELECT order_id, year(order_date)::INTEGER AS year, coalesce(nullif(category, ''), 'unknown') AS category,
           coalesce(d.unit_price::DECIMAL(19, 4) * quantity, 0) AS gross, coalesce(discount, 0) AS discount
    FROM sql_order_details d JOIN sql_orders USING (order_id) LEFT JOIN sql_products USING (product_id)
    WHERE order_date IS NOT NULL
)
SELECT year, category, count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(gross) AS gross_revenue,
       sum(gross * discount) AS discount_amount, gross_revenue - discount_amount AS net_revenue
FROM lines GROUP BY year, category
