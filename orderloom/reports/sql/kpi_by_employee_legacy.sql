-- uses: fact_orders_legacy, dim_employees
-- returns: delivered BIGINT, total_revenue DOUBLE, not_delivered BIGINT
SELECT emp_norm, count(*) AS total_orders, sum(delivered) AS delivered, sum(revenue) AS total_revenue,
       sum(1 - delivered) AS not_delivered
FROM fact_orders_legacy JOIN dim_employees USING (employee_key) WHERE emp_norm <> '' GROUP BY emp_norm
