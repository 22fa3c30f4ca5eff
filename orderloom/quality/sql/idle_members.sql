-- uses: fact_orders, dim_customers, dim_employees
SELECT 'customer' AS dimension, customer_key AS member_key, company_norm AS member_name, source
FROM dim_customers ANTI JOIN fact_orders USING (customer_key)
UNION ALL
SELECT 'employee', employee_key, emp_norm, source FROM dim_employees ANTI JOIN fact_orders USING (employee_key)
