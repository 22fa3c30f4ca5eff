SELECT 'access_customers.id' AS id_column, id AS raw_id FROM access_customers
UNION ALL SELECT 'access_employees.id', id FROM access_employees
UNION ALL SELECT 'access_orders.order_id', order_id FROM access_orders
UNION ALL SELECT 'access_orders.customer_id', customer_id FROM access_orders
UNION ALL SELECT 'access_orders.employee_id', employee_id FROM access_orders
UNION ALL SELECT 'access_order_details.order_id', order_id FROM access_order_details
