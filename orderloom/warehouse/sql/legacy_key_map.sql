-- uses: dim_customers, dim_employees
SELECT 'customer' AS dimension, customerid AS source_id, max(customer_key) AS member_key
FROM dim_customers WHERE customerid <> '' GROUP BY ALL
UNION ALL
SELECT 'employee', employeeid, max(employee_key) FROM dim_employees WHERE employeeid <> '' GROUP BY ALL
