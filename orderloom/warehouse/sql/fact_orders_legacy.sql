-- uses: orders_with_both_keys
-- returns: revenue DOUBLE
SELECT row_number() OVER (ORDER BY source DESC, length(orderid), orderid, date, shipped, c_ref, e_ref) AS fact_key,
       orderid, date, shipped, delivered, source, c_ref, e_ref, revenue,
       legacy_customer_key AS customer_key, legacy_employee_key AS employee_key
FROM orders_with_both_keys
WHERE legacy_customer_key IS NOT NULL AND legacy_employee_key IS NOT NULL
