-- uses: resolved_orders
-- returns: revenue DOUBLE
SELECT row_number() OVER (ORDER BY source DESC, length(orderid), orderid, date, shipped, c_ref, e_ref) AS fact_key, *
FROM resolved_orders
WHERE customer_key IS NOT NULL AND employee_key IS NOT NULL
