-- uses: id_spellings, lenient_dates, readable_numbers
-- returns: freight DOUBLE
SELECT o.canonical_id AS order_source_id, c.canonical_id AS customer_id_ref, e.canonical_id AS employee_id_ref,
       placed.parsed AS orderdate, sent.parsed AS shippeddate, nullif(ship_country_region, '') AS shipcountry,
       coalesce(fee.number, 0) AS freight, (sent.parsed IS NOT NULL)::INTEGER AS delivered
FROM access_orders
JOIN id_spellings o ON o.raw_id IS NOT DISTINCT FROM order_id
JOIN id_spellings c ON c.raw_id IS NOT DISTINCT FROM customer_id
JOIN id_spellings e ON e.raw_id IS NOT DISTINCT FROM employee_id
LEFT JOIN lenient_dates placed ON placed.raw_text = order_date
LEFT JOIN lenient_dates sent ON sent.raw_text = shipped_date
LEFT JOIN readable_numbers fee ON fee.raw_text = shipping_fee
