-- uses: resolved_orders, legacy_key_map
SELECT o.*, c.member_key AS legacy_customer_key, e.member_key AS legacy_employee_key
FROM resolved_orders o
LEFT JOIN legacy_key_map c ON c.dimension = 'customer' AND c.source_id = c_ref
LEFT JOIN legacy_key_map e ON e.dimension = 'employee' AND e.source_id = e_ref
