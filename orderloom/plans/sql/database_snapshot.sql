WITH sizes (held_in, row_count) AS (
    SELECT 'sql_customers', count(*) FROM sql_customers
    UNION ALL SELECT 'sql_employees', count(*) FROM sql_employees
    UNION ALL SELECT 'sql_orders', count(*) FROM sql_orders
    UNION ALL SELECT 'sql_order_details', count(*) FROM sql_order_details
    UNION ALL SELECT 'sql_products', count(*) FROM sql_products
    UNION ALL SELECT 'access_customers', count(*) FROM access_customers
    UNION ALL SELECT 'access_employees', count(*) FROM access_employees
    UNION ALL SELECT 'access_orders', count(*) FROM access_orders
    UNION ALL SELECT 'access_order_details', count(*) FROM access_order_details
)
SELECT source_system, table_name, trim(regexp_replace(table_name, '[^\p{L}\p{Nd} _]', '', 'g')) || '.csv' AS file_name,
       if(row_count IS NULL, 'failed', 'ok') AS status, row_count
FROM source_catalog LEFT JOIN sizes USING (held_in)
WHERE (source_system = 'sql' AND table_type = 'BASE TABLE')
   OR (source_system = 'access' AND table_type = 'TABLE' AND NOT regexp_matches(table_name, '^(MSys|~)'))
