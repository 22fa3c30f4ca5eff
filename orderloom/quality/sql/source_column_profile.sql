WITH cells AS (
    SELECT 'access_customers' AS table_name, *
    FROM access_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'access_employees' AS table_name, *
    FROM access_employees UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'access_orders' AS table_name, *
    FROM access_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'access_order_details' AS table_name, *
    FROM access_order_details UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), trimmed AS (
    SELECT table_name, column_name, nullif(value, '') AS filled,
           regexp_replace(filled, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(filled) AS missing,
       count(DISTINCT filled) AS distinct_values, max(length(filled))::INTEGER AS max_length,
       CASE WHEN count(filled) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'number'
            WHEN bool_and(regexp_full_match(text, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]\d\d:\d\d:\d\d)?'))
                 AND count(filled) = count(try_strptime(
                     replace(text, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y', '%d/%m/%Y %H:%M:%S']))
                THEN 'timestamp'
            ELSE 'text' END AS inferred_type
FROM trimmed GROUP BY table_name, column_name
