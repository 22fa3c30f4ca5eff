WITH trimmed AS (
    SELECT raw_text, regexp_replace(raw_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM (SELECT unnest([unit_price, quantity]) AS raw_text FROM access_order_details
          UNION SELECT shipping_fee FROM access_orders)
)
SELECT raw_text, try_cast(text AS DECIMAL(18, 4)) AS number
FROM trimmed
WHERE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND number IS NOT NULL
