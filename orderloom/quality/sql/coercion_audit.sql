-- uses: lenient_dates, readable_numbers
-- returns: missing BIGINT, readable BIGINT, unreadable BIGINT
WITH cells AS (
    SELECT 'access_orders.order_date' AS column_name, order_date AS raw_text FROM access_orders
    UNION ALL SELECT 'access_orders.shipped_date', shipped_date FROM access_orders
    UNION ALL SELECT 'access_orders.shipping_fee', shipping_fee FROM access_orders
    UNION ALL SELECT 'access_order_details.quantity', quantity FROM access_order_details
    UNION ALL SELECT 'access_order_details.unit_price', unit_price FROM access_order_details
), judged AS (
    SELECT column_name, raw_text, count(*) AS cells,
           CASE WHEN regexp_full_match(coalesce(raw_text, ''), '[\t-\r\x{85}\p{Z}]*') THEN 'missing'
                WHEN if(column_name LIKE '%date', parsed IS NULL, number IS NULL) THEN 'unreadable'
                ELSE 'readable' END AS outcome
    FROM cells LEFT JOIN lenient_dates USING (raw_text) LEFT JOIN readable_numbers USING (raw_text)
    GROUP BY ALL
)
SELECT column_name, sum(if(outcome = 'missing', cells, 0)) AS missing,
       sum(if(outcome = 'readable', cells, 0)) AS readable,
       sum(if(outcome = 'unreadable', cells, 0)) AS unreadable,
       first(raw_text ORDER BY cells DESC, raw_text) FILTER (outcome = 'unreadable') AS top_unreadable
FROM judged GROUP BY column_name
