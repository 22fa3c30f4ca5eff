-- uses: id_spellings, readable_numbers
-- returns: unit_price DOUBLE, quantity DOUBLE, amount DOUBLE
SELECT *, unit_price::DECIMAL(19, 4) * quantity AS amount
FROM (
    SELECT 'sql' AS source, order_id::VARCHAR AS orderid, coalesce(unit_price, 0) AS unit_price,
           coalesce(quantity, 0)::DECIMAL(18, 4) AS quantity
    FROM sql_order_details
    UNION ALL
    SELECT 'access', canonical_id, coalesce(price.number, 0), coalesce(pieces.number, 0)
    FROM access_order_details
    JOIN id_spellings ON raw_id IS NOT DISTINCT FROM order_id
    LEFT JOIN readable_numbers price ON price.raw_text = unit_price
    LEFT JOIN readable_numbers pieces ON pieces.raw_text = quantity
)
