-- uses: order_count_by_country
SELECT (row_number() OVER (ORDER BY order_count DESC, country))::INTEGER AS position, *
FROM order_count_by_country QUALIFY position <= 15
