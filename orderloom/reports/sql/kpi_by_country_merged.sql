-- uses: kpi_by_country, text_match_keys
-- returns: total_orders BIGINT, delivered BIGINT, total_revenue DOUBLE, not_delivered BIGINT
SELECT match_key AS country_key, first(country ORDER BY total_orders DESC, country) AS country, count(*) AS spellings,
       sum(total_orders) AS total_orders, sum(delivered) AS delivered, sum(total_revenue) AS total_revenue,
       sum(not_delivered) AS not_delivered
FROM kpi_by_country JOIN text_match_keys ON text = country
WHERE match_key <> '' GROUP BY match_key
