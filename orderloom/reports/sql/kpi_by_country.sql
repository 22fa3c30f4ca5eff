-- uses: labelled_facts
-- returns: delivered BIGINT, total_revenue DOUBLE, not_delivered BIGINT
SELECT country, count(*) AS total_orders, sum(delivered) AS delivered, sum(revenue) AS total_revenue,
       sum(1 - delivered) AS not_delivered
FROM labelled_facts WHERE country IS NOT NULL GROUP BY country
