-- uses: labelled_facts
-- returns: delivered BIGINT, total_revenue DOUBLE, not_delivered BIGINT
SELECT grouping(year, country, employee)::INTEGER AS rolled_up, year, country, employee, count(*) AS total_orders,
       sum(delivered) AS delivered, sum(revenue) AS total_revenue, sum(1 - delivered) AS not_delivered
FROM labelled_facts
WHERE year IS NOT NULL AND country IS NOT NULL AND employee IS NOT NULL
GROUP BY CUBE (year, country, employee)
HAVING count(*) > 0
