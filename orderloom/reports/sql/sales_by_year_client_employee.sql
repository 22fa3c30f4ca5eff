-- uses: dashboard_view
-- returns: total_revenue DOUBLE
SELECT year, client, employee, status, sum(revenue) AS total_revenue, count(*) AS order_count,
       if(2 * count(*) FILTER (source = 'sql') > count(*), 'sql', 'access') AS source
FROM dashboard_view
WHERE year IS NOT NULL AND client IS NOT NULL AND employee IS NOT NULL
GROUP BY year, client, employee, status
