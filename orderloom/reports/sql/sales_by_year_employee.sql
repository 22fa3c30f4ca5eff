-- uses: dashboard_view
-- returns: total_revenue DOUBLE
SELECT year, employee, status, sum(revenue) AS total_revenue
FROM dashboard_view WHERE year IS NOT NULL AND employee IS NOT NULL GROUP BY ALL
