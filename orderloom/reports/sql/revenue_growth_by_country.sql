-- uses: dashboard_view
-- returns: revenue DOUBLE, previous_revenue DOUBLE
WITH annual AS (
    SELECT country, year, sum(revenue) AS revenue
    FROM dashboard_view WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT a.*, b.revenue AS previous_revenue,
       CASE WHEN b.revenue > 0 THEN 100 * (a.revenue - b.revenue)::DOUBLE / b.revenue END AS growth_pct
FROM annual a LEFT JOIN annual b ON b.country = a.country AND b.year = a.year - 1
