-- uses: dashboard_view
SELECT country, count(*) AS order_count FROM dashboard_view WHERE country IS NOT NULL GROUP BY ALL
