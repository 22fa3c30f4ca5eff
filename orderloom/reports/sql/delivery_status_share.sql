-- uses: dashboard_view
SELECT status, count(*) AS orders, round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS pct
FROM dashboard_view GROUP BY status
