-- uses: dashboard_view
-- returns: revenue DOUBLE
SELECT employee, sum(revenue) AS revenue FROM dashboard_view WHERE employee IS NOT NULL GROUP BY ALL
