-- uses: dashboard_view
-- returns: revenue DOUBLE
WITH clients AS (
    SELECT country, year, client, sum(revenue) AS revenue
    FROM dashboard_view WHERE country IS NOT NULL AND year IS NOT NULL AND client IS NOT NULL GROUP BY ALL
)
SELECT country, year, (row_number() OVER (market ORDER BY revenue DESC, client))::INTEGER AS position, client, revenue,
       CASE WHEN sum(revenue) OVER market > 0 THEN 100 * revenue::DOUBLE / sum(revenue) OVER market END AS share_pct
FROM clients
WINDOW market AS (PARTITION BY country, year)
QUALIFY position <= 5
