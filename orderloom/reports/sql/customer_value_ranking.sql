-- uses: labelled_facts
-- returns: revenue DOUBLE
WITH lifetime AS (
    SELECT customer_key, company_norm, count(*) AS orders, sum(revenue) AS revenue FROM labelled_facts GROUP BY ALL
)
SELECT *, row_number() OVER best AS position,
       100 * (sum(revenue) OVER best)::DOUBLE / sum(revenue) OVER () AS cumulative_pct
FROM lifetime WHERE revenue > 0
WINDOW best AS (ORDER BY revenue DESC, customer_key)
