-- uses: labelled_facts
SELECT country, year, count(*) AS shipped_orders, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days, max(days) AS max_days
FROM (SELECT country, year, (shipped::DATE - date::DATE)::INTEGER AS days FROM labelled_facts)
WHERE country IS NOT NULL AND days >= 0
GROUP BY country, year
