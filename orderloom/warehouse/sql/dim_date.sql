-- uses: fact_orders
SELECT day::DATE AS date, year(day)::INTEGER AS year
FROM (SELECT unnest(generate_series(min(date)::DATE, max(date)::DATE, INTERVAL 1 DAY)) AS day FROM fact_orders)
