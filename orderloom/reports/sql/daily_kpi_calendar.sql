-- uses: fact_orders, dim_date
-- returns: revenue DOUBLE, running_revenue DOUBLE, revenue_28d DOUBLE, backlog BIGINT
WITH days AS (
    SELECT d.date, count(f.date) AS orders, coalesce(sum(revenue), 0) AS revenue
    FROM dim_date d LEFT JOIN fact_orders f ON f.date::DATE = d.date GROUP BY d.date
), waits AS (
    SELECT date::DATE AS since, coalesce(shipped::DATE, 'infinity') AS until, count(*) AS orders
    FROM fact_orders GROUP BY ALL
)
SELECT *, sum(revenue) OVER (ORDER BY date) AS running_revenue,
       sum(revenue) OVER (ORDER BY date ROWS 27 PRECEDING) AS revenue_28d,
       (SELECT coalesce(sum(waits.orders), 0) FROM waits WHERE since <= date AND until > date) AS backlog
FROM days
