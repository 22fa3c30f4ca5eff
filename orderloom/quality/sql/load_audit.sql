-- uses: customer_candidates, employee_candidates, order_candidates, line_amount
WITH records AS (
    SELECT source, 'orders' AS kind, date FROM order_candidates
    UNION ALL SELECT source, 'customers', NULL FROM customer_candidates
    UNION ALL SELECT source, 'employees', NULL FROM employee_candidates
    UNION ALL SELECT source, 'lines', NULL FROM line_amount
), feeds AS (
    SELECT source, unnest(['customers', 'employees', 'orders', 'lines']) AS table_name
    FROM (VALUES ('sql'), ('access')) sources(source)
)
SELECT feeds.source, table_name, count(kind) AS row_count, year(min(date))::INTEGER AS min_year,
       year(max(date))::INTEGER AS max_year
FROM feeds LEFT JOIN records ON records.source = feeds.source AND kind = table_name
GROUP BY feeds.source, table_name
