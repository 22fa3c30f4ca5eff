-- uses: resolved_orders, fact_orders, fact_rejects, order_revenue, orphan_order_lines
-- returns: line_revenue DOUBLE, orphan_revenue DOUBLE, repeat_revenue DOUBLE, loaded_revenue DOUBLE
-- returns: rejected_revenue DOUBLE
WITH repeats AS (
    SELECT source, revenue FROM resolved_orders QUALIFY row_number() OVER (PARTITION BY source, orderid) > 1
)
SELECT name AS source,
       (SELECT count(*) FROM resolved_orders WHERE source = name) AS source_orders,
       (SELECT count(*) FROM fact_orders WHERE source = name) AS loaded_orders,
       (SELECT count(*) FROM fact_rejects WHERE source = name) AS rejected_orders,
       (SELECT coalesce(sum(revenue), 0) FROM order_revenue WHERE source = name) AS line_revenue,
       (SELECT coalesce(sum(revenue), 0) FROM orphan_order_lines WHERE source = name) AS orphan_revenue,
       (SELECT coalesce(sum(revenue), 0) FROM repeats WHERE source = name) AS repeat_revenue,
       (SELECT coalesce(sum(revenue), 0) FROM fact_orders WHERE source = name) AS loaded_revenue,
       (SELECT coalesce(sum(revenue), 0) FROM fact_rejects WHERE source = name) AS rejected_revenue
FROM (VALUES ('sql'), ('access')) sources (name)
