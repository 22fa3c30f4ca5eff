-- uses: order_candidates, order_revenue
SELECT source, orderid, rule, count(*) AS header_count
FROM (
    SELECT source, orderid, 'no_id' AS rule FROM order_candidates WHERE orderid = ''
    UNION ALL SELECT source, orderid, 'no_date' FROM order_candidates WHERE date IS NULL
    UNION ALL SELECT source, orderid, 'shipped_before_order' FROM order_candidates WHERE shipped::DATE < date::DATE
    UNION ALL SELECT source, orderid, 'no_lines' FROM order_candidates ANTI JOIN order_revenue USING (source, orderid)
              WHERE orderid <> ''
    UNION ALL SELECT source, orderid, 'repeated_id' FROM order_candidates
              WHERE orderid <> '' QUALIFY count(*) OVER (PARTITION BY source, orderid) > 1
)
GROUP BY ALL
