-- uses: order_revenue, order_candidates
-- returns: revenue DOUBLE
SELECT * FROM order_revenue r
WHERE orderid = '' OR NOT EXISTS (SELECT 1 FROM order_candidates o WHERE o.source = r.source AND o.orderid = r.orderid)
