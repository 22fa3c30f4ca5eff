-- uses: line_amount
-- returns: revenue DOUBLE
SELECT source, orderid, count(*) AS line_count, sum(amount) AS revenue FROM line_amount GROUP BY ALL
