-- uses: revenue_by_employee
-- returns: revenue DOUBLE
SELECT (row_number() OVER (ORDER BY revenue DESC, employee))::INTEGER AS position, *
FROM revenue_by_employee QUALIFY position <= 10
