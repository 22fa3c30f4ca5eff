-- uses: dashboard_view
-- returns: revenue DOUBLE
SELECT * FROM dashboard_view WHERE fact_key <= 5
