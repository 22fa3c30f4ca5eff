-- uses: kpi_global
-- returns: total_revenue DOUBLE
SELECT * FROM kpi_global
