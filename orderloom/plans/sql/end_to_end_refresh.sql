-- uses: kpi_global, kpi_by_country, kpi_by_employee, kpi_by_month
-- returns: delivered BIGINT, total_revenue DOUBLE, not_delivered BIGINT
SELECT 'global' AS summary, 'all' AS group_value, total_orders, delivered, total_revenue, not_delivered FROM kpi_global
UNION ALL SELECT 'country', * FROM kpi_by_country
UNION ALL SELECT 'employee', * FROM kpi_by_employee
UNION ALL SELECT 'month', * FROM kpi_by_month
