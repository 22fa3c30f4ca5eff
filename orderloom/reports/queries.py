"""Report queries over a folder of Parquet exports, without a stored warehouse. Amounts are returned as doubles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import decimals_as_doubles
from orderloom.functions.text import null_if_empty
from orderloom.operators.groups import group_mode
from orderloom.reports import (
    customers,
    dashboard,
    fulfilment,
    kpis,
    products,
    restatement,
    teams,
    trends,
)
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.scratch import scratch_path
from orderloom.sources.tables import read_table, read_tables
from orderloom.sources.versioned import VersionedTable
from orderloom.warehouse.dimensions import KeyMode
from orderloom.warehouse.incremental import apply_order_updates, store_fact
from orderloom.warehouse.star import LiveStar


def _round_trip_csv(summary: DataFrame, name: str) -> DataFrame:
    path = scratch_path(summary.sparkSession, name)
    write_csv(summary, path)
    return decimals_as_doubles(
        read_csv(summary.sparkSession, path, summary.schema.toDDL())
    )


def kpi_global(spark: SparkSession, folder: str) -> DataFrame:
    """Return total orders, deliveries, revenue and the delivery rate across both sources."""
    return decimals_as_doubles(kpis.overall(LiveStar.from_exports(spark, folder)))


def kpi_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI summary per customer country after a CSV round trip."""
    return _round_trip_csv(
        kpis.by_country(LiveStar.from_exports(spark, folder)), "orders_by_country"
    )


def kpi_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI summary per employee after a CSV round trip."""
    return _round_trip_csv(
        kpis.by_employee(LiveStar.from_exports(spark, folder)), "orders_by_employee"
    )


def kpi_by_employee_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Reproduce the per-employee KPIs published under the legacy id-only lookup."""
    return decimals_as_doubles(
        kpis.by_employee(LiveStar.from_exports(spark, folder, KeyMode.LEGACY))
    )


def kpi_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI summary per order month after a CSV round trip."""
    return _round_trip_csv(
        kpis.by_month(LiveStar.from_exports(spark, folder)), "orders_by_month"
    )


def kpi_by_country_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs per customer country, merging spelling variants."""
    return decimals_as_doubles(
        kpis.kpis_by_normalised_country(LiveStar.from_exports(spark, folder))
    )


def kpi_month_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the `sql` order updates and return the changed months of the stored summary, with old and new values."""
    star = LiveStar.from_exports(spark, folder)
    fact_table = store_fact(star, scratch_path(spark, "fact_orders"))
    summary_table = VersionedTable(
        spark, scratch_path(spark, "orders_by_month"), ["period"]
    )
    restatement.store_monthly_summary(summary_table, fact_table)
    apply_order_updates(
        fact_table, star, read_table(spark, folder, "sql_order_updates")
    )
    return decimals_as_doubles(restatement.restate_months(summary_table, fact_table))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI cube over year, country and employee, including all subtotals."""
    return decimals_as_doubles(kpis.cube(LiveStar.from_exports(spark, folder)))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order revenue per source and year."""
    return kpis.order_value_quantiles(LiveStar.from_exports(spark, folder))


def dashboard_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with display labels."""
    return decimals_as_doubles(dashboard.view(LiveStar.from_exports(spark, folder)))


def dashboard_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of the dashboard view by fact key."""
    return decimals_as_doubles(dashboard.preview(LiveStar.from_exports(spark, folder)))


def dashboard_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 200 points per year and status for the 3D chart."""
    return decimals_as_doubles(
        dashboard.sample_points(LiveStar.from_exports(spark, folder))
    )


def sales_by_year_client_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count and most frequent source per year, client, employee and status."""
    return decimals_as_doubles(
        dashboard.sales_by_year_client_employee(LiveStar.from_exports(spark, folder))
    )


def sales_by_year_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per year, employee and status."""
    return decimals_as_doubles(
        dashboard.sales_by_year_employee(LiveStar.from_exports(spark, folder))
    )


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per order year."""
    return decimals_as_doubles(
        dashboard.revenue_by(LiveStar.from_exports(spark, folder), "year")
    )


def revenue_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per named employee."""
    return decimals_as_doubles(
        dashboard.revenue_by(LiveStar.from_exports(spark, folder), "employee")
    )


def order_count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per customer country."""
    return dashboard.order_count_by_country(LiveStar.from_exports(spark, folder))


def delivery_status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of delivered and undelivered orders."""
    return dashboard.delivery_status_share(LiveStar.from_exports(spark, folder))


def top_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten employees by revenue."""
    return decimals_as_doubles(
        dashboard.top_employees(LiveStar.from_exports(spark, folder))
    )


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top fifteen customer countries by order count."""
    return dashboard.top_countries(LiveStar.from_exports(spark, folder))


def revenue_growth_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual revenue and growth per country."""
    return decimals_as_doubles(
        trends.revenue_growth_by_country(LiveStar.from_exports(spark, folder))
    )


def daily_kpi_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled daily time series of orders, revenue and backlog."""
    return decimals_as_doubles(
        trends.daily_kpi_calendar(LiveStar.from_exports(spark, folder))
    )


def top_clients_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five clients by revenue per country and year."""
    return decimals_as_doubles(
        customers.top_clients_per_country(LiveStar.from_exports(spark, folder))
    )


def customer_value_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by lifetime revenue, with the cumulative revenue share."""
    return decimals_as_doubles(
        customers.rank_customers_by_revenue(LiveStar.from_exports(spark, folder))
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first order."""
    return customers.cohort_retention(LiveStar.from_exports(spark, folder))


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order history across all sources."""
    return decimals_as_doubles(
        customers.order_history(LiveStar.from_exports(spark, folder))
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers with orders per country and year, with subtotals."""
    return customers.active_customers(LiveStar.from_exports(spark, folder))


def usual_ship_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent ship country per `sql` customer id, or 'mixed' if none of its orders has one."""
    orders = read_table(spark, folder, "sql_orders").filter(F.col("customer_id") != "")
    modes = group_mode(orders, ["customer_id"], null_if_empty(F.col("ship_country")))
    return modes.toDF("customer_id", "usual_country", "usual_count", "order_count")


def shipping_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return order-to-shipment lead time statistics in days per customer country and year."""
    return fulfilment.shipping_lead_time(LiveStar.from_exports(spark, folder))


def pending_order_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate undelivered orders by employee and age band."""
    return decimals_as_doubles(
        fulfilment.pending_order_aging(LiveStar.from_exports(spark, folder))
    )


def net_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross and net `sql` revenue per year and product category."""
    tables = read_tables(
        spark, folder, "sql_order_details", "sql_orders", "sql_products"
    )
    return decimals_as_doubles(products.net_revenue_by_category(*tables))


def employee_team_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return team KPIs for every `sql` employee."""
    tables = read_tables(
        spark, folder, "sql_employees", "sql_orders", "sql_order_details"
    )
    return decimals_as_doubles(teams.team_rollup(*tables))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least two `sql` orders, with their lift."""
    return products.find_frequent_product_pairs(
        read_table(spark, folder, "sql_order_details")
    )
