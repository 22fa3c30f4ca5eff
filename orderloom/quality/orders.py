"""Data quality checks on order headers and lines. Headers are aggregated per order before joining to lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import money_product, money_sum
from orderloom.sources.line_files import LINE_COLUMNS, LineFile
from orderloom.sources.tables import create_small_dataframe
from orderloom.warehouse.conform import Feed, conform_lines
from orderloom.warehouse.facts import ORDER_KEY_COLUMNS, aggregate_order_lines
from orderloom.warehouse.star import LiveStar, Star


def audit_line_file(line_file: LineFile) -> DataFrame:
    """Return one row with the file and columns selected for a source's order lines, and their totals."""
    orders = aggregate_order_lines(
        conform_lines(
            Feed(line_file.rows, {role: role for role in LINE_COLUMNS}), "audited"
        )
    )
    file_metadata = {
        "file_name": line_file.name,
        "id_column": line_file.headers.get("orderid"),
        "price_column": line_file.headers.get("unit_price"),
        "quantity_column": line_file.headers.get("quantity"),
    }
    return orders.agg(
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in file_metadata.items()
        ),
        F.zeroifnull(F.sum("line_count")).alias("line_count"),
        F.count_if(F.col("orderid") != "").alias("order_count"),
        money_sum("revenue").alias("total_revenue"),
    )


def orphan_lines(star: LiveStar) -> DataFrame:
    """Return per-order totals for lines with no matching header in the same source, or with no order id."""
    header_keys = (
        star.orders.select(*ORDER_KEY_COLUMNS).filter(F.col("orderid") != "").distinct()
    )
    orphans = star.order_revenue.join(header_keys, ORDER_KEY_COLUMNS, "left_anti")
    return orphans.select("source", "orderid", "line_count", "revenue")


def reconcile_revenue(star: LiveStar) -> DataFrame:
    """Reconcile each source's order count and line revenue against the loaded and rejected totals.

    Invariant: line_revenue - orphan_revenue + repeat_revenue = loaded_revenue + rejected_revenue,
    where `repeat_revenue` is the extra revenue introduced by duplicate headers.
    """
    header_counts = (
        star.judged_orders(*ORDER_KEY_COLUMNS)
        .groupBy(*ORDER_KEY_COLUMNS)
        .agg(F.count("*").alias("headers"), F.count("reason").alias("rejected"))
    )
    orders = header_counts.join(star.order_revenue, ORDER_KEY_COLUMNS, "full")
    all_sources = create_small_dataframe(
        orders.sparkSession,
        [(source.name,) for source in star.sources],
        "source string",
    )

    has_header = F.col("headers").isNotNull() & (F.col("orderid") != "")
    loaded_count = F.col("headers") - F.col("rejected")

    def sum_weighted_revenue(weight: Column) -> Column:
        return money_sum(
            F.when(has_header & (weight > 0), money_product(F.col("revenue"), weight))
        )

    return (
        orders.unionByName(all_sources, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.zeroifnull(F.sum("headers")).alias("source_orders"),
            F.zeroifnull(F.sum(loaded_count)).alias("loaded_orders"),
            F.zeroifnull(F.sum("rejected")).alias("rejected_orders"),
            money_sum("revenue").alias("line_revenue"),
            money_sum(F.when(~has_header, F.col("revenue"))).alias("orphan_revenue"),
            sum_weighted_revenue(F.col("headers") - 1).alias("repeat_revenue"),
            sum_weighted_revenue(loaded_count).alias("loaded_revenue"),
            sum_weighted_revenue(F.col("rejected")).alias("rejected_revenue"),
        )
    )


def quality_flags(star: LiveStar) -> DataFrame:
    """Return one row per order and violated `rule`, with the number of headers that violate it."""
    header_counts = star.orders.groupBy(*ORDER_KEY_COLUMNS).agg(
        F.count("*").alias("headers"),
        F.count_if(F.isnull("date")).alias("undated"),
        F.count_if(F.datediff("shipped", "date") < 0).alias("shipped_early"),
    )
    orders = header_counts.join(
        star.order_revenue.select(*ORDER_KEY_COLUMNS, "line_count"),
        ORDER_KEY_COLUMNS,
        "left",
    )
    has_id = F.col("orderid") != ""
    total_headers = F.col("headers")
    violations = {
        "no_id": F.when(~has_id, total_headers),
        "repeated_id": F.when(has_id & (total_headers > 1), total_headers),
        "no_date": F.col("undated"),
        "shipped_before_order": F.col("shipped_early"),
        "no_lines": F.when(has_id & F.isnull("line_count"), total_headers),
    }
    flags = orders.withColumns(violations).unpivot(
        ["source", "orderid"], list(violations), "rule", "header_count"
    )
    return flags.filter(F.col("header_count") > 0)


def find_cross_source_duplicates(star: Star, sources: tuple[str, str]) -> DataFrame:
    """Find likely duplicates: groups of facts from both sources with the same customer, day and non-zero revenue."""
    facts = star.facts("customer_key", "day", "revenue", "source", "orderid")
    predicates = {source: F.col("source") == source for source in sources}
    candidates = (
        facts.filter(F.col("day").isNotNull() & (F.col("revenue") != 0))
        .groupBy("customer_key", F.col("day").alias("order_day"), "revenue")
        .agg(
            *(
                F.count_if(pred).alias(f"{source}_orders")
                for source, pred in predicates.items()
            ),
            *(
                F.min(F.when(pred, F.col("orderid"))).alias(f"{source}_orderid")
                for source, pred in predicates.items()
            ),
        )
    )
    return candidates.filter(F.least(*(f"{source}_orders" for source in sources)) > 0)
