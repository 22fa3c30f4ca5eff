"""Order line reports: revenue net of discounts, and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import money_product, money_sum
from orderloom.functions.text import null_if_empty
from orderloom.operators.joins import Lookup, look_up
from orderloom.sources.scratch import materialize


def net_revenue_by_category(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute gross revenue, discounts and net revenue for dated `sql` orders, per year and product category.

    Lines are pre-aggregated by order and category before joining to headers. This reduces skew from the very large
    standing order and replaces a distinct count of orders with a plain count.
    """
    categorised = look_up(
        lines.select("order_id", "product_id", "unit_price", "quantity", "discount"),
        Lookup(
            products.select(
                "product_id", null_if_empty(F.col("category")).alias("category")
            ),
            ["product_id"],
        ),
    )
    gross = F.col("unit_price") * F.col("quantity")
    discount = F.when(F.col("discount") != 0, money_product(gross, F.col("discount")))
    order_totals = categorised.groupBy(
        "order_id", F.coalesce("category", F.lit("unknown")).alias("category")
    ).agg(
        F.count("*").alias("lines"),
        money_sum(gross).alias("gross"),
        money_sum(discount).alias("discount"),
    )
    order_years = orders.filter(F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("year")
    )
    category_totals = (
        order_totals.join(order_years, "order_id")
        .groupBy("year", "category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            money_sum("gross").alias("gross_revenue"),
            money_sum("discount").alias("discount_amount"),
        )
    )
    return category_totals.withColumn(
        "net_revenue", F.col("gross_revenue") - F.col("discount_amount")
    )


def find_frequent_product_pairs(lines: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, and compute their `lift`.

    A basket is the set of products with a positive quantity in an order. The largest basket (the standing order,
    which contains nearly every product) is excluded from the self-join to avoid a row explosion. Any qualifying pair
    also occurs in another basket, so its count is incremented by one if the largest basket contains both products.
    """
    items = materialize(
        lines.filter(F.col("quantity") > 0).select("order_id", "product_id").distinct(),
        "baskets",
    )
    num_baskets, largest_order_id = (
        items.groupBy("order_id")
        .count()
        .agg(F.count("*"), F.max_by("order_id", "count"))
        .first()
    )
    in_largest_order = F.col("order_id") == F.lit(largest_order_id)
    product_stats = materialize(
        items.groupBy("product_id").agg(F.count("*"), F.bool_or(in_largest_order)),
        "products",
    )

    items_a, items_b = (
        items.filter(~in_largest_order).toDF("order_id", f"product_{side}")
        for side in "ab"
    )
    pairs = look_up(
        items_a, Lookup(items_b, ["order_id"], "inner", may_broadcast=False)
    )
    pairs = (
        pairs.filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .count()
    )
    for side in "ab":
        pairs = pairs.join(
            product_stats.toDF(f"product_{side}", f"orders_{side}", f"largest_{side}"),
            f"product_{side}",
        )
    support_count = F.col("count") + (F.col("largest_a") & F.col("largest_b")).cast(
        "long"
    )
    lift = (
        support_count.cast("double")
        * num_baskets
        / F.col("orders_a")
        / F.col("orders_b")
    )
    metric_cols = (
        support_count.alias("orders_both"),
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )
    return pairs.filter(support_count >= 2).select(
        "product_a", "product_b", *metric_cols
    )
