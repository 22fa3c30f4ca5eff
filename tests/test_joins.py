"""Check that lookups match plain joins under every join strategy and mitigate key skew."""

import pytest
from pyspark.sql import functions as F

from orderloom.operators.joins import Lookup, is_broadcastable, look_up
from orderloom.sources.scratch import materialize
from tests.support import (
    LARGE_SCALE_SETTINGS,
    collect_multiset,
    physical_plan,
    settings,
)


@pytest.fixture(scope="module")
def orders(spark):
    """Return skewed orders: a third are identical rows for one customer, and a sixth have a null customer."""
    row_id = F.col("id")
    customer = (
        F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1500).cast("int")
    )
    employee = F.when(row_id % 3 == 0, 1).otherwise(row_id % 40)
    df = spark.range(30_000, numPartitions=16).select(
        customer.alias("customer"), employee.alias("employee")
    )
    return materialize(df, "orders")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.range(1000).select(
        F.col("id").alias("customer"), (F.col("id") % 9).alias("country")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookups_match_plain_joins(spark, orders, customers, how):
    employees = spark.range(30).select(
        F.col("id").alias("employee"), F.lit("agent").alias("title")
    )
    expected = collect_multiset(
        orders.join(customers, "customer", how).join(employees, "employee", "left")
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined = look_up(
            orders,
            Lookup(customers, ["customer"], how),
            Lookup(employees, ["employee"]),
        )
        assert "_salt" in physical_plan(joined)
        assert "Broadcast" not in physical_plan(joined)
        assert collect_multiset(joined) == expected


def test_salting_distributes_duplicate_hot_key_rows_across_partitions(
    spark, orders, customers
):
    def collect_partition_stats(joined):
        return (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("country"))
            .collect()
        )

    with settings(spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "32"}):
        max_unsalted_rows = max(
            row.rows
            for row in collect_partition_stats(
                orders.join(customers, "customer", "left")
            )
        )
        max_salted_rows = max(
            row.rows
            for row in collect_partition_stats(
                look_up(orders, Lookup(customers, ["customer"]))
            )
        )
    assert max_unsalted_rows >= 10_000
    assert max_salted_rows < 4_000


@pytest.mark.parametrize(
    "extra",
    ["map('desk', employee)", "array(struct(map(1, employee)))", "parse_json('[1]')"],
)
def test_salted_lookups_preserve_unhashable_columns(spark, orders, customers, extra):
    annotated = orders.withColumn("extra", F.expr(extra))
    json_columns = {"extra": F.to_json("extra")}
    expected = collect_multiset(
        annotated.join(customers, "customer", "left").withColumns(json_columns)
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined = look_up(annotated, Lookup(customers, ["customer"]))
        assert "_salt" in physical_plan(joined)
        assert collect_multiset(joined.withColumns(json_columns)) == expected


def test_lookup_respects_broadcast_threshold(spark, orders, customers):
    assert "BroadcastHashJoin" in physical_plan(
        look_up(orders, Lookup(customers, ["customer"]))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert not is_broadcastable(customers)
        assert "Broadcast" not in physical_plan(
            look_up(orders, Lookup(customers, ["customer"]))
        )


def test_small_lookup_uses_shuffled_hash_join_when_broadcast_is_disallowed(
    orders, customers
):
    joined = look_up(orders, Lookup(customers, ["customer"], may_broadcast=False))
    assert "ShuffledHashJoin" in physical_plan(joined)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_small_batch_prefilters_large_lookup_with_semi_join(spark, customers, how):
    batch = (
        spark.range(995, 1005)
        .select(F.col("id").alias("customer"))
        .union(spark.range(995, 997))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined = look_up(batch, Lookup(customers, ["customer"], how))
        assert "LeftSemi" in physical_plan(joined)
        assert collect_multiset(joined) == collect_multiset(
            batch.join(customers, "customer", how)
        )
