"""Test the star schema built from the sample exports against hand-calculated results."""

import re
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.errors import MissingColumnError, MissingTableError
from orderloom.reports import kpis
from orderloom.sources.tables import read_table, create_small_dataframe
from orderloom.sql_definitions import sql_definition
from orderloom.warehouse.conform import Feed, Source
from orderloom.warehouse.dimensions import KeyMode, build_date_dimension
from orderloom.warehouse.queries import fact_orders
from orderloom.warehouse.staging import stage_customers, stage_employees, stage_orders
from orderloom.warehouse.star import LiveStar, StoredStar
from orderloom.warehouse.systems import read_sources
from tests.samples import SAMPLE_TABLES
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    collect_multiset,
    physical_plan,
    collect_rows,
    settings,
    source_table,
    write_exports,
)


@pytest.fixture(scope="module")
def star(spark, miniature):
    return LiveStar.from_exports(spark, miniature)


def test_deduplicates_customers_by_name_without_merging_fields(star):
    assert sorted(collect_rows(star.customers.table)) == [
        (1, "BOLT", "Bolt Ltd", "UK", "Leeds", None, "sql", "bolt ltd"),
        (2, "ACME", "Café  Acme", "France", None, None, "sql", "cafe acme"),
        (3, "2", "Delta", "USA", None, None, "access", "delta"),
        (4, "NOCO", "No Country", None, None, None, "sql", "no country"),
    ]


def test_foreign_keys_resolve_per_source_and_through_merged_duplicates(star):
    assert sorted(collect_rows(star.fact_table())) == [
        (
            1,
            "10",
            datetime(2020, 1, 30),
            datetime(2020, 2, 1),
            1,
            "sql",
            "ACME",
            "1",
            25,
            2,
            1,
        ),
        (2, "11", datetime(2020, 1, 31), None, 0, "sql", "NOCO", "1", 12, 4, 1),
        (
            3,
            "10",
            datetime(2020, 2, 1),
            datetime(2020, 2, 3),
            1,
            "access",
            "1",
            "1",
            10,
            2,
            2,
        ),
        (4, "11", datetime(2020, 2, 2, 17), None, 0, "access", "2", "1", 0, 3, 2),
    ]
    assert collect_rows(star.rejects().select("orderid", "revenue", "reason")) == [
        ("12", 99, "customer")
    ]


def test_fact_orders_matches_sql_with_large_scale_settings(spark, odd_exports):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_matches_sql(
            fact_orders(spark, odd_exports), sql_definition("fact_orders"), odd_exports
        )


def test_legacy_key_mode_misattributes_and_drops_orders(spark, miniature):
    legacy_star = LiveStar.from_exports(spark, miniature, KeyMode.LEGACY)
    assert collect_rows(kpis.by_employee(legacy_star)) == [
        ("zoe o'neil-park", 3, 1, 37, 2)
    ]


def test_date_dimension_truncates_timestamps_before_building_range(spark):
    facts_df = create_small_dataframe(
        spark,
        [(datetime(2020, 1, 1, 17),), (datetime(2020, 1, 3, 9),), (None,)],
        "date timestamp_ntz",
    )
    assert collect_rows(build_date_dimension(facts_df)) == [
        (date(2020, 1, day), 2020) for day in (1, 2, 3)
    ]


def test_keep_dangling_controls_orphan_fact_retention(star):
    tables = (
        star.fact_table(),
        star.customers.table.filter("customer_key <> 3"),
        star.employees.table,
    )
    assert collect_multiset(StoredStar(*tables).facts("country")) == Counter(
        {("France",): 2, (None,): 2}
    )
    assert StoredStar(*tables, keep_dangling=False).facts("source").count() == 3


def test_report_plan_prunes_unused_columns(spark, miniature):
    plan = physical_plan(LiveStar.from_exports(spark, miniature).facts("status"))
    assert [
        column
        for column in ("unit_price", "company_name", "last_name", "order_date")
        if column in plan
    ] == []


def test_staging_codegen_stays_within_jit_method_size_limit(spark, miniature, capsys):
    """The JVM does not JIT-compile methods over 8,000 bytes; order staging has the most cleaning in one method."""
    stage_orders(read_table(spark, miniature, "access_orders")).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_missing_parquet_column_raises_instead_of_reading_null(spark, tmp_path):
    exports_dir = write_exports(tmp_path / "with space & 100%", SAMPLE_TABLES)
    orders = source_table("sql_orders", SAMPLE_TABLES["sql_orders"]).drop_columns(
        "customer_id"
    )
    pq.write_table(orders, f"{exports_dir}/sql_orders.parquet")
    with pytest.raises(
        MissingColumnError, match="'sql orders' lacks the required column 'customer_id'"
    ):
        LiveStar.from_exports(spark, exports_dir).fact_table()


def test_new_source_requires_only_configuration(spark, miniature):
    customers_df = create_small_dataframe(
        spark, [(1, "DELTA", "Peru")], "no int, firm string, land string"
    )
    employees_df = create_small_dataframe(
        spark, [(1, "ana  ruiz")], "no int, clerk string"
    )
    order_row = (10, 1, 1, date(2021, 5, 1), "sent")
    orders_df = create_small_dataframe(
        spark, [order_row], "no int, buyer int, by int, day date, state string"
    )
    lines_df = create_small_dataframe(
        spark,
        [(10, 0.1, 3), (10, float("nan"), 1)],
        "sale int, each double, pieces int",
    )
    is_sent = F.col("state") == "sent"
    shop_source = Source(
        name="shop",
        rank=0,
        customers=Feed(
            customers_df, {"customerid": "no", "companyname": "firm", "country": "land"}
        ),
        employees=Feed(employees_df, {"employeeid": "no", "name": "clerk"}),
        orders=Feed(
            orders_df,
            {
                "orderid": "no",
                "c_ref": "buyer",
                "e_ref": "by",
                "date": "day",
                "delivered": is_sent,
            },
        ),
        lines=Feed(
            lines_df, {"orderid": "sale", "unit_price": "each", "quantity": "pieces"}
        ),
    )
    star = LiveStar(spark, [*read_sources(spark, miniature), shop_source])
    facts_df = star.facts(
        "fact_key", "source", "country", "employee_key", "delivered", "revenue"
    )
    assert sorted(
        collect_rows(facts_df.withColumn("revenue", F.col("revenue").cast("double")))
    ) == [
        (1, "shop", "Peru", 1, 1, 0.3),
        (2, "sql", "France", 1, 1, 25),
        (3, "sql", None, 1, 0, 12),
        (4, "access", "France", 2, 1, 10),
        (5, "access", "Peru", 2, 0, 0),
    ]
    with pytest.raises(ValueError, match="own name and its own rank"):
        LiveStar(spark, [shop_source, shop_source])


def test_missing_order_lines_yield_zero_revenue_but_missing_orders_raise(
    spark, tmp_path
):
    without_lines = {
        table: rows
        for table, rows in SAMPLE_TABLES.items()
        if not table.endswith("details")
    }
    star = LiveStar.from_exports(spark, write_exports(tmp_path / "a", without_lines))
    assert collect_rows(kpis.overall(star)) == [(4, 2, 2, 0, 50.0)]

    without_orders = {
        table: rows for table, rows in SAMPLE_TABLES.items() if table != "access_orders"
    }
    with pytest.raises(MissingTableError, match="access_orders"):
        LiveStar.from_exports(
            spark, write_exports(tmp_path / "b", without_orders)
        ).fact_table()


def test_staging_defaults_optional_columns(spark, miniature):
    employees_df = stage_employees(
        read_table(spark, miniature, "access_employees").select("last_name", "id")
    )
    assert collect_rows(employees_df) == [("1", None, "O'Neil-Park", *[None] * 7, "")]
    orders_df = stage_orders(
        read_table(spark, miniature, "access_orders").drop(
            "shipping_fee", "ship_country_region"
        )
    )
    assert collect_rows(orders_df.select("shipcountry", "freight", "delivered")) == [
        (None, 0, 1),
        (None, 0, 0),
    ]


@pytest.mark.parametrize(
    ("stage", "table", "column"),
    [
        (stage_customers, "access_customers", "company"),
        (stage_employees, "access_employees", "id"),
        (stage_orders, "access_orders", "shipped_date"),
    ],
)
def test_staging_reports_missing_required_column(
    spark, miniature, stage, table, column
):
    with pytest.raises(
        MissingColumnError, match=f"'{table}' lacks the required column '{column}'"
    ):
        stage(read_table(spark, miniature, table).drop(column))
