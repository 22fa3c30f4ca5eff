"""Verify that every query expressible in SQL exactly matches its SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.cli import available_queries
from orderloom.errors import EmptyWarehouseError
from orderloom.session import run_concurrently
from orderloom.sql_definitions import sql_definition
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    physical_plan,
    settings,
    stored_plans,
)

QUERIES = available_queries()
# Approximate, sampling, ML and transliteration queries are covered by property checks instead.
QUERIES_WITHOUT_SQL = {
    "approx_active_customers",
    "approx_order_value_quantiles",
    "dashboard_sample",
    "cross_script_customer_matches",
    "overseas_customer_twins",
    "customer_match_model",
    "delivery_risk_model",
    "revenue_forecast",
    "customer_segments",
    "customer_churn_model",
}
# These queries summarise tables, columns or sources, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "warehouse_refresh": 4,
    "kpi_report": 1,
    "kpi_global": 1,
    "end_to_end_refresh": 1,
    "source_column_profile": 66,
    "coercion_audit": 5,
    "revenue_reconciliation": 2,
    "load_audit": 8,
}
JOIN_HEAVY_QUERIES = (
    "kpi_by_country",
    "fact_rejects",
    "fact_orders_upsert",
    "dashboard_refresh",
    "customer_order_history",
    "employee_misattribution",
    "revenue_reconciliation",
    "products_bought_together",
)
UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def comparisons(spark, odd_exports, request):
    """Run the selected SQL comparisons concurrently, since each query uses only one core on tables this small."""

    def validate_query(name):
        result_df = QUERIES[name](spark, odd_exports)
        assert_matches_sql(result_df, sql_definition(name), odd_exports)
        assert not re.search(UNSCALABLE_OPERATORS, physical_plan(result_df))

    selected = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with stored_plans() as plans, ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(validate_query, name) for name in selected}
    assert [plan for plan in plans if re.search(UNSCALABLE_OPERATORS, plan)] == []
    return futures


def test_join_heavy_queries_match_sql_without_broadcast_joins(spark, odd_exports):
    def validate_query(name):
        assert_matches_sql(
            QUERIES[name](spark, odd_exports), sql_definition(name), odd_exports
        )

    with settings(spark, LARGE_SCALE_SETTINGS):
        run_concurrently(spark, validate_query, JOIN_HEAVY_QUERIES)


def test_queries_handle_empty_tables(spark, empty_exports):
    names = [name for name in QUERIES if name != "notebook_report"]
    row_counts = run_concurrently(
        spark, lambda name: len(QUERIES[name](spark, empty_exports).collect()), names
    )
    assert {
        name: count for name, count in zip(names, row_counts, strict=True) if count
    } == EMPTY_INPUT_ROW_COUNTS


def test_notebook_report_raises_on_empty_warehouse(spark, empty_exports):
    with pytest.raises(EmptyWarehouseError):
        QUERIES["notebook_report"](spark, empty_exports)
