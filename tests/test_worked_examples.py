"""Test queries against hand-calculated results, using synthetic exports that cover business rule edge cases."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom.cli import available_queries
from orderloom.session import run_concurrently
from tests.support import records, write_exports

EXPORTS = {
    "sql_customers": records(
        "customer_id company_name country city",
        ("A", "Alpha", "Peru", None),
        ("A2", "ALPHA ", "PERU", "Lima"),
        *(
            (name[0], name, "Peru", None)
            for name in ("Beta", "Caf? Brol", "Delta", "Echo", "Fox")
        ),
        ("1", "Idle", "Chad", None),
    ),
    "access_customers": records(
        "id company country_region city state_province",
        ("1", "alpha", "Chad", "Sarh", "South"),
        ("2", "CAFÉ BROL", " Perú", None, None),
        ("2.0", "Golf", " Perú", None, None),
    ),
    "sql_employees": records(
        "employee_id first_name last_name",
        (1, "Ana", "Ruiz"),
        (2, "Bo", "Li"),
        (3, "Cy", "Ng"),
    ),
    "access_employees": records(
        "id first_name last_name", ("1", "Zoe", "Park"), ("2", "BO", "LI")
    ),
    # As of the latest order date, pending orders 2 to 7 are 30, 31, 90, 91, 365 and 366 days old.
    "sql_orders": records(
        "order_id customer_id employee_id order_date shipped_date",
        (1, "A", 1, "2021-12-31 23:00:00", "2021-12-31 01:00:00"),
        (2, "A2", 1, "2021-12-01 00:30:00", None),
        (3, "B", 1, "2021-11-30 23:59:00", None),
        (4, "C", 1, "2021-10-02", None),
        (5, "D", 1, "2021-10-01", None),
        (6, "A", 1, "2020-12-31", None),
        (7, "B", 1, "2020-12-30", None),
        (8, "A", 2, None, None),
        (9, "E", 2, "2021-11-01", "2021-10-31"),
        (10, "F", 2, "2021-11-01", "2021-11-11"),
        (11, "a", 1, "2021-11-01", None),
    ),
    "access_orders": records(
        "order_id customer_id employee_id order_date shipped_date shipping_fee paid_date",
        ("27", "1", "1", "1/12/2021", "2021-12-04", "0", " 5/12/2021"),
        ("27.0", "1", "1", "1/12/2021", "2021-12-04", " ", ""),
        (None, "2", "2", "2021-11-01", "tbd", "12,50", None),
        ("12", "9", "9", "31/02/2022", None, "$8", None),
    ),
    "sql_order_details": records(
        "order_id product_id quantity unit_price discount",
        *[(1, 1, 5, "10", "0.1")] * 2,
        (2, 2, 1, "10", None),
        *((order_id, 1, 1, "20", "0") for order_id in (3, 4, 5, 10)),
        (6, 1, 1, "5", "0"),
        (7, 1, -1, "5", "0.2"),
        (9, 3, 1, "20", "0"),
        (10, 1, None, "9", "0"),
        (11, 1, 1, "7", "0"),
        (12, 1, 2, "4", "0"),
    ),
    "access_order_details": records(
        "order_id quantity unit_price",
        ("0027", "2", "5"),
        (" ", "1", "3"),
        ("1", "x", "2"),
    ),
    "sql_products": records("product_id category", (1, "Tea"), (2, "")),
}
TIED_NAMES = {3: "caf? brol", 5: "delta", 6: "echo", 7: "fox"}

# Expected rows for each query; row order is ignored.
EXPECTED = {
    "customer_crosswalk": [
        ("sql", "A", 1, "alpha", True),
        ("sql", "A2", 1, "alpha", False),
        ("sql", "B", 2, "beta", True),
        *(
            ("sql", name[0].upper(), key, name, True)
            for key, name in TIED_NAMES.items()
        ),
        ("sql", "1", 9, "idle", True),
        ("access", "1", 1, "alpha", False),
        ("access", "2", 8, "golf", True),
    ],
    "employee_crosswalk": [
        ("sql", "1", 1, "ana ruiz", True),
        ("sql", "2", 2, "bo li", False),
        ("sql", "3", 3, "cy ng", False),
        ("access", "1", 4, "zoe park", True),
        ("access", "2", 2, "bo li", False),
    ],
    "customer_merge_log": [(1, "alpha", "sql", "A", 2, 1, 3, 3, 2)],
    "customer_golden_record": [
        (1, "alpha", "Alpha", "Peru", "Lima", "South", 2),
        (2, "beta", "Beta", "Peru", None, None, 0),
    ],
    "lost_accent_matches": [("C", "Caf? Brol", "CAFÉ BROL")],
    "idle_members": [
        ("customer", 4, "cafe brol", "access"),
        ("customer", 9, "idle", "sql"),
        ("employee", 3, "cy ng", "sql"),
    ],
    "orphan_order_lines": [
        ("sql", "12", 1, 8),
        ("access", "", 1, 3),
        ("access", "1", 1, 0),
    ],
    "revenue_reconciliation": [
        ("sql", 11, 10, 1, 225, 8, 0, 210, 7),
        ("access", 4, 3, 1, 13, 3, 10, 20, 0),
    ],
    "order_quality_flags": [
        ("sql", "8", "no_date", 1),
        ("sql", "8", "no_lines", 1),
        ("sql", "9", "shipped_before_order", 1),
        ("access", "27", "repeated_id", 2),
        ("access", "", "no_id", 1),
        ("access", "12", "no_date", 1),
        ("access", "12", "no_lines", 1),
    ],
    "cross_source_duplicate_orders": [(1, date(2021, 12, 1), 10, 1, 2, "2", "27")],
    "employee_misattribution": [
        (1, "ana ruiz", 7, 170, 0, 0, 0, 7),
        (2, "bo li", 4, 40, 4, 40, 0, 0),
        (4, "zoe park", 2, 20, 8, 180, 6, 0),
    ],
    "coercion_audit": [
        ("access_orders.order_date", 0, 3, 1, "31/02/2022"),
        ("access_orders.shipped_date", 1, 2, 1, "tbd"),
        ("access_orders.shipping_fee", 1, 1, 2, "$8"),
        ("access_order_details.quantity", 0, 2, 1, "x"),
        ("access_order_details.unit_price", 0, 3, 0, None),
    ],
    "source_column_profile": [
        ("access_orders", "order_id", 4, 1, 3, 4, "number"),
        ("access_orders", "customer_id", 4, 0, 3, 1, "integer"),
        ("access_orders", "order_date", 4, 0, 3, 10, "text"),
        ("access_orders", "paid_date", 4, 3, 1, 10, "timestamp"),
        ("access_orders", "taxes", 4, 4, 0, None, "empty"),
    ],
    "load_audit": [
        ("sql", "customers", 8, None, None),
        ("sql", "employees", 3, None, None),
        ("sql", "orders", 11, 2020, 2021),
        ("sql", "lines", 13, None, None),
        ("access", "customers", 3, None, None),
        ("access", "employees", 2, None, None),
        ("access", "orders", 4, 2021, 2021),
        ("access", "lines", 3, None, None),
    ],
    "pending_order_aging": [
        (1, "ana ruiz", "0-30", 1, 10),
        (1, "ana ruiz", "31-90", 2, 40),
        (1, "ana ruiz", "91-365", 2, 25),
        (1, "ana ruiz", "over 365", 1, -5),
        (2, "bo li", "31-90", 1, 0),
        (2, "bo li", "undated", 1, 0),
    ],
    # Lead times are 0, 3, 3 and 10 days; order 9 is excluded because its ship date precedes its order date.
    "shipping_lead_time": [("Peru", 2021, 4, 4, 3, 10, 10)],
    "top_clients_per_country": [
        ("Peru", 2021, 1, "Alpha", 130, 56.52),
        *(
            ("Peru", 2021, *ranked_client, 20, 8.7)
            for ranked_client in enumerate(("Beta", "Caf? Brol", "Delta", "Echo"), 2)
        ),
        ("Peru", 2020, 1, "Alpha", 5, None),
        ("Peru", 2020, 2, "Beta", -5, None),
        (" Perú", 2021, 1, "Golf", 0, None),
    ],
    "customer_value_ranking": [
        (1, "alpha", 6, 135, 1, 58.7),
        (3, "caf? brol", 1, 20, 2, 67.39),
        (5, "delta", 1, 20, 3, 76.09),
        (6, "echo", 1, 20, 4, 84.78),
        (7, "fox", 1, 20, 5, 93.48),
        (2, "beta", 2, 15, 6, 100),
    ],
    "customer_cohort_retention": [
        ("2020-12", 0, 2, 2, 100),
        ("2020-12", 11, 1, 2, 50),
        ("2020-12", 12, 1, 2, 50),
        ("2021-10", 0, 2, 2, 100),
        ("2021-11", 0, 3, 3, 100),
    ],
    "kpi_by_country_merged": [("peru", "Peru", 2, 13, 5, 230, 8)],
    "net_revenue_by_category": [
        (2021, "Tea", 8, 6, 187, 10, 177),
        (2021, "unknown", 2, 2, 30, 0, 30),
        (2020, "Tea", 2, 2, 0, -1, 1),
    ],
    "sales_cube": [
        (7, None, None, None, 12, 5, 230, 7),
        (6, None, None, "Ana Ruiz", 7, 1, 170, 6),
        (6, None, None, "Bo Li", 3, 2, 40, 1),
        (6, None, None, "Zoe Park", 2, 2, 20, 0),
        (5, None, "Peru", None, 11, 5, 230, 6),
        (5, None, " Perú", None, 1, 0, 0, 1),
        (3, 2020, None, None, 2, 0, 0, 2),
        (3, 2021, None, None, 10, 5, 230, 5),
    ],
    "daily_kpi_calendar": [
        (date(2020, 12, 30), 1, -5, -5, -5, 1),
        (date(2021, 10, 28), 0, 0, 40, 40, 4),
        (date(2021, 10, 29), 0, 0, 40, 20, 4),
        (date(2021, 11, 1), 3, 40, 80, 40, 6),
        (date(2021, 11, 11), 0, 0, 80, 40, 5),
        (date(2021, 12, 31), 1, 100, 230, 100, 7),
    ],
}
# Filter predicates that restrict results too large to list in full to the rows in EXPECTED.
RESULT_FILTERS = {
    "customer_golden_record": "customer_key < 3 OR filled_fields > 0",
    "source_column_profile": "table_name = 'access_orders' AND column_name RLIKE '^(order|customer|paid|taxes)'",
    "sales_cube": "bit_count(rolled_up) > 1",
    "daily_kpi_calendar": " OR ".join(
        f"date = '{day}'" for day, *_ in EXPECTED["daily_kpi_calendar"]
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    exports_dir = write_exports(tmp_path_factory.mktemp("worked"), EXPORTS)

    def run_query(name):
        df = available_queries()[name](spark, exports_dir).filter(
            RESULT_FILTERS.get(name, "true")
        )
        rounded_df = df.withColumns(
            {
                column: F.round(column, 2)
                for column, dtype in df.dtypes
                if dtype == "double"
            }
        )
        return name, Counter(map(tuple, rounded_df.collect()))

    return dict(run_concurrently(spark, run_query, EXPECTED))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name] == Counter(EXPECTED[name])
