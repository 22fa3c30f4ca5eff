"""Tests for report sort order, rounding, and the error bounds of approximate and sampled reports."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.matching.names import find_cross_script_matches, match_overseas_accounts
from orderloom.reports import customers, dashboard, kpis, trends
from orderloom.reports.products import find_frequent_product_pairs
from orderloom.sources.tables import create_small_dataframe
from orderloom.warehouse.star import LiveStar, StoredStar
from tests.support import data_folder, collect_rows

FLAT_FACT_SCHEMA = "date timestamp_ntz, country string, emp_norm string, delivered int, revenue decimal(37,8)"


def flat_star(spark, *facts):
    rows = [
        (datetime(*ymd), country, name, delivered, Decimal(revenue))
        for ymd, country, name, delivered, revenue in facts
    ]
    return StoredStar(
        create_small_dataframe(spark, rows, FLAT_FACT_SCHEMA).withColumn(
            "employee", F.col("emp_norm")
        )
    )


@pytest.fixture(scope="module")
def generated(spark):
    columns = (
        "source",
        "date",
        "delivered",
        "revenue",
        "company_norm",
        "client",
        "employee",
        "country",
    )
    return LiveStar.from_exports(spark, data_folder("sf0.01")).flattened(*columns)


def test_summaries_and_panels_follow_documented_sort_order(spark):
    star = flat_star(
        spark,
        ((2021, 1, 1), "b", "y", 1, 5),
        ((2020, 12, 1), "c", "z", 1, 1),
        ((2020, 2, 1), "c", "z", 0, 1),
        ((2020, 2, 1), "a", "x", 0, 5),
    )
    assert [row[0] for row in collect_rows(kpis.by_country(star))] == ["c", "a", "b"]
    assert [row[0] for row in collect_rows(kpis.by_employee(star))] == ["z", "x", "y"]
    assert [row[0] for row in collect_rows(kpis.by_month(star))] == [
        "2020-02",
        "2020-12",
        "2021-01",
    ]
    assert sorted(collect_rows(dashboard.ranking_panels(star, bars=2))) == [
        ("countries", 1, "a", 1.0),
        ("countries", 2, "c", 2.0),
        ("employees", 1, "y", 5.0),
        ("employees", 2, "x", 5.0),
    ]


def test_delivery_status_share_rounds_half_to_even(spark):
    star = flat_star(
        spark, *(((2020, 1, 1), "a", "x", int(i > 0), 0) for i in range(16))
    )
    assert collect_rows(dashboard.delivery_status_share(star)) == [
        ("Delivered", 15, 93.8),
        ("Not Delivered", 1, 6.2),
    ]


def test_revenue_growth_requires_positive_prior_year_revenue(spark):
    revenues = {2018: 10, 2019: -5, 2020: 8, 2022: 16}
    star = flat_star(
        spark,
        *(((year, 1, 1), "a", "x", 1, revenue) for year, revenue in revenues.items())
    )
    assert sorted(
        collect_rows(trends.revenue_growth_by_country(star).drop("country", "revenue"))
    ) == [
        (2018, None, None),
        (2019, 10, -150.0),
        (2020, -5, None),
        (2022, None, None),
    ]


def test_active_customers_are_estimated_within_five_percent(generated):
    order_counts = Counter()
    distinct_customers = defaultdict(set)
    for country, year, customer in collect_rows(
        generated.facts("country", "year", "company_norm").dropna()
    ):
        for group in ((country, year), (country, None), (None, year), (None, None)):
            order_counts[group] += 1
            distinct_customers[group].add(customer)
    estimates = collect_rows(customers.active_customers(generated))
    assert {
        (country, year): total for country, year, total, _ in estimates
    } == order_counts
    for country, year, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(distinct_customers[country, year]), rel=0.05, abs=2
        )


def test_order_value_quantile_rank_error_is_within_half_a_percent(generated):
    revenues = defaultdict(list)
    for source, year, revenue in sorted(
        collect_rows(generated.facts("source", "year", "revenue").dropna())
    ):
        revenues[source, year].append(float(revenue))
    estimates = collect_rows(kpis.order_value_quantiles(generated))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(values) for group, values in revenues.items()
    }
    for source, year, count, *quantiles in estimates:
        values = revenues[source, year]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (probability + 0.005) * count + 1
            assert bisect_right(values, estimate) >= (probability - 0.005) * count - 1


def test_sampled_points_are_unchanged_and_weights_sum_to_population_size(generated):
    points = set(
        collect_rows(dashboard.sales_by_year_client_employee(generated).drop("source"))
    )
    sample = collect_rows(dashboard.sample_points(generated))
    assert {row[:-1] for row in sample} <= points
    stratum_sizes = Counter((year, status) for year, _, _, status, *_ in points)
    sample_sizes = Counter((year, status) for year, _, _, status, *_ in set(sample))
    assert sample_sizes == {
        stratum: min(size, 200) for stratum, size in stratum_sizes.items()
    }
    assert sum(row[-1] for row in sample) == pytest.approx(len(points))


def test_transliteration_depends_only_on_name_and_alternative_spellings_are_flagged(
    spark,
):
    # Synthetic company names.
    names = [
        "hamjor mills",
        "khamior ltd",
        "hamjor ltd",
        "sakura",
        "other",
        "хамйор mills",
        "хамйор ltd",
        "サクラ",
    ]
    names += ["σοφα", "сопhа", "одна", "東京", ""]
    rows = [(key, name, "sql") for key, name in enumerate(names, start=1)]
    dimension_df = create_small_dataframe(
        spark, rows, "customer_key bigint, company_norm string, source string"
    )
    matches_df = find_cross_script_matches(dimension_df).select(
        "merged_key", "customer_key", "latin_name", "spelling"
    )
    assert sorted(collect_rows(matches_df)) == [
        (1, 1, "hamjor mills", "alternative"),
        (1, 6, "khamior mills", "alternative"),
        (2, 2, "khamior ltd", "usual"),
        (2, 7, "khamior ltd", "usual"),
        (3, 3, "hamjor ltd", "alternative"),
        (3, 7, "khamior ltd", "alternative"),
        (4, 4, "sakura", "usual"),
        (4, 8, "sakura", "usual"),
        (9, 9, "sopha", "usual"),
        (9, 10, "sopha", "usual"),
    ]


def test_overseas_accounts_match_duplicates_across_scripts(spark):
    # Synthetic company names.
    names = [
        "サクラー\u3000Ltd",
        " SAKURA ltd",
        "Σοφάς",
        "한강",
        "Unknown",
        "Unknown",
        None,
    ]
    accounts_df = create_small_dataframe(
        spark,
        list(enumerate(names, start=1)),
        "customer_id bigint, company_name string",
    )
    dimension_df = create_small_dataframe(
        spark,
        [(7, "sophas"), (8, "unknown")],
        "customer_key bigint, company_norm string",
    )
    assert sorted(
        collect_rows(
            match_overseas_accounts(accounts_df, dimension_df).drop("company_name")
        )
    ) == [
        (1, "sakura ltd", 1, 2, None),
        (2, "sakura ltd", 1, 2, None),
        (3, "sophas", 3, 1, 7),
        (4, "hangang", 4, 1, None),
    ]


def test_product_pairs_count_largest_basket_without_expanding_it(spark):
    baskets = {
        1: [1, 2, 3, 4, 5],
        2: [1, 2, 2],
        3: [3, 6],
        4: [6, 3],
        5: [1],
        6: [4, 6],
    }
    rows = [
        (order, product, 1)
        for order, products in baskets.items()
        for product in products
    ]
    lines_df = create_small_dataframe(
        spark,
        [*rows, (5, 3, -1), (7, 1, None)],
        "order_id bigint, product_id bigint, quantity int",
    )
    assert sorted(collect_rows(find_frequent_product_pairs(lines_df))) == [
        (1, 2, 2, 3, 2, 2.0),
        (3, 6, 2, 3, 3, 4 / 3),
    ]
