"""Check that upserts, restatements and backfills are idempotent and recover from interruptions."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.reports.restatement import restate_months, store_monthly_summary
from orderloom.sources import files
from orderloom.sources.tables import SCHEMAS, read_table, create_small_dataframe
from orderloom.sources.versioned import VersionedTable
from orderloom.warehouse.backfill import YearlyBackfill
from orderloom.warehouse.dimensions import CUSTOMERS, DimensionBuilder
from orderloom.warehouse.history import OrderHistory
from orderloom.warehouse.incremental import (
    apply_order_updates,
    merge_source,
    store_fact,
)
from orderloom.warehouse.replay import IncrementalWarehouse
from orderloom.warehouse.star import LiveStar, StoredStar
from orderloom.warehouse.systems import read_sources
from tests.samples import SAMPLE_TABLES
from tests.support import (
    LARGE_SCALE_SETTINGS,
    Stop,
    collect_multiset,
    data_folder,
    records,
    rows_moved,
    collect_rows,
    settings,
    source_table,
    stopping,
    write_exports,
)


@pytest.fixture(scope="module")
def star(spark, miniature):
    return LiveStar.from_exports(spark, miniature)


def updates(spark, *rows):
    columns = (
        "update_id order_id changed_at is_deleted customer_id employee_id order_date"
    )
    table = source_table("sql_order_updates", records(columns, *rows))
    return spark.createDataFrame(table, SCHEMAS["sql_order_updates"].ddl)


def test_merge_source_preserves_surrogate_keys_across_failures_and_retries(
    spark, miniature, tmp_path
):
    sql_source, access_source = read_sources(spark, miniature)
    table = VersionedTable(spark, str(tmp_path), ["customer_key"])
    table.replace(DimensionBuilder(CUSTOMERS, [access_source]).table)
    with stopping(files, "write_marker"), pytest.raises(Stop):
        merge_source(table, CUSTOMERS, sql_source)
    assert table.read().count() == 2

    merged = merge_source(table, CUSTOMERS, sql_source)
    assert sorted(
        collect_rows(merged.select("customer_key", "customerid", "action"))
    ) == [
        (1, "ACME", "updated"),
        (2, "2", "unchanged"),
        (3, "BOLT", "inserted"),
        (4, "NOCO", "inserted"),
    ]
    assert collect_multiset(
        merge_source(table, CUSTOMERS, sql_source).drop("action")
    ) == collect_multiset(merged.drop("action"))
    low_priority_result = merge_source(
        table, CUSTOMERS, access_source, outranked_by=["sql"]
    )
    assert collect_multiset(low_priority_result.drop("action")) == collect_multiset(
        merged.drop("action")
    )


def test_order_updates_preserve_keys_without_reuse_and_restate_affected_months(
    spark, star, tmp_path
):
    def collect_sql_orders(facts):
        return sorted(
            collect_rows(
                facts.filter("source = 'sql'").select("fact_key", "orderid", "revenue")
            )
        )

    fact = store_fact(star, str(tmp_path / "fact"))
    summary = VersionedTable(spark, str(tmp_path / "summary"), ["period"])
    store_monthly_summary(summary, fact)
    batch = updates(
        spark,
        (2, 10, "2025-01-02", False, "BOLT", 1, "2020-03-05"),
        (1, 10, "2025-01-02", True, None, None, None),
        (3, 11, "2025-01-01", False, "GONE", 1, "2020-01-31"),
        (4, 100, "2025-01-01", False, "ACME", 1, None),
        (5, 12, "2025-01-01", False, "ACME", 1, "2020-03-01"),
    )
    updated_facts = apply_order_updates(fact, star, batch)
    assert collect_sql_orders(updated_facts) == [
        (1, "10", 25),
        (5, "12", 99),
        (6, "100", 0),
    ]
    assert collect_multiset(
        apply_order_updates(fact, star, batch.union(batch))
    ) == collect_multiset(updated_facts)

    restated = restate_months(summary, fact)
    assert sorted(collect_rows(restated)) == [
        ("2020-01", 2, 0, 1, 0, 37, 0),
        ("2020-03", 0, 2, 0, 0, 0, 124),
    ]
    assert collect_multiset(summary.read()) == collect_multiset(
        StoredStar(fact.read()).totals("period")
    )
    assert restate_months(summary, fact).count() == 0

    apply_order_updates(
        fact, star, updates(spark, (6, 100, "2025-02-01", True, "ACME", 1, None))
    )
    final_facts = apply_order_updates(
        fact, star, updates(spark, (7, 9, "2025-03-01", False, "ACME", 1, None))
    )
    assert collect_sql_orders(final_facts) == [
        (1, "10", 25),
        (5, "12", 99),
        (7, "9", 0),
    ]


def test_out_of_order_batches_match_single_batch(spark, odd_exports, tmp_path):
    star = LiveStar.from_exports(spark, odd_exports)
    change_feed = read_table(spark, odd_exports, "sql_order_updates")
    single_batch_fact, multi_batch_fact = (
        store_fact(star, str(tmp_path / name)) for name in ("at_once", "piecemeal")
    )
    for remainder in (2, 1, 0):
        apply_order_updates(
            multi_batch_fact, star, change_feed.filter(f"update_id % 3 = {remainder}")
        )
    expected = apply_order_updates(single_batch_fact, star, change_feed)
    assert collect_multiset(
        multi_batch_fact.read().drop("fact_key")
    ) == collect_multiset(expected.drop("fact_key"))


def test_batch_shuffle_volume_does_not_scale_with_history_size(spark, tmp_path):
    shuffle_counts = []
    for scale in ("sf0.001", "sf0.01"):
        star = LiveStar.from_exports(spark, data_folder(scale))
        fact = store_fact(star, str(tmp_path / scale))
        batch = spark.createDataFrame(
            read_table(spark, data_folder(scale), "sql_order_updates")
            .limit(100)
            .toArrow()
        )
        with settings(spark, LARGE_SCALE_SETTINGS), rows_moved(spark) as metrics:
            apply_order_updates(fact, star, batch)
        shuffle_counts.append(metrics["shuffled"])
    assert 0 < shuffle_counts[1] < 1.5 * shuffle_counts[0]


def test_batch_prunes_order_lines_outside_its_id_range(spark, tmp_path):
    folder = write_exports(tmp_path / "exports", SAMPLE_TABLES)
    unrelated_lines = records(
        "order_id product_id", *((order_id, 1) for order_id in range(1000, 21_000))
    )
    order_lines = source_table(
        "sql_order_details", [*SAMPLE_TABLES["sql_order_details"], *unrelated_lines]
    )
    pq.write_table(
        order_lines, f"{folder}/sql_order_details.parquet", row_group_size=100
    )
    star = LiveStar.from_exports(spark, folder)
    fact = store_fact(star, str(tmp_path / "fact"))
    with rows_moved(spark) as metrics:
        updated_facts = apply_order_updates(
            fact, star, updates(spark, (1, 12, "2025-01-01", False, "ACME", 1, None))
        )
    assert collect_rows(
        updated_facts.filter("source = 'sql' AND orderid = '12'").select("revenue")
    ) == [(99,)]
    assert metrics["read"] < 1000
    assert collect_multiset(
        apply_order_updates(fact, star, updates(spark))
    ) == collect_multiset(updated_facts)


def test_late_arriving_update_is_merged_into_history_in_order(
    spark, miniature, tmp_path
):
    history = OrderHistory(spark, str(tmp_path))
    history.start(read_table(spark, miniature, "sql_orders"))
    history.merge(updates(spark, (2, 11, "2025-01-03", False, "NOCO", 1, "2020-01-31")))
    assert history.versions.read().count() == 3

    late_updates = updates(spark, *[(1, 11, "2025-01-02", True, None, None, None)] * 2)
    with stopping(files, "write_marker", at_call=2), pytest.raises(Stop):
        history.merge(late_updates)
    history.merge(late_updates)
    deleted_at = datetime(2025, 1, 2)
    restored_at = datetime(2025, 1, 3)
    assert [
        row[1:6]
        for row in collect_rows(
            history.versions.read().filter("order_id = 11").orderBy("version")
        )
    ] == [
        (1, None, None, deleted_at, False),
        (2, 1, deleted_at, restored_at, True),
        (3, 2, restored_at, None, False),
    ]
    assert [
        history.as_of(ts).count()
        for ts in (datetime(2025, 1, 1), deleted_at, restored_at)
    ] == [3, 2, 3]


@pytest.mark.parametrize("stopped_write", [2, 3])
def test_interrupted_replay_loads_quarantined_orders_exactly_once(
    spark, star, tmp_path, stopped_write
):
    incomplete_exports = write_exports(
        tmp_path / "early", {**SAMPLE_TABLES, "access_employees": []}
    )
    warehouse = IncrementalWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.start(LiveStar.from_exports(spark, incomplete_exports))
    assert warehouse.quarantine.read().count() == 3
    with stopping(files, "write_marker", at_call=stopped_write), pytest.raises(Stop):
        warehouse.replay(star)

    IncrementalWarehouse(spark, str(tmp_path / "warehouse")).replay(star)
    assert collect_multiset(warehouse.fact.read()) == collect_multiset(
        star.fact_table()
    )
    assert collect_multiset(warehouse.quarantine.read()) == collect_multiset(
        star.rejects()
    )


def test_backfill_resumes_missing_years_and_reloads_only_requested_partitions(
    spark, tmp_path
):
    dates = [
        datetime(2019, 12, 31, 23),
        datetime(2020, 1, 1),
        datetime(2020, 6, 1),
        datetime(2021, 1, 1),
        None,
    ]
    fact = create_small_dataframe(
        spark, list(enumerate(dates)), "fact_key bigint, date timestamp_ntz"
    )
    backfill = YearlyBackfill(spark, str(tmp_path))

    backfill.prepare(fact)
    backfill.load([2019])
    original_files = set(Path(tmp_path).glob("slices/order_year=2019/*"))
    with stopping(files, "write_marker"), pytest.raises(Stop):
        backfill.load([2020])
    assert backfill.read().count() == 1
    assert YearlyBackfill(spark, str(tmp_path)).resume(build_fact=pytest.fail) == [
        "2020",
        "2021",
        "undated",
    ]
    assert backfill.resume(build_fact=pytest.fail) == []

    with rows_moved(spark) as metrics:
        backfill.load([2020])
    assert (metrics["read"], metrics["shuffled"]) == (2, 0)
    assert collect_multiset(backfill.read().drop("order_year")) == collect_multiset(
        fact
    )
    backfill.prepare(fact.filter("fact_key < 2"))
    backfill.load([2020, 2021])
    assert sorted(collect_rows(backfill.read().drop("date"))) == [
        (0, "2019"),
        (1, "2020"),
        (4, "undated"),
    ]
    assert (
        original_files
        and set(Path(tmp_path).glob("slices/order_year=2019/*")) == original_files
    )
