"""Verify that streaming results match batch results despite mid-commit failures and out-of-order input."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderloom.sources import files
from orderloom.sources.tables import read_table
from orderloom.sources.versioned import VersionedTable
from orderloom.streaming import orders as order_streams
from orderloom.streaming.batches import read_file_stream
from orderloom.streaming.changes import track_daily_changes, track_order_state
from orderloom.streaming.orders import (
    conform_order_streams,
    load_facts,
    track_monthly_kpis,
    track_order_revenue,
)
from orderloom.warehouse.star import LiveStar
from tests.support import (
    LARGE_SCALE_SETTINGS,
    Stop,
    collect_multiset,
    data_folder,
    rows_moved,
    settings,
    stopping,
)


class LandingZone:
    """Streaming input directories that receive each table's rows in three randomly ordered batches."""

    def __init__(self, spark, exports: str, folder: Path, *tables: str):
        self.folder = folder
        self.rows = {
            table: pq.read_table(f"{exports}/{table}.parquet") for table in tables
        }
        for table in tables:
            (folder / table).mkdir()
        self.streams = [
            read_file_stream(spark, str(folder / table), table) for table in tables
        ]

    def deliver(self, batch_index: int) -> None:
        for table, rows in self.rows.items():
            row_indices = random.Random(table).sample(range(len(rows)), len(rows))
            pq.write_table(
                rows.take(row_indices[batch_index::3]),
                self.folder / table / f"{batch_index}.parquet",
            )


def run_with_restarts(
    landing_zone: LandingZone, start_query, monkeypatch, tables_written: int = 1
) -> None:
    landing_zone.deliver(0)
    start_query().awaitTermination()

    landing_zone.deliver(1)
    # Fail after writing the micro-batch's rows but before writing its commit marker.
    with stopping(files, "write_marker", at_call=tables_written), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        start_query().awaitTermination()

    # Fail after committing the micro-batch but before recording it in the streaming checkpoint.
    write_marker = files.write_marker

    def write_marker_then_fail(*args):
        write_marker(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(files, "write_marker", write_marker_then_fail)
        start_query().awaitTermination()

    landing_zone.deliver(2)
    start_query().awaitTermination()


@pytest.fixture(scope="module")
def star(spark, odd_exports):
    return LiveStar.from_exports(spark, odd_exports)


def test_fact_load(spark, odd_exports, star, tmp_path, monkeypatch):
    landing_zone = LandingZone(
        spark, odd_exports, tmp_path, "sql_orders", "access_orders"
    )
    fact, quarantine = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("fact", "quarantine")
    )
    orders = conform_order_streams(*landing_zone.streams)
    run_with_restarts(
        landing_zone,
        lambda: load_facts(orders, star, fact, quarantine),
        monkeypatch,
        tables_written=2,
    )
    assert collect_multiset(fact.read()) == collect_multiset(
        star.fact_table().drop("fact_key")
    )
    assert collect_multiset(quarantine.read()) == collect_multiset(star.rejects())


def test_revenue_and_dimension_lookups_shuffle_only_micro_batch(spark):
    history_star = LiveStar.from_exports(spark, data_folder("sf0.01"))
    batch_df = spark.createDataFrame(
        history_star.orders.orderBy(F.hash("orderid")).limit(100).toArrow()
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        resolve_batch = order_streams._build_batch_resolver(
            history_star, {"country"}, "left"
        )
        with rows_moved(spark) as row_metrics:
            assert len(resolve_batch(batch_df).collect()) == 100
    assert 0 < row_metrics["shuffled"] < 10 * 100


def test_monthly_kpis(spark, odd_exports, star, tmp_path, monkeypatch):
    landing_zone = LandingZone(
        spark, odd_exports, tmp_path, "sql_orders", "access_orders"
    )
    summary = VersionedTable(spark, str(tmp_path / "summary"))
    orders = conform_order_streams(*landing_zone.streams)
    run_with_restarts(
        landing_zone, lambda: track_monthly_kpis(orders, star, summary), monkeypatch
    )
    assert collect_multiset(summary.read()) == collect_multiset(
        star.totals("period", "country")
    )


def test_order_revenue(spark, odd_exports, star, tmp_path, monkeypatch):
    landing_zone = LandingZone(
        spark, odd_exports, tmp_path, "sql_orders", "sql_order_details"
    )
    totals = VersionedTable(spark, str(tmp_path / "totals"), ["order_id"])
    run_with_restarts(
        landing_zone,
        lambda: track_order_revenue(*landing_zone.streams, totals),
        monkeypatch,
    )
    revenue_df = star.order_revenue.where("source = 'sql'").withColumn(
        "order_id", F.col("orderid").cast("long")
    )
    expected_df = read_table(spark, odd_exports, "sql_orders").join(
        revenue_df, "order_id", "left"
    )
    assert collect_multiset(totals.read()) == collect_multiset(
        expected_df.select(totals.read().columns).fillna(0)
    )


def test_order_state(spark, odd_exports, tmp_path, monkeypatch):
    landing_zone = LandingZone(spark, odd_exports, tmp_path, "sql_order_updates")
    states = VersionedTable(spark, str(tmp_path / "states"), ["order_id"])
    run_with_restarts(
        landing_zone,
        lambda: track_order_state(*landing_zone.streams, states),
        monkeypatch,
    )
    expected = {}
    for update in sorted(
        landing_zone.rows["sql_order_updates"].to_pylist(),
        key=lambda u: (u["changed_at"], u["update_id"]),
    ):
        status = (
            "Deleted"
            if update["is_deleted"]
            else "Delivered" if update["shipped_date"] else "Not Delivered"
        )
        expected[update["order_id"]] = (
            update["order_id"],
            update["update_id"],
            update["customer_id"],
            status,
        )
    actual = collect_multiset(
        states.read().select("order_id", "update_id", "customer_id", "status")
    )
    assert actual == dict.fromkeys(expected.values(), 1)


def test_daily_changes(spark, odd_exports, tmp_path, monkeypatch):
    landing_zone = LandingZone(spark, odd_exports, tmp_path, "sql_order_updates")
    change_feed = landing_zone.rows["sql_order_updates"]
    landing_zone.rows["sql_order_updates"] = change_feed.take(
        [*range(len(change_feed))] * 2
    )
    daily_metrics = VersionedTable(spark, str(tmp_path / "figures"))
    run_with_restarts(
        landing_zone,
        lambda: track_daily_changes(*landing_zone.streams, daily_metrics),
        monkeypatch,
    )

    updates = change_feed.to_pandas().drop_duplicates("update_id")
    updates["late"] = (
        updates.exported_at - updates.changed_at
    ).dt.total_seconds() > 24 * 3600
    updates_by_day = updates.groupby(updates.changed_at.dt.date)
    expected = updates_by_day.agg(
        {"update_id": "count", "is_deleted": "sum", "late": "sum", "exported_at": "max"}
    )
    assert collect_multiset(daily_metrics.read()) == dict.fromkeys(
        expected.itertuples(name=None), 1
    )
