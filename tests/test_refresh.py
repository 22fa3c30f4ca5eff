"""Tests for the refresh jobs and the CLI: outputs, failure handling and resuming interrupted runs."""

import csv
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from orderloom.cli import main
from orderloom.errors import InputError, MissingTableError
from orderloom.plans.end_to_end import Refresh
from orderloom.plans.extract import ExportedSystem, snapshot
from orderloom.plans.publish import publish_kpis
from orderloom.plans.refresh import refresh_warehouse
from orderloom.plans.stage import stage_access
from orderloom.reports.dashboard import preview
from orderloom.sources.csv_files import read_export
from orderloom.sources.layers import Layer
from orderloom.sources.tables import read_table
from orderloom.sources.versioned import VersionedTable
from orderloom.warehouse.conform import Feed
from orderloom.warehouse.star import LiveStar, StoredStar
from tests.samples import SAMPLE_TABLES
from tests.support import (
    LARGE_SCALE_SETTINGS,
    Stop,
    collect_multiset,
    physical_plan,
    collect_rows,
    settings,
    stopping,
    stored_plans,
    write_exports,
)

EXPECTED_KPIS = [
    ("country", "France", 2, 2, 35, 0),
    ("country", "USA", 1, 0, 0, 1),
    ("employee", "ana ruiz", 2, 1, 37, 1),
    ("employee", "zoe o'neil-park", 2, 1, 10, 1),
    ("global", "all", 4, 2, 47, 2),
    ("month", "2020-01", 2, 1, 37, 1),
    ("month", "2020-02", 2, 1, 10, 1),
]
# Single-file CSVs in the source systems' native export format, with a subset of columns and no `sql` order lines.
SAMPLE_CSV_FILES = {
    "sql/Customers.csv": "CustomerID,CompanyName,Country\nACME,Acme,NA\n",
    "sql/employees.CSV": "EmployeeID,FirstName,LastName\n1.0,Ana,Ruiz\n",
    "sql/Orders.csv": "OrderID,CustomerID,EmployeeID,OrderDate,ShippedDate\n10,ACME,1.0,2020-01-30,\n11,ACME,,,\n",
    "access/Customers.csv": "ID,Company\n1,ACME\n",
    "access/Employees.csv": "ID,First Name,Last Name\n1,Zoe,Park\n",
    "access/Orders.csv": "Order ID,Customer ID,Employee ID,Order Date,Shipped Date\n10,1,1.0,1/2/2020,3/2/2020\n",
    "access/OrderDetails.csv": "Order ID,Quantity,Unit Price\n10.0,4,2.5\n",
}


def write_raw(base_dir: Path, contents: dict[str, str]) -> None:
    for name, text in contents.items():
        path = base_dir / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def stamps(pipeline: Refresh) -> dict[str, list]:
    return {
        name: [layer.stamp() for layer in stage.writes]
        for name, stage in pipeline.stages.items()
    }


def csv_records(csv_dir: Path) -> list[dict]:
    return [
        row
        for part in sorted(csv_dir.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_refresh_resumes_after_interruption_and_skips_unchanged_exports(
    spark, tmp_path
):
    exports = write_exports(tmp_path / "exports", SAMPLE_TABLES)
    output = str(tmp_path / "out")
    pipeline = Refresh(spark, exports, output)
    with stopping(Layer, "write", at_call=5), pytest.raises(Stop):
        pipeline.run()
    interrupted_stamps = stamps(pipeline)
    with pytest.raises(MissingTableError, match="half written"):
        pipeline.run(["kpis"])

    row_counts = Refresh(spark, exports, output).run()
    completed_stamps = stamps(pipeline)
    assert [completed_stamps[stage] for stage in ("extract", "stage")] == [
        interrupted_stamps[stage] for stage in ("extract", "stage")
    ]
    assert row_counts["extract"]["raw/sql/Order Details.csv"] == 4
    assert row_counts["warehouse"]["warehouse/fact_orders"] == 4
    assert sorted(collect_rows(pipeline.kpis())) == EXPECTED_KPIS
    stored_fact_df = Layer(spark, f"{output}/warehouse").read("fact_orders")
    assert collect_multiset(stored_fact_df) == collect_multiset(
        LiveStar.from_exports(spark, exports).fact_table()
    )

    assert pipeline.run() == row_counts
    assert stamps(pipeline) == completed_stamps

    write_exports(
        tmp_path / "exports", {"access_orders": SAMPLE_TABLES["access_orders"] * 2}
    )
    assert pipeline.run()["warehouse"]["warehouse/fact_orders"] == 6

    write_exports(tmp_path / "exports", {"access_orders": [], "sql_orders": []})
    assert pipeline.run()["dashboard"] == {}
    with pytest.raises(MissingTableError):
        Layer(spark, f"{output}/dashboard").read("top_employees")
    audit_df = pipeline.audit_trail.read()
    assert audit_df.count() == 3 * 8
    assert sorted(collect_rows(audit_df.filter("table_name LIKE 'fact%'"))) == [
        (1, "fact_orders", 4, None, 2020, 2020),
        (1, "fact_rejects", 1, None, 2020, 2020),
        (2, "fact_orders", 6, 2, 2020, 2020),
        (2, "fact_rejects", 1, 0, 2020, 2020),
        (3, "fact_orders", 0, -6, None, None),
        (3, "fact_rejects", 0, -1, None, None),
    ]


def test_cli_builds_warehouse_from_raw_csv_files(spark, tmp_path, capsys):
    write_raw(tmp_path, SAMPLE_CSV_FILES)
    assert main(["refresh", str(tmp_path)]) == 0
    assert re.search("warehouse/fact_orders +2  2020 to 2020", capsys.readouterr().out)
    rejects_df = Layer(spark, str(tmp_path / "warehouse")).read("fact_rejects")
    assert collect_rows(rejects_df.select("orderid", "reason")) == [("11", "employee")]
    assert main(["history", str(tmp_path)]) == 0
    assert "orders_norm" in capsys.readouterr().out
    (summary,) = csv_records(tmp_path / "summaries" / "orders_by_country.csv")
    assert (
        summary["country"],
        summary["total_orders"],
        float(summary["total_revenue"]),
    ) == ("NA", "2", 10)

    assert main(["csv", str(tmp_path / "warehouse"), str(tmp_path / "warehouse")]) == 1
    assert main(["csv", str(tmp_path / "warehouse"), str(tmp_path / "copy")]) == 0
    assert [
        row["emp_norm"] for row in csv_records(tmp_path / "copy" / "dim_employees.csv")
    ] == ["ana ruiz", "zoe park"]
    assert (
        main(
            [
                "sql",
                str(tmp_path),
                "SELECT name FROM fact_orders JOIN dim_employees USING (employee_key)",
            ]
        )
        == 0
    )
    assert "Zoe Park" in capsys.readouterr().out
    assert main(["analyst-report", str(tmp_path)]) == 0
    assert collect_rows(
        Layer(spark, str(tmp_path / "report")).read("preview").select("fact_key")
    ) == [(1,), (2,)]


def test_cli_runs_queries_and_reports_invalid_input(spark, miniature, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "kpi_by_month" in capsys.readouterr().out
    assert (
        main(["query", "top_countries", miniature, "--csv", str(tmp_path / "top")]) == 0
    )
    assert [row["country"] for row in csv_records(tmp_path / "top")] == [
        "France",
        "USA",
    ]
    assert (
        main(["refresh", str(tmp_path / "out"), "--exports", str(tmp_path / "nowhere")])
        == 1
    )
    assert main(["query", "no_such_query", miniature]) == 1
    assert main(["query", "dim_customers", str(tmp_path / "nowhere")]) == 1


def test_unparseable_sql_date_fails_build_and_preserves_previous_warehouse(
    spark, tmp_path
):
    write_raw(tmp_path, SAMPLE_CSV_FILES)
    pipeline = Refresh(spark, None, str(tmp_path))
    pipeline.run(["stage", "warehouse"])
    for date in ("soon", "44197"):
        write_raw(
            tmp_path,
            {
                "sql/Orders.csv": SAMPLE_CSV_FILES["sql/Orders.csv"]
                + f"12,GONE,1,{date},\n"
            },
        )
        with pytest.raises(Exception, match=f"Cannot read .*date.*{date}"):
            pipeline.run(["warehouse"])
    assert pipeline.audit_trail.read().count() == 8
    assert Layer(spark, str(tmp_path / "warehouse")).read("fact_orders").count() == 2


def test_refresh_rereads_order_lines_and_dimensions_only_when_files_change(
    spark, tmp_path
):
    pipeline = Refresh(spark, None, str(tmp_path))
    warehouse_path = str(tmp_path / "warehouse")

    def refresh_and_track_feeds(
        changed_files: dict[str, str], force: bool = False
    ) -> set[str]:
        write_raw(tmp_path, changed_files)
        with mock.patch.object(
            Feed, "project", autospec=True, side_effect=Feed.project
        ) as project_spy:
            pipeline.run(["stage", "warehouse"], force)
        return {call.args[1] for call in project_spy.call_args_list} - {
            "sql orders",
            "access orders",
        }

    def collect_facts() -> list[tuple]:
        star = StoredStar.read(spark, warehouse_path)
        return sorted(
            collect_rows(star.facts("fact_key", "orderid", "company_norm", "revenue"))
        )

    all_feeds = refresh_and_track_feeds(SAMPLE_CSV_FILES)
    assert len(all_feeds) == 6
    assert (
        refresh_and_track_feeds(
            {
                "sql/Orders.csv": SAMPLE_CSV_FILES["sql/Orders.csv"]
                + "9,ACME,1,2021-01-01,\n"
            }
        )
        == set()
    )
    assert collect_facts() == [
        (1, "9", "acme", 0),
        (2, "10", "acme", 0),
        (3, "10", "acme", 10),
    ]

    write_raw(tmp_path, {"sql/OrderDetails.csv": "OrderID,UnitPrice,Quantity\n9,2,3\n"})
    with stopping(VersionedTable, "replace", at_call=1), pytest.raises(Stop):
        pipeline.run(["warehouse"])
    customer_update = {"sql/Customers.csv": "CustomerID,CompanyName\nACME,Zenith\n"}
    assert refresh_and_track_feeds(customer_update) == {
        "sql order lines",
        "sql customers",
        "access customers",
    }
    assert collect_facts() == [
        (1, "9", "zenith", 6),
        (2, "10", "zenith", 0),
        (3, "10", "acme", 10),
    ]
    assert refresh_and_track_feeds({}, force=True) == all_feeds
    assert pipeline.audit_trail.read().count() == 4 * 8


def test_stored_fact_keys_follow_sort_order_for_any_order_id_format(spark, tmp_path):
    ids = [
        "",
        "9",
        "-5",
        "12-",
        "120",
        "129",
        "12:",
        "12a",
        "130",
        "1é0",
        "A10",
        "1" * 13 + "0",
        "1" * 14,
        "2" * 14,
    ]
    ids += ["9" * 97 + "x", "9" * 98 + "x", "1" * 99 + "x", "0" * 120 + "x"]
    csv_body = "".join(
        f"{order_id},{customer_id},1,1/2/2020,\n"
        for order_id in reversed(ids)
        for customer_id in (1, 404)
    )
    orders_csv = f"Order ID,Customer ID,Employee ID,Order Date,Shipped Date\n{csv_body}"
    write_raw(tmp_path, SAMPLE_CSV_FILES | {"access/Orders.csv": orders_csv})
    Refresh(spark, None, str(tmp_path)).run(["stage", "warehouse"])
    fact_df = Layer(spark, str(tmp_path / "warehouse")).read("fact_orders")
    assert sorted(collect_rows(fact_df.select("fact_key", "orderid"))) == list(
        enumerate(["10", *ids], 1)
    )


def test_large_fact_table_is_sorted_without_sampling_join_output(spark, odd_exports):
    with settings(spark, LARGE_SCALE_SETTINGS), stored_plans() as plans:
        fact_df, rejects_df = LiveStar.from_exports(
            spark, odd_exports
        ).fact_and_rejects()
    assert "Join" in plans[-1]
    assert "rangepartitioning" not in plans[-1]
    star = LiveStar.from_exports(spark, odd_exports)
    assert collect_multiset(fact_df) == collect_multiset(star.fact_table())
    assert collect_multiset(rejects_df) == collect_multiset(star.rejects())


def test_staging_continues_after_missing_file_and_missing_column(spark, tmp_path):
    write_raw(tmp_path, {"access/Customers.csv": "ID,City\n1,Boise\n"})
    write_raw(tmp_path, {"access/Orders.csv": SAMPLE_CSV_FILES["access/Orders.csv"]})
    assert collect_rows(
        stage_access(spark, str(tmp_path / "raw" / "access"), str(tmp_path / "staged"))
    ) == [
        ("customers_norm", "failed", None, None, None),
        ("employees_norm", "failed", None, None, None),
        ("orders_norm", "ok", 1, 2020, 2020),
    ]
    with pytest.raises(InputError, match="Stage 'stage' could not write"):
        Refresh(spark, None, str(tmp_path)).run()


def test_write_failure_is_not_treated_as_input_error(spark, tmp_path):
    write_raw(tmp_path, SAMPLE_CSV_FILES)
    with mock.patch.object(
        Layer, "write", side_effect=PySparkException("disk full")
    ), pytest.raises(PySparkException):
        stage_access(spark, str(tmp_path / "raw" / "access"), str(tmp_path / "staged"))


def test_kpis_scan_fact_table_once_and_preview_skips_materialization(
    spark, odd_exports, tmp_path
):
    star = LiveStar.from_exports(spark, odd_exports)
    refresh_warehouse(star, str(tmp_path / "warehouse"))
    with stored_plans() as plans, mock.patch.object(StoredStar, "totals", pytest.fail):
        publish_kpis(spark, str(tmp_path / "warehouse"), str(tmp_path / "summaries"))
    assert [plan.count("FileScan") for plan in plans] == [1]
    with stored_plans() as plans:
        assert "TakeOrderedAndProject" in physical_plan(
            preview(LiveStar.from_exports(spark, odd_exports))
        )
    assert plans == []


def test_publish_kpis_raises_when_fact_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="'fact_orders' was not found"):
        publish_kpis(spark, str(tmp_path / "warehouse"), str(tmp_path / "summaries"))


def test_snapshot_exports_both_tables_on_file_name_collision(
    spark, miniature, tmp_path
):
    catalog_entries = [
        ("~Équipe", "BASE TABLE", "sql_customers"),
        ("Équipe", "BASE TABLE", "sql_employees"),
    ]
    report_df = snapshot(
        spark, {"sql": ExportedSystem(miniature, catalog_entries)}, str(tmp_path)
    )
    assert sorted(collect_rows(report_df.select("file_name", "row_count"))) == [
        ("Équipe.csv", 1),
        ("Équipe.csv", 3),
    ]
    for path, table in {
        "Équipe.csv": "sql_employees",
        "2/Équipe.csv": "sql_customers",
    }.items():
        exported_df = read_export(spark, f"{tmp_path}/sql/{path}", table)
        assert collect_multiset(exported_df) == collect_multiset(
            read_table(spark, miniature, table)
        )
