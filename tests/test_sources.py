"""Tests for CSV and JDBC sources, layers and versioned tables. The edge-case and malformed data is synthetic."""

import csv
import random
import uuid
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.errors import MissingColumnError, MissingTableError
from orderloom.plans.extract import snapshot, user_tables
from orderloom.reports.queries import kpi_by_country
from orderloom.sources.csv_files import (
    read_csv_inferred,
    read_csv_text,
    read_export,
    with_export_headers,
    write_csv,
)
from orderloom.sources.jdbc import Database
from orderloom.sources.layers import MANIFEST_FILE, Layer
from orderloom.sources.line_files import find_line_file
from orderloom.sources.scratch import scratch_path
from orderloom.sources.tables import (
    REQUIRED_COLUMNS,
    read_table,
    create_small_dataframe,
)
from orderloom.sources.versioned import DELETED_COLUMN, VersionedTable
from tests.samples import SAMPLE_TABLES
from tests.support import (
    collect_multiset,
    collect_rows,
    settings,
    source_table,
    write_exports,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(2)
    tokens = [*'",\\\n\r\t #é😀\ufeff\u2028\0', '""', '\\"', "\r\n", "NA", "05"]

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    rows = [
        (generate_text(), generate_text(), generate_text()) for _ in range(4000)
    ] + [(None, None, None), ("x" * 100_000, "null", "NaN")]
    df = create_small_dataframe(spark, rows, "a string, b string, c string").toDF(
        " Padded ", "State/Province", 'No. "1", `x`'
    )
    path = str(tmp_path / "table.csv")
    write_csv(df.limit(1), path)
    assert write_csv(df.repartition(3), path) == len(rows)

    round_trip_df = read_csv_text(spark, path)
    assert round_trip_df.columns == df.columns
    assert collect_multiset(round_trip_df) == Counter(
        tuple(value or None for value in row) for row in rows
    )

    stdlib_rows = Counter()
    for part in Path(path).glob("part-*"):
        with part.open(newline="", encoding="utf-8") as file:
            stdlib_rows.update(map(tuple, list(csv.reader(file))[1:]))
    assert stdlib_rows == Counter(tuple(value or "" for value in row) for row in rows)


@pytest.mark.parametrize("multiline", [True, False])
def test_special_characters_in_pruned_columns_do_not_shift_selected_columns(
    spark, tmp_path, multiline
):
    rng = random.Random(6)
    rows = [
        ("".join(rng.choices('",\\ x\r', k=rng.randrange(7))), str(row_id))
        for row_id in range(3000)
    ]
    write_csv(
        create_small_dataframe(spark, rows, "notes string, id string"),
        str(tmp_path / "table.csv"),
    )
    ids_df = read_csv_text(spark, str(tmp_path / "table.csv"), multiline).select("id")
    assert collect_multiset(ids_df) == Counter((row_id,) for _, row_id in rows)


def test_export_round_trip_preserves_data_types(spark, odd_exports, tmp_path):
    orders_df = read_table(spark, odd_exports, "sql_orders")
    write_csv(
        with_export_headers(orders_df, "sql_orders"), str(tmp_path / "Orders.csv")
    )
    round_trip_df = read_export(spark, str(tmp_path / "Orders.csv"), "sql_orders")
    assert round_trip_df.dtypes == orders_df.dtypes
    assert collect_multiset(round_trip_df) == collect_multiset(
        orders_df.replace("", None)
    )


def test_third_party_export_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "Orders.csv"
    path.write_bytes(
        '\ufeff ORDERDATE ,Extra,OrderID,"CustomerID"\r\n2020-01-02,x,7,007\r\n,y,8,"A,B"\r\n'.encode()
    )
    orders_df = read_export(spark, str(path), "sql_orders")
    assert orders_df.columns == ["order_id", "customer_id", "order_date"]
    assert collect_rows(orders_df) == [
        (7, "007", datetime(2020, 1, 2)),
        (8, "A,B", None),
    ]


@pytest.mark.parametrize(
    ("note", "multiline"), [('say "hi",\rthen go', False), ("two\nlines", True)]
)
def test_csv_is_splittable_only_when_multiline_is_disabled(
    spark, tmp_path, note, multiline
):
    rows = [(str(row_id), note if row_id == 700 else "plain") for row_id in range(1000)]
    with (tmp_path / "Orders.csv").open("w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(
            [("ID", "Notes"), *rows]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        orders_df = read_csv_text(spark, str(tmp_path / "Orders.csv"), multiline)
        assert (orders_df.rdd.getNumPartitions() == 1) == multiline
        assert collect_multiset(orders_df) == Counter(rows)


def test_unescaped_quotes_do_not_break_multiline_record(spark, tmp_path):
    (tmp_path / "Parts.csv").write_text(
        'a,b,c,d\n1,5" pipe,"one\r\ntwo",7" nail\n', newline=""
    )
    assert collect_rows(read_csv_text(spark, str(tmp_path / "Parts.csv"))) == [
        ("1", '5" pipe', "one\r\ntwo", '7" nail')
    ]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("header", [b"id,name\r\n", b"id,name\n"])
def test_csv_reader_handles_mixed_line_endings(spark, tmp_path, header, multiline):
    (tmp_path / "Names.csv").write_bytes(
        header + b'1,A\n2,B\r\n3,"C"\r\n\r\n4,\r\n\n5,"E"\n'
    )
    names_df = read_csv_text(spark, str(tmp_path / "Names.csv"), multiline)
    assert names_df.columns == ["id", "name"]
    assert collect_rows(names_df) == [
        ("1", "A"),
        ("2", "B"),
        ("3", "C"),
        ("4", None),
        ("5", "E"),
    ]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("record", ["2,B,surplus", "2"])
def test_field_count_mismatch_raises_regardless_of_selected_columns(
    spark, tmp_path, record, multiline
):
    (tmp_path / "Names.csv").write_text(f"id,name\n1,A\n{record}\n")
    names_df = read_csv_text(spark, str(tmp_path / "Names.csv"), multiline)
    for action in (names_df.collect, names_df.select("id").collect, names_df.count):
        with pytest.raises(Exception, match=f"does not have 2 fields: {record}"):
            action()


def test_single_column_csv_round_trip_preserves_nulls(spark, tmp_path):
    names_df = create_small_dataframe(spark, [("a",), (None,), (" ",)], "name string")
    write_csv(names_df, str(tmp_path / "names.csv"))
    assert collect_multiset(
        read_csv_text(spark, str(tmp_path / "names.csv"))
    ) == collect_multiset(names_df)


def test_schema_inference_is_opt_in(spark, tmp_path):
    path = tmp_path / "Territories.csv"
    path.write_text('Code,Name,Active\n05021,"Two\nlines ",True\n')
    assert collect_rows(read_csv_text(spark, str(path))) == [
        ("05021", "Two\nlines ", "True")
    ]
    assert collect_rows(read_csv_inferred(spark, str(path))) == [
        (5021, "Two\nlines ", True)
    ]


@pytest.mark.parametrize("drifted_name", ["a", "z"])
def test_schema_drift_in_one_file_does_not_drop_column(
    spark, miniature, tmp_path, drifted_name
):
    exports = write_exports(
        tmp_path,
        {
            table: rows
            for table, rows in SAMPLE_TABLES.items()
            if table != "sql_customers"
        },
    )
    customers = source_table("sql_customers", SAMPLE_TABLES["sql_customers"])
    table_dir = tmp_path / "sql_customers.parquet"
    table_dir.mkdir()
    pq.write_table(customers[:2], table_dir / "m.parquet")
    pq.write_table(
        customers[2:].drop_columns("country"), table_dir / f"{drifted_name}.parquet"
    )
    assert collect_rows(kpi_by_country(spark, exports)) == collect_rows(
        kpi_by_country(spark, miniature)
    )


@pytest.mark.parametrize("table", ["sql_order_updates", "sql_order_details"])
def test_required_column_missing_from_any_file_raises_with_column_name(
    spark, odd_exports, tmp_path, table
):
    arrow_table = pq.read_table(f"{odd_exports}/{table}.parquet")
    for index, column in enumerate(REQUIRED_COLUMNS[table].split()):
        table_dir = tmp_path / column / f"{table}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                arrow_table.drop_columns(column) if part == index % 3 else arrow_table,
                table_dir / f"{part}.parquet",
            )
        with pytest.raises(
            MissingColumnError, match=f"'{table}' lacks the required column '{column}'"
        ):
            read_table(spark, str(table_dir.parent), table)


def test_partitioned_parquet_export_preserves_partition_column(
    spark, miniature, tmp_path
):
    customers_df = read_table(spark, miniature, "sql_customers")
    customers_df.write.partitionBy("country").parquet(
        str(tmp_path / "sql_customers.parquet")
    )
    assert collect_multiset(
        read_table(spark, str(tmp_path), "sql_customers").select(customers_df.columns)
    ) == collect_multiset(customers_df)


@pytest.mark.parametrize("date", ["2020-02-31", "44197", "210206", "2021", "2021-02"])
def test_read_export_raises_on_unparseable_date(spark, tmp_path, date):
    (tmp_path / "Orders.csv").write_text(f"OrderID,OrderDate\n1,{date}\n")
    with pytest.raises(Exception, match="Cannot read sql_orders.order_date"):
        read_export(spark, str(tmp_path / "Orders.csv"), "sql_orders").collect()


def test_find_line_file_uses_first_matching_file_and_headers(spark, tmp_path):
    (tmp_path / "ORDERDETAILS.CSV").write_text("Order ID,Price,Quantity\n9,9,9\n")
    (tmp_path / "order details.csv").write_text(
        "ID, ORDER ID ,Purchase Order ID,Quantity,Unit Price\n1,027,3,x,2.5\n"
    )
    line_file = find_line_file(spark, str(tmp_path), "order id")
    assert line_file.name == "order details.csv"
    assert line_file.headers == {
        "orderid": "order id",
        "unit_price": "unit price",
        "quantity": "quantity",
    }
    assert collect_rows(line_file.rows) == [("027", "2.5", "x")]
    with pytest.raises(MissingColumnError, match="orderid"):
        find_line_file(spark, str(tmp_path), "orderid")


def test_missing_line_file_returns_no_rows(spark, tmp_path):
    line_file = find_line_file(spark, str(tmp_path / "nowhere"), "order id")
    assert (line_file.name, line_file.rows.count()) == (None, 0)


@pytest.fixture(scope="module")
def staff(spark):
    ids = [None, -(2**63), 2**63 - 1, *range(40), 7]
    rows = [
        (employee_id, f" Zoë {employee_id} ", datetime(2018, 11, 4, 0, 30, 0, 5))
        for employee_id in ids
    ]
    return create_small_dataframe(
        spark, rows, "`Employee ID` bigint, name string, hired timestamp_ntz"
    )


@pytest.fixture(scope="module")
def database(staff):
    """Create an embedded in-memory Derby database, so no server is needed."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for name, df in {
        '"Employee List"': staff,
        '"Names ""only"""': staff.select("name"),
    }.items():
        df.coalesce(1).write.jdbc(f"{url};create=true", name)
    codes_df = (
        staff.select(staff["Employee ID"].cast("string").alias("code"))
        .dropna()
        .coalesce(1)
    )
    codes_df.write.option("createTableColumnTypes", "code VARCHAR(30)").jdbc(
        url, '"Codes"'
    )
    return Database(url, max_connections=5)


def test_table_discovery_requires_only_a_jdbc_connection(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    common_tables = {"Order Details", "msys_jottings", "Équipe (old)"}
    access_system_tables = {"MSysObjects", "~TMP1"}
    statement = spark._jvm.java.sql.DriverManager.getConnection(url).createStatement()
    for name in common_tables | access_system_tables:
        statement.execute(f'CREATE TABLE "{name}" (id INT)')
    statement.execute('CREATE VIEW "Recent Lines" AS SELECT * FROM "Order Details"')

    def list_tables(database, system):
        return {
            row.table_name
            for row in user_tables(database.catalog(spark), system).collect()
        }

    assert (
        list_tables(Database(url), "access"),
        list_tables(Database(url), "sql"),
    ) == (common_tables, common_tables | access_system_tables)
    query = "SELECT TABLENAME, CASE WHEN TABLETYPE = 'V' THEN 'BASE TABLE' ELSE 'OTHER' END AS kind FROM SYS.SYSTABLES"
    assert list_tables(Database(url, catalog_query=query), "sql") == {"Recent Lines"}


def test_jdbc_partitions_stay_balanced_with_outlier_id_and_skewed_key(spark):
    rows = [
        (10**15, 1),
        (None, 1),
        (500, None),
        *((order_id, 1) for order_id in range(1000)),
    ]
    lines_df = create_small_dataframe(
        spark,
        [*rows, *((500, product_id) for product_id in range(1000))],
        "order_id bigint, product_id int",
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    lines_df.coalesce(1).write.jdbc(url, '"Lines"')
    scanned_df = Database(url, max_connections=8).scan(spark, "Lines")
    assert collect_multiset(scanned_df) == collect_multiset(lines_df)
    assert (
        max(collect_multiset(scanned_df.select(F.spark_partition_id())).values())
        < 1.3 * 2003 / 8
    )


def test_partitioned_jdbc_scan_reads_each_row_once(spark, database, staff):
    scanned_df = database.scan(spark, "Employee List")
    assert scanned_df.rdd.getNumPartitions() == 5
    assert scanned_df.dtypes == staff.dtypes
    assert collect_multiset(scanned_df) == collect_multiset(staff)
    predicates = ['"Employee ID" < 9', '"Employee ID" >= 9 OR "Employee ID" IS NULL']
    assert collect_multiset(
        database.scan(spark, "Employee List", predicates)
    ) == collect_multiset(staff)


def test_table_without_integer_columns_is_partitioned_by_string_column(spark, database):
    scanned_df = database.scan(spark, "Codes")
    assert scanned_df.rdd.getNumPartitions() == 5
    assert collect_multiset(scanned_df) == collect_multiset(
        replace(database, max_connections=1).scan(spark, "Codes")
    )


@pytest.mark.parametrize(
    "collation", ["", ";territory=en_US;collation=TERRITORY_BASED:PRIMARY"]
)
def test_jdbc_partitions_stay_balanced_with_common_prefix_and_outliers(
    spark, collation
):
    outliers = [
        None,
        "",
        "0",
        "ALPHA",
        "cust_0007",
        "O'Neill",
        "back\\slash",
        "zulu",
        "Éclair",
    ]
    codes_df = create_small_dataframe(
        spark,
        [[code] for code in outliers + [f"CUST_{n:04}" for n in range(600)]],
        "code string",
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true{collation}"
    codes_df.dropna().coalesce(1).write.option(
        "createTableColumnTypes", "code VARCHAR(30)"
    ).jdbc(url, '"Codes"')
    spark._jvm.java.sql.DriverManager.getConnection(url).createStatement().execute(
        'INSERT INTO "Codes" VALUES NULL'
    )
    scanned_df = Database(url, max_connections=4).scan(spark, "Codes")
    assert collect_multiset(scanned_df) == collect_multiset(codes_df)
    assert (
        max(collect_multiset(scanned_df.select(F.spark_partition_id())).values())
        < 1.3 * 609 / 4
    )


def test_snapshot_continues_when_one_database_is_unreachable(spark, database, tmp_path):
    systems = {"access": Database("jdbc:derby:memory:absent"), "sql": database}
    assert collect_multiset(snapshot(spark, systems, str(tmp_path))) == Counter(
        [
            ("access", None, None, "failed", None),
            ("sql", "Codes", "Codes.csv", "ok", 43),
            ("sql", "Employee List", "Employee List.csv", "ok", 44),
            ("sql", 'Names "only"', "Names only.csv", "ok", 44),
        ]
    )


def test_reading_partially_written_layer_raises(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.replace_tables({"numbers": spark.range(3)})
    assert layer.read("numbers").count() == 3
    with pytest.raises(KeyboardInterrupt), layer.rewriting():
        raise KeyboardInterrupt
    with pytest.raises(MissingTableError, match="half written"):
        layer.read("numbers")


def test_truncated_manifest_is_treated_as_incomplete_write(spark, tmp_path):
    (tmp_path / MANIFEST_FILE).write_text('{"finished": tr')
    with pytest.raises(MissingTableError, match="half written"):
        Layer(spark, str(tmp_path)).find("numbers")


def test_layer_excludes_stale_table_from_previous_run(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.replace_tables({"old": spark.range(1)})
    layer.replace_tables({"new": spark.range(1)})
    assert (layer.find("old"), layer.find("NEW")) == (None, "new")


def test_merge_applies_changes_compacts_and_preserves_version_history(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], compact_after=3)
    rng, expected, history = random.Random(4), {}, []
    for step in range(6):
        changes = [
            (key, f"v{step}", rng.random() < 0.3) for key in rng.sample(range(12), 6)
        ]
        version = table.merge(
            create_small_dataframe(
                spark, changes, f"id int, value string, {DELETED_COLUMN} boolean"
            ),
            step=step,
        )
        expected = {
            **expected,
            **{
                key: None if is_deleted else value for key, value, is_deleted in changes
            },
        }
        history.append(
            (version, sorted(entry for entry in expected.items() if entry[1]))
        )
    assert table.require().base == 4
    assert table.require().notes == {"step": 5}
    for version, rows in history:
        assert sorted(collect_rows(table.read(version))) == rows


def test_compaction_skips_files_in_key_ranges_with_few_changes(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], compact_after=1, rows_per_file=100
    )
    first_version = table.replace(
        spark.range(0, 400, numPartitions=4).withColumn("value", F.lit("old"))
    )
    original_files, expected = sorted(table.read().inputFiles()), dict.fromkeys(
        range(400), "old"
    )
    for changes in (
        {**dict.fromkeys(range(50), "busy"), 150: "lone", 250: None, 900: "new"},
        {150: None, 250: "back"},
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        last_version = table.merge(
            create_small_dataframe(
                spark, rows, f"id long, value string, {DELETED_COLUMN} boolean"
            )
        )
        expected |= changes
        assert collect_multiset(table.read()) == Counter(
            entry for entry in expected.items() if entry[1]
        )
    assert (
        sorted(set(original_files) & set(table.read().inputFiles()))
        == original_files[1:]
    )
    assert [df.count() for df in table.difference(first_version, last_version)] == [
        52,
        52,
    ]
    assert [Path(path).name for path in table.superseded()] == [
        "00000001",
        "00000002-waiting",
        "00000003",
    ]


def test_compaction_limits_directories_read_after_many_appends(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_after=3)
    for step in range(11):
        table.append(spark.range(step, step + 2))
    assert collect_multiset(table.read()) == Counter(
        (step + offset,) for step in range(11) for offset in range(2)
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_uncommitted_version_is_ignored_then_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(2))
    spark.range(100, 105).write.parquet(str(tmp_path / "00000001"))
    assert table.read().count() == 2
    table.append(spark.range(2, 3))
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]


def test_scratch_path_requires_shared_storage_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert scratch_path(mock_spark, "fact").startswith("hdfs:///shared/")
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "fact")
