"""Shared fixtures."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.session import build_session
from orderloom.sources.tables import SCHEMAS
from tests.samples import SAMPLE_TABLES, EDGE_CASE_ROWS
from tests.support import data_folder, source_table, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST gaps at midnight to check that results are independent of the time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session._jvm.java.lang.System.setProperty("derby.stream.error.file", str(derby_log))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def miniature(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("miniature"), SAMPLE_TABLES)


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory):
    """The smallest generated data set, with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("odd")
    for table in SCHEMAS:
        edge_cases = source_table(table, EDGE_CASE_ROWS.get(table, []))
        generated = pq.read_table(f"{data_folder('sf0.001')}/{table}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([generated, edge_cases]), folder / f"{table}.parquet"
        )
    return str(folder)
