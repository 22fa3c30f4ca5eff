"""Locate a source system's order-line export, whose file name and headers vary by export tool."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.csv_files import (
    clean_header,
    header_column,
    read_csv_text,
    resolve_columns,
)
from orderloom.sources.layers import Layer
from orderloom.sources.tables import create_small_dataframe

# Candidate file names for the order-line export, in order of preference.
LINE_FILE_NAMES = ("Order Details.csv", "OrderDetails.csv")
LINE_COLUMNS = ("orderid", "unit_price", "quantity")


@dataclass(frozen=True, eq=False)
class LineFile:
    """An order-line file's name, the normalized header for each of `LINE_COLUMNS`, and those columns as strings."""

    name: str | None
    headers: dict[str, str]
    rows: DataFrame


def find_line_file(spark: SparkSession, folder: str, order_id_header: str) -> LineFile:
    """Find and read a folder's order-line file. A missing file reads as empty, so its orders have no revenue."""
    layer = Layer(spark, folder)
    file_name = layer.find(*LINE_FILE_NAMES)
    if file_name is None:
        return LineFile(
            None,
            {},
            create_small_dataframe(
                spark, [], ", ".join(f"{column} string" for column in LINE_COLUMNS)
            ),
        )
    # Order lines contain only numbers and dates, so external exports of any size can be split across tasks. The
    # layer's own part files are already small enough, and multiline parsing is cheaper for them than line by line.
    raw_df = read_csv_text(
        spark, layer.path(file_name), multiline=layer.figures() is not None
    )
    substrings = {
        "orderid": order_id_header,
        "unit_price": "price",
        "quantity": "quantity",
    }
    headers = resolve_columns(raw_df.columns, substrings, file_name)
    lines_df = raw_df.select(
        *(header_column(header).alias(column) for column, header in headers.items())
    )
    return LineFile(
        file_name,
        {column: clean_header(header) for column, header in headers.items()},
        lines_df,
    )
