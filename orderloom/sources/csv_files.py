"""Lossless CSV I/O: UTF-8, a header row, quotes escaped by doubling, and only empty fields read as null.

Tables are written as folders of part files. Quoted fields may contain line breaks, so a file is only splittable
when `multiline` is disabled; part files are therefore kept small enough for one task each.
"""

import csv
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.errors import MissingColumnError, MissingTableError
from orderloom.functions.dates import cast_strict
from orderloom.sources.tables import SCHEMAS

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
RECORDS_PER_FILE = 1_000_000

_CORRUPT_RECORD_COLUMN = "_malformed_record"
_PART_FILE_PATTERN = r"\Apart-[0-9]+-[0-9a-f-]{36}"


def header_column(header: str) -> Column:
    """Return the column for a header, backtick-quoted because it may contain dots or other punctuation."""
    return F.col("`" + header.replace("`", "``") + "`")


def write_csv(df: DataFrame, path: str, replace: bool = True) -> int:
    """Write `df` as CSV in row order and return the row count. Fail if `path` exists and `replace` is false."""
    observation = Observation()
    string_df = df.select(*(header_column(name).cast("string") for name in df.columns))
    writer = string_df.observe(observation, F.count("*").alias("records")).write.mode(
        "overwrite" if replace else "error"
    )
    # Unless quoted, a record with a single empty field would be a blank line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = writer.options(
        **CSV_OPTIONS, emptyValue=empty_value, nullValue=empty_value, lineSep="\n"
    )
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path)
    return observation.get["records"]


def _build_reader(
    spark: SparkSession, headers: Iterable[str], multiline: bool
) -> DataFrameReader:
    """Build an all-string CSV reader. Column pruning is disabled so that a wrong field count is always detected."""
    reader = spark.read.schema(
        StructType([StructField(header, StringType()) for header in headers])
    )
    return reader.options(
        **CSV_OPTIONS,
        enforceSchema=False,
        multiLine=multiline,
        lineSep="\n",
        columnPruning=False,
    )


def _scan(
    spark: SparkSession, path: str, headers: Sequence[str], multiline: bool
) -> DataFrame:
    """Read LF-delimited records, skipping blank lines and failing if a record's field count differs from the header."""
    raw_df = _build_reader(spark, [*headers, _CORRUPT_RECORD_COLUMN], multiline).csv(
        path, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    *leading_cols, last_col = columns = [header_column(header) for header in headers]

    error_msg = F.concat(
        F.lit(f"A record of {path} does not have {len(headers)} fields: "),
        _CORRUPT_RECORD_COLUMN,
    )
    is_blank = (columns[0] == "\r") & F.col(_CORRUPT_RECORD_COLUMN).rlike(r"\A\s*\z")
    is_valid = (
        F.when(F.isnull(_CORRUPT_RECORD_COLUMN), True)
        .when(is_blank, False)
        .otherwise(F.raise_error(error_msg))
    )
    # Other tools may end any line in CRLF. In Spark part files, a trailing CR is part of the last field's value.
    has_crlf = last_col.endswith("\r") & ~F.col("_metadata.file_name").rlike(
        _PART_FILE_PATTERN
    )
    trimmed_col = F.when(
        has_crlf, F.nullif(F.left(last_col, F.length(last_col) - 1), F.lit(""))
    ).otherwise(last_col)
    return raw_df.filter(is_valid).select(
        *leading_cols, trimmed_col.alias(headers[-1].removesuffix("\r"))
    )


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read all columns as strings, named by the file's headers. LF and CRLF line endings may be mixed in one file.

    Disable `multiline` if no field contains a line break, so that large files can be split across tasks.
    In either mode, a record with too many or too few fields fails the job.
    """
    header_row = spark.read.text(path, lineSep="\n").first()
    if header_row is None:
        raise MissingTableError(f"The CSV export at {path} is empty and has no header")
    headers = next(csv.reader([header_row.value.removeprefix("\N{BYTE ORDER MARK}")]))
    if header_row.value.endswith("\r") and not header_row.value.endswith('"\r'):
        headers[-1] += "\r"
    return _scan(spark, path, headers, multiline)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with schema inference, for exploration. Inference takes an extra pass and drops leading zeros."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=True).csv(path)


def _cast_column(column: Column, data_type: str, label: str) -> Column:
    if data_type == "string":
        return column
    if data_type.endswith("int"):
        # Many tools write integer columns that contain nulls as floats (1.0, 2.0).
        column = F.when(
            column.endswith(".0"), F.left(column, F.length(column) - 2)
        ).otherwise(column)
    return cast_strict(column, data_type, label)


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a table written by `write_csv` and cast it to the `ddl` schema. An invalid cast fails the job."""
    types = {
        field.name: field.dataType.simpleString() for field in StructType.fromDDL(ddl)
    }
    raw_df = _build_reader(spark, types, multiline=True).csv(path, mode="FAILFAST")
    return raw_df.select(
        *(
            _cast_column(header_column(name), types[name], name).alias(name)
            for name in types
        )
    )


def with_export_headers(df: DataFrame, table: str) -> DataFrame:
    """Rename a source table's columns to the headers of its CSV export."""
    return df.withColumnsRenamed(SCHEMAS[table].headers)


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a source table's CSV export and apply its declared column names and types.

    Columns are matched by header, ignoring order, case and surrounding whitespace. Unknown columns are dropped and
    missing columns are not added. A non-empty value that cannot be cast to its declared type fails the job.
    """
    schema = SCHEMAS[table]
    raw_df = read_csv_text(spark, path)
    file_headers = {clean_header(header): header for header in reversed(raw_df.columns)}
    matched = {
        name: file_headers[header.lower()]
        for name, header in schema.headers.items()
        if header.lower() in file_headers
    }
    return raw_df.select(
        *(
            _cast_column(
                header_column(matched[name]), schema.types[name], f"{table}.{name}"
            ).alias(name)
            for name in matched
        )
    )


def clean_header(header: str) -> str:
    """Trim and lowercase a header, since whitespace and case vary between exports."""
    return header.strip().lower()


def resolve_columns(
    headers: Sequence[str], substrings: Mapping[str, str], table: str
) -> dict[str, str]:
    """Map each column to the first header containing its substring: 'Order ID', not a later 'Purchase Order ID'."""
    resolved = {}
    for column, substring in substrings.items():
        matches = [header for header in headers if substring in clean_header(header)]
        if not matches:
            raise MissingColumnError(table, substring)
        resolved[column] = matches[0]
    return resolved
