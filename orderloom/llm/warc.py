"""Read and write web pages as WARC 1.1 archives with one gzip member per record.

Tasks stream the files through Arrow's file systems, so a folder must be an absolute path shared by all executors, or a
URI such as hdfs://, s3:// or gs://.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.errors import InputError
from orderloom.llm.runtime import ship_library, store
from orderloom.sources import files

SUFFIX = ".warc.gz"
# Default date for records with an unknown capture time.
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=timezone.utc)
READ_BYTES = 1 << 16
_LOCATION_FIELDS = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
INDEX_SCHEMA = pa.schema({**_LOCATION_FIELDS, "page_id": pa.int64()})
RECORD_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "headers": pa.map_(pa.string(), pa.string()),
        "content": pa.binary(),
    }
)

_GZIP_WBITS = zlib.MAX_WBITS | 16
_ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in range(0x21)}


def _serialize_record(location: str, page: dict, date: str) -> bytes:
    """Serialize a page as a WARC record. The id is derived from its location and content, so all replicas share it."""
    content = page["html"] or b""
    url = (page["url"] or "about:blank").translate(_ESCAPED_CONTROLS)
    digest = hashlib.sha256(content).hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{location} {date} {url} {digest}")
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header_block = "".join(
        f"{header}: {value}\r\n" for header, value in headers.items()
    )
    return f"WARC/1.1\r\n{header_block}\r\n".encode() + content + b"\r\n\r\n"


def _create_folder(folder: str) -> None:
    file_system, root = FileSystem.from_uri(folder)
    file_system.create_dir(root)


def write_warc(
    pages: DataFrame,
    folder: str,
    archive_bytes: int = 1 << 30,
    captured_at: datetime = UNKNOWN_DATE,
    compression_level: int = 1,
) -> DataFrame:
    """Write each row of `page_id`, `url` and `html` as a WARC record, and return a materialized index of the records.

    The index has `archive`, `offset`, `length` and `page_id`. Each task writes its partition in id order, and rolls
    over to a new archive after `archive_bytes`. Archives are written to a temporary file and renamed when complete.
    Rerunning a task writes identical bytes, regardless of the folder. The folder must not already contain archives.

    Null HTML is written as empty content, and a missing URL as about:blank. Duplicate rows and rows with a null id each
    get a record, records are never split, and other columns are ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if any(name.endswith(SUFFIX) for name in files.list_names(spark, folder)):
        raise InputError(f"{folder} already holds archives")
    ship_library(spark)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    _create_folder(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (file_system, root) = TaskContext.get(), FileSystem.from_uri(folder)
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for archive_number, first_page in enumerate(page_iter):
            name = f"pages-{task.partitionId():06}-{archive_number:04}{SUFFIX}"
            entries = []
            offset = 0
            temp_path = f"{root}/.{name}.{task.taskAttemptId()}.open"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=READ_BYTES
            ) as archive:
                for page in chain([first_page], page_iter):
                    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
                    member = (
                        compressor.compress(
                            _serialize_record(f"{name}#{offset}", page, date)
                        )
                        + compressor.flush()
                    )
                    entries.append((name, offset, len(member), page["page_id"]))
                    offset += archive.write(member)
                    if offset >= archive_bytes:
                        break
            file_system.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                list(map(list, zip(*entries, strict=True))), INDEX_SCHEMA
            )

    rows = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url"),
        F.col("html").cast("binary"),
    )
    rows = rows.toDF("page_id", "url", "html").sortWithinPartitions(
        "page_id", "url", "html"
    )
    return store(
        rows.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)), "warc-index"
    )


def _iter_gzip_members(
    archive: BinaryIO, name: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or archive.read(READ_BYTES)):
                raise InputError(f"{name} ends within the record at byte {offset}")
            try:
                parts.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise InputError(
                    f"{name} has a damaged record at byte {offset}"
                ) from error
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _parse_record(
    record: bytes, name: str, offset: int
) -> tuple[list[tuple[str, str]], bytes]:
    header_block, _, body = record.partition(b"\r\n\r\n")
    lines = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if (
        not content_length.isdecimal()
        or (length := int(content_length)) > len(body)
        or body[length:].strip(b"\r\n")
    ):
        raise InputError(f"{name} does not hold one whole record at byte {offset}")
    return list(headers.items()), body[:length]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all WARC records in a folder as `archive`, `offset`, `length`, `headers` (lowercase names) and `content`.

    The first three columns index the archives. A corrupt archive fails the job with its name and the offset, as does a
    gzip member that does not contain exactly one record, such as a file compressed as a whole. A folder without
    archives returns an empty DataFrame.
    """
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder)
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as archive:
                members = _iter_gzip_members(archive, name)
                rows = (
                    (name, offset, length, *_parse_record(record, name, offset))
                    for offset, length, record in members
                )
                while chunk := list(islice(rows, 256)):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk, strict=True))), RECORD_SCHEMA
                    )

    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    archive_names = archive_files.select(
        F.substring_index("path", "/", -1).alias("archive")
    )
    return archive_names.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
