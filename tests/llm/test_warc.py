"""WARC round trips and corruption detection with Merkle trees. All corruption is injected deliberately."""

import gzip
import math
import shutil
from collections import Counter

import pytest

from orderloom.errors import InputError, MissingTableError
from orderloom.llm import fixity
from orderloom.llm.fixity import Forest, audit_records, locate_corruption
from orderloom.llm.warc import read_warc, write_warc
from tests.llm.corpus import create_documents, with_conflicting_columns
from tests.support import collect_rows

SCHEMA = "page_id long, url string, html string"
# A synthetic WARC record and its malformed variants.
RECORD = b"WARC/1.1\r\nContent-Length: 4\r\n\r\npage\r\n\r\n"
MALFORMED_RECORDS = {
    "two records": RECORD * 2,
    "cut short": RECORD[:-6],
    "no length": RECORD.replace(b"Content-Length", b"Content-Size"),
    "negative length": RECORD.replace(b": 4", b": -4"),
}


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory):
    """Return a directory of archives of varying sizes, with its index and Merkle trees."""
    folder = tmp_path_factory.mktemp("primary")
    pages = create_documents(
        spark,
        [(n, f"https://example.org/{n}", f"<p>page {n}</p>" * n) for n in range(300)],
        SCHEMA,
    )
    index = write_warc(pages, f"{folder}/warc", archive_bytes=25_000)
    return (
        folder / "warc",
        index,
        Forest.seal(index, f"{folder}/warc", f"{folder}/trees", fan_out=3),
    )


def flip_bit(archive, offset: int) -> None:
    content = bytearray(archive.read_bytes())
    content[offset] ^= 1
    archive.write_bytes(content)


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (1, None, None),
        (None, "http://example.org/a b\r\nX: y", ""),
        (2, "http://example.org/é", "é" * 400_000),
    ]
    rows += [(3, "http://example.org/", "\r\n\r\nWARC/1.1\r\n\0")] * 2
    pages = with_conflicting_columns(create_documents(spark, rows, SCHEMA))
    index = write_warc(pages, str(tmp_path))
    records = (
        read_warc(spark, str(tmp_path))
        .join(index, ["archive", "offset", "length"])
        .collect()
    )
    assert Counter(
        (row.page_id, row.headers["warc-target-uri"], row.content.decode())
        for row in records
    ) == Counter(
        [
            (1, "about:blank", ""),
            (None, "http://example.org/a%20b%0D%0AX:%20y", ""),
            *rows[2:],
        ]
    )
    assert len({row.headers["warc-record-id"] for row in records}) == len(rows)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.iterdir()
    )
    with pytest.raises(InputError, match="already holds"):
        write_warc(pages, str(tmp_path))


@pytest.mark.parametrize("stretch_bytes", [1 << 20, 24_500, 100])
def test_audit_locates_every_corruption_type(spark, primary, tmp_path, stretch_bytes):
    folder, index, _ = primary
    replica = shutil.copytree(folder, tmp_path / "replica")
    records = index.orderBy("offset").collect()
    archives = sorted(replica.iterdir())
    altered, truncated, missing, extended = (
        [row for row in records if row.archive == path.name] for path in archives[:4]
    )
    flip_bit(archives[0], altered[0].offset)
    flip_bit(archives[0], altered[40].offset + altered[40].length - 1)
    archives[1].write_bytes(archives[1].read_bytes()[: truncated[-2].offset + 5])
    archives[2].unlink()
    archives[3].write_bytes(archives[3].read_bytes() + b"junk")

    trusted = Forest.seal(index, str(folder), f"{tmp_path}/trusted", 3, stretch_bytes)
    audited = Forest.seal(
        with_conflicting_columns(index.union(index)),
        str(replica),
        f"{tmp_path}/own",
        3,
        stretch_bytes,
    )
    findings = audit_records(index, trusted, audited).collect()
    expected = {row.page_id: "intact" for row in records} | {
        row.page_id: "missing" for row in [*missing, truncated[-1]]
    }
    expected |= {
        altered[0].page_id: "altered",
        altered[40].page_id: "altered",
        truncated[-2].page_id: "truncated",
    }
    assert Counter((row.page_id, row.finding) for row in findings) == Counter(
        [*expected.items(), (None, "extended")]
    )
    assert (
        None,
        archives[3].name,
        extended[-1].offset + extended[-1].length,
        4,
        "extended",
    ) in map(tuple, findings)
    with pytest.raises(Exception, match="record at byte"):
        read_warc(spark, str(replica)).count()


def test_locate_corruption_traverses_only_mismatched_branches(
    spark, primary, tmp_path, monkeypatch
):
    folder, index, trusted = primary
    replica = shutil.copytree(folder, tmp_path / "replica")
    archives = sorted(replica.iterdir())
    flip_bit(archives[0], 10)
    audited = Forest.seal(index, str(replica), f"{tmp_path}/trees", fan_out=3)
    node_counts, original_look_up = [], fixity.look_up
    monkeypatch.setattr(
        fixity,
        "look_up",
        lambda df, *lookups: node_counts.append(df.count())
        or original_look_up(df, *lookups),
    )

    assert collect_rows(locate_corruption(trusted, trusted)) == [] and node_counts == [
        0
    ]
    assert [row[:2] for row in collect_rows(locate_corruption(trusted, audited))] == [
        (archives[0].name, 0)
    ]
    leaf_count = index.filter(index.archive == archives[0].name).count() + 1
    assert node_counts[1:] == [len(archives), *[3] * math.ceil(math.log(leaf_count, 3))]


def test_audit_accepts_empty_table_and_rejects_incompatible_or_missing_trees(
    spark, primary, tmp_path
):
    index = write_warc(create_documents(spark, [], SCHEMA), f"{tmp_path}/warc")
    empty_forest = Forest.seal(index, f"{tmp_path}/warc", f"{tmp_path}/trees")
    assert audit_records(index, empty_forest, empty_forest).count() == 0
    with pytest.raises(InputError, match="same index"):
        locate_corruption(primary[2], empty_forest)
    with pytest.raises(MissingTableError):
        Forest.read(spark, f"{tmp_path}/nothing")


def test_write_is_deterministic_and_duplicate_pages_get_unique_record_ids(
    spark, tmp_path
):
    pages = spark.range(40, numPartitions=2).selectExpr(
        "id % 5 AS page_id", "'https://a.example' url", "'<p>' html"
    )
    outputs = []
    for folder in (tmp_path / "one", tmp_path / "other"):
        write_warc(pages, str(folder))
        outputs.append(
            {archive.name: archive.read_bytes() for archive in folder.iterdir()}
        )
    assert outputs[0] == outputs[1]
    assert (
        len(
            {
                record.headers["warc-record-id"]
                for record in read_warc(spark, str(folder)).collect()
            }
        )
        == 40
    )


@pytest.mark.parametrize("fault", MALFORMED_RECORDS)
def test_malformed_record_error_reports_archive_and_offset(spark, tmp_path, fault):
    valid_member = gzip.compress(RECORD)
    (tmp_path / "crawl.warc.gz").write_bytes(
        valid_member + gzip.compress(MALFORMED_RECORDS[fault])
    )
    with pytest.raises(
        Exception,
        match=f"crawl.warc.gz does not hold one whole record at byte {len(valid_member)}",
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table_round_trip(spark, tmp_path):
    write_warc(create_documents(spark, [], SCHEMA), f"{tmp_path}/crawl")
    assert read_warc(spark, f"{tmp_path}/crawl").count() == 0
