"""Audit replicas of WARC archives with Merkle trees.

The leaves of an archive's tree are the byte ranges of its indexed records, plus any gaps and trailing bytes. Each
parent node hashes its offset range and its children's digests in order. Raw bytes are hashed without parsing, so a
corrupt record cannot hide later ones. Each site hashes its own replica; the audit reads only the trees, compares
their roots, and descends only into branches that differ. A large archive is split by offset into segments (the
`stretch` column) with one tree each, so that no task hashes more than one segment.
"""

import hashlib
import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.errors import InputError, MissingTableError
from orderloom.llm.runtime import ship_library, store, materialize_with_metrics
from orderloom.llm.warc import READ_BYTES
from orderloom.operators.joins import Lookup, look_up
from orderloom.sources import files

MERKLE_NODE_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "stretch": pa.int64(),
        "position": pa.int64(),
        "is_root": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "held": pa.int64(),
        "digest": pa.binary(),
        "level": pa.int32(),
    }
)
# End offset of an archive's last leaf, which covers any bytes after the last record.
MAX_OFFSET = 2**63 - 1
# Tree roots are hashed in this many groups, which are then combined into the replica's root digest.
ROOT_GROUPS = 1024

_LEAF, _BRANCH = 0, 1
_MANIFEST_FILE = "_seal.json"


class _MerkleNode(NamedTuple):
    """An offset range, the number of bytes actually present in that range, and their digest."""

    start: int
    end: int
    held: int
    digest: bytes


def _hash_leaves(archive: BinaryIO, bounds: list[int]) -> Iterator[_MerkleNode]:
    for start, end in pairwise(bounds):
        hasher = hashlib.sha256(struct.pack(">Bqq", _LEAF, start, end))
        bytes_read = 0
        while content := archive.read(min(end - start - bytes_read, READ_BYTES)):
            hasher.update(content)
            bytes_read += len(content)
        yield _MerkleNode(start, end, bytes_read, hasher.digest())


def _build_parent_node(children: list[_MerkleNode]) -> _MerkleNode:
    start, end = children[0].start, children[-1].end
    content = struct.pack(">Bqq", _BRANCH, start, end) + b"".join(
        child.digest for child in children
    )
    return _MerkleNode(
        start,
        end,
        sum(child.held for child in children),
        hashlib.sha256(content).digest(),
    )


def _compute_segment_ranges(records: DataFrame) -> DataFrame:
    """Return each segment's offset range, from its first record to the next segment's first record.

    The first and last segments extend to the start and end of the file.
    """
    window = Window.partitionBy("archive").orderBy("stretch")
    start = F.when(F.row_number().over(window) > 1, F.col("first")).otherwise(0)
    first_offsets = records.groupBy("archive", "stretch").agg(
        F.min("offset").alias("first")
    )
    segment_ranges = first_offsets.select(
        "archive", "stretch", start, F.lead("first", default=MAX_OFFSET).over(window)
    )
    return segment_ranges.toDF("name", "number", "start", "end")


def _build_merkle_tree(
    records: pa.Table, stretch: pa.Table, archive_dir: str, fan_out: int
) -> pa.Table:
    archive_name, segment_id, start, end = stretch.to_pylist()[0].values()
    record_bounds = [
        *records["offset"].to_pylist(),
        *pc.add(records["offset"], records["length"]).to_pylist(),
    ]
    bounds = sorted({start, end, *(offset for offset in record_bounds if offset < end)})
    file_system, base_path = FileSystem.from_uri(archive_dir)
    path = f"{base_path}/{archive_name}"
    is_missing = file_system.get_file_info(path).type == FileType.NotFound
    with io.BytesIO() if is_missing else file_system.open_input_file(path) as archive:
        archive.seek(min(start, archive.seek(0, io.SEEK_END)))
        levels = [list(_hash_leaves(archive, bounds))]
    while len(children := levels[-1]) > 1 or len(levels) == 1:
        levels.append(
            [
                _build_parent_node(children[i : i + fan_out])
                for i in range(0, len(children), fan_out)
            ]
        )
    rows = [
        (archive_name, segment_id, position, nodes is levels[-1], *node, level)
        for level, nodes in enumerate(levels)
        for position, node in enumerate(nodes)
    ]
    return pa.table(list(map(list, zip(*rows, strict=True))), MERKLE_NODE_SCHEMA)


def _aggregate_digest(values: Column) -> Column:
    return F.sha2(F.array_join(F.sort_array(F.collect_list(values)), "/"), 256)


@dataclass(frozen=True)
class Forest:
    """The persisted Merkle trees of one replica's archives, partitioned by level.

    `layout` is a hash of the node ranges, and `root` is the SHA-256 digest of the whole replica.
    """

    nodes: DataFrame
    fan_out: int
    layout: int
    root: str

    @classmethod
    def seal(
        cls,
        index: DataFrame,
        archive_dir: str,
        path: str,
        fan_out: int = 16,
        stretch_bytes: int = 1 << 28,
    ) -> "Forest":
        """Build Merkle trees for the archives in `archive_dir` and write them to `path`, which must not exist.

        `index` gives each record's `archive`, `offset` and `length`. A task streams the records that start within one
        segment of `stretch_bytes`, regardless of their length. A missing archive is hashed as an empty file, and files
        not in the index are not read. Index rows with nulls are skipped, duplicates count once, other columns are
        ignored, and an empty index produces no trees.
        """
        if fan_out < 2:
            raise ValueError("A branch needs at least two children")
        spark = index.sparkSession
        ship_library(spark)

        def build_tree(records: pa.Table, stretch: pa.Table) -> pa.Table:
            return _build_merkle_tree(records, stretch, archive_dir, fan_out)

        records = (
            index.select("archive", F.col("offset").cast("long"), "length")
            .dropna()
            .where(F.col("length") > 0)
        )
        records = records.withColumn(
            "stretch", F.floor(F.col("offset") / stretch_bytes)
        )
        segments = records.groupBy("archive", "stretch").cogroup(
            _compute_segment_ranges(records).groupBy("name", "number")
        )
        segments.applyInArrow(
            build_tree, from_arrow_schema(MERKLE_NODE_SCHEMA)
        ).write.partitionBy("level").parquet(path)

        nodes = spark.read.schema(from_arrow_schema(MERKLE_NODE_SCHEMA)).parquet(path)
        group_hashes = nodes.groupBy(
            F.pmod(F.xxhash64("archive", "stretch"), F.lit(ROOT_GROUPS))
        ).agg(
            F.bit_xor(F.xxhash64("archive", "stretch", "level", "start", "end")).alias(
                "layout"
            ),
            _aggregate_digest(
                F.when(F.col("is_root"), F.concat(F.hex("digest"), "archive"))
            ).alias("root"),
        )
        layout_hash, root_digest = group_hashes.agg(
            F.zeroifnull(F.bit_xor("layout")), _aggregate_digest(F.col("root"))
        ).first()
        files.write_marker(
            spark,
            f"{path}/{_MANIFEST_FILE}",
            {"fan_out": fan_out, "layout": layout_hash, "root": root_digest},
        )
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Forest":
        """Load trees previously written by `seal`, possibly at another site."""
        if not (manifest := files.read_marker(spark, f"{path}/{_MANIFEST_FILE}")):
            raise MissingTableError(f"No sealed trees were found at {path}")
        return cls(
            spark.read.schema(from_arrow_schema(MERKLE_NODE_SCHEMA)).parquet(path),
            **manifest,
        )


def locate_corruption(trusted: Forest, audited: Forest) -> DataFrame:
    """Return the mismatched leaves: `archive`, `offset`, `expected_bytes`, `found_bytes` and `finding`.

    The finding is `altered`, `truncated`, `missing` or, for bytes after the last record, `extended`. Inserted or
    deleted bytes shift later records from their indexed offsets, so those are reported as altered. Identical replicas
    take one comparison. Others take one per tree, plus at most `fan_out` per level for each corrupt leaf.
    """
    if trusted.layout != audited.layout:
        raise InputError(
            "The two replicas were not hashed along the same index in the same way"
        )
    node_keys = ["archive", "stretch", "level", "position"]

    def find_mismatches(candidates: DataFrame, node_filter: Column) -> DataFrame:
        expected = trusted.nodes.where(node_filter).select(
            *node_keys, "start", "held", "digest"
        )
        actual = audited.nodes.where(node_filter).select(
            *node_keys, F.col("held").alias("found"), F.col("digest").alias("other")
        )
        joined = look_up(
            candidates,
            Lookup(expected, node_keys, "inner"),
            Lookup(actual, node_keys, "inner"),
        )
        return joined.where(F.col("digest") != F.col("other")).select(
            *node_keys, "start", "held", "found"
        )

    is_root, level = F.col("is_root"), F.col("level")
    root_filter = is_root & (level > 0) & F.lit(trusted.root != audited.root)
    mismatched_roots = find_mismatches(
        store(trusted.nodes.where(root_filter).select(*node_keys), "roots"), root_filter
    )
    mismatches, metrics = materialize_with_metrics(
        mismatched_roots, "suspect-nodes", height=F.zeroifnull(F.max(level))
    )
    first_child = F.col("position") * trusted.fan_out
    for height in range(metrics["height"], 0, -1):
        positions = F.explode(
            F.sequence(first_child, first_child + trusted.fan_out - 1)
        )
        children = (
            mismatches.where(level == height)
            .select("archive", "stretch", level - 1, positions)
            .toDF(*node_keys)
        )
        lower_roots = mismatches.where(level < height)
        mismatches = store(
            find_mismatches(children, level == height - 1).union(lower_roots),
            "suspect-nodes",
        )

    expected_bytes = F.col("held")
    found_bytes = F.col("found")
    finding = (
        F.when(found_bytes == expected_bytes, "altered")
        .when(found_bytes > expected_bytes, "extended")
        .when(found_bytes > 0, "truncated")
    )
    corrupt_leaves = mismatches.select(
        "archive", "start", expected_bytes, found_bytes, finding.otherwise("missing")
    )
    return corrupt_leaves.toDF(
        "archive", "offset", "expected_bytes", "found_bytes", "finding"
    )


def audit_records(index: DataFrame, trusted: Forest, audited: Forest) -> DataFrame:
    """Return each indexed record's `page_id`, `archive`, `offset`, `length` and `finding` (`intact` if unchanged).

    Corruption outside the indexed records produces a row with a null `page_id`.
    """
    joined = index.select("page_id", "archive", "offset", "length").join(
        locate_corruption(trusted, audited), ["archive", "offset"], "full"
    )
    length = F.coalesce("length", "found_bytes")
    finding = F.coalesce("finding", F.lit("intact"))
    return joined.select(
        "page_id", "archive", "offset", length.alias("length"), finding.alias("finding")
    )
