"""Group items that share a key into bounded-size tiles for comparison, without materializing candidate pairs.

An item has many blocking keys: its prefix n-grams or the buckets it probes. One of the items with each key is chosen
as its leader, and all keys with the same leader form a *cell*. Similar items share most of their keys and therefore
most of their leaders, so an item is shuffled to a few cells instead of once per key. An oversized cell is split into
chunks, and a *tile* is a single chunk or a pair of chunks.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arrays import iter_group_batches
from orderloom.llm.runtime import store, materialize_with_metrics
from orderloom.operators.joins import Lookup, look_up

CHUNK_ITEMS = 64
# An item is replicated once per chunk it is compared with. To limit replication, chunks grow by up to a factor of
# MAX_CHUNK_GROWTH once a cell exceeds PAIRED_CHUNKS chunks.
PAIRED_CHUNKS = 32
MAX_CHUNK_GROWTH = 16

_TILE_KEYS = ["cell", "left", "right"]
_OUTPUT_BATCH_ROWS = 10_000


def build_cell_members(postings: DataFrame) -> DataFrame:
    """Materialize cell membership: `cell`, `id`, `load` and the `slots` of the item's keys that belong to the cell.

    A posting has a `key`, the item's `id`, the key's position (`slot`) among the item's keys, and the item's `load` as
    a fraction of a chunk. The item with the smallest slot is the key's leader. A posting also has a `size` and a
    `reach` (maximum partner size): two items can match on a key only if each one's size is within the other's reach.
    Postings that cannot match are dropped.
    """
    leader_rank = F.shiftleft(F.col("slot").cast("long"), 32) + F.hash("id")
    size = F.col("size")
    reach = F.col("reach")
    key_stats = postings.groupBy("key").agg(
        F.min_by("id", leader_rank).alias("cell"),
        F.min(size).alias("smallest"),
        F.max(reach).alias("farthest"),
        ((F.count("*") > 1) & F.bool_or(reach >= size)).alias("joins"),
    )
    cell_postings = look_up(
        postings,
        Lookup(
            store(key_stats.where("joins").drop("joins"), "key-leaders"),
            ["key"],
            "inner",
        ),
    )
    members = cell_postings.where(
        (reach >= F.col("smallest")) & (size <= F.col("farthest"))
    ).groupBy("cell", "id")
    return store(
        members.agg(F.max("load").alias("load"), F.collect_list("slot").alias("slots")),
        "cell-members",
    )


def crowded_cells(members: DataFrame) -> DataFrame | None:
    """Return each `cell` larger than one chunk with its number of `chunks`, or None if there are no such cells."""
    chunk_counts = members.groupBy("cell").agg(F.ceil(F.sum("load")).alias("chunks"))
    oversized_cells, metrics = materialize_with_metrics(
        chunk_counts.where(F.col("chunks") > 1), "crowded-cells", cells=F.count("*")
    )
    return oversized_cells if metrics["cells"] else None


def assign_chunk(num_chunks: Column) -> Column:
    """Hash each member into one of `num_chunks` chunks."""
    return F.pmod(F.xxhash64("cell", "id"), num_chunks)


def assign_single_tiles(members: DataFrame, chunk: Column) -> DataFrame:
    """Assign each member to the tile that contains only its own chunk."""
    chunked = members.withColumn("chunk", chunk)
    return chunked.withColumns({"left": F.col("chunk"), "right": F.col("chunk")})


def replicate_to_tiles(
    members: DataFrame, oversized_cells: DataFrame | None
) -> DataFrame:
    """Replicate members so that each pair in a cell with different `group` values is compared exactly once.

    A pair is compared in the tile of its common `chunk`, or else in the tile whose `left` and `right` are its two
    chunks. The largest group of an oversized cell gets dedicated chunks, which are not paired with each other, so a
    skewed cell with one huge group and a few other items has linear rather than quadratic cost.
    """
    if oversized_cells is None:
        return assign_single_tiles(members, F.lit(0))
    groups = look_up(members, Lookup(oversized_cells, ["cell"], "left_semi")).groupBy(
        "cell", "group"
    )
    growth_factor = F.least(
        F.greatest(F.sum("load") / PAIRED_CHUNKS, F.lit(1)), F.lit(MAX_CHUNK_GROWTH)
    )
    layouts = (
        groups.agg(F.sum("load").alias("load"))
        .groupBy("cell")
        .agg(
            F.max_by("group", "load").alias("largest"),
            F.ceil((F.sum("load") - F.max("load")) / growth_factor).alias(
                "mixed_chunks"
            ),
            F.ceil(F.max("load") / growth_factor).alias("pure_chunks"),
        )
    )
    members_with_layout = look_up(
        members, Lookup(store(layouts, "cell-layouts"), ["cell"])
    )
    mixed_chunks = F.coalesce("mixed_chunks", F.lit(1))
    pure_chunks = F.zeroifnull("pure_chunks")
    in_largest_group = F.col("group") == F.col("largest")
    num_partners = F.when(in_largest_group, mixed_chunks).otherwise(
        mixed_chunks + pure_chunks
    )
    paired = members_with_layout.where(mixed_chunks > 0).select(
        *members.columns,
        F.when(in_largest_group, mixed_chunks + assign_chunk(pure_chunks))
        .otherwise(assign_chunk(mixed_chunks))
        .alias("chunk"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )
    tiles = paired.withColumns(
        {"left": F.least("chunk", "partner"), "right": F.greatest("chunk", "partner")}
    )
    return tiles.drop("partner")


def compare_in_tiles(
    tiles: DataFrame,
    items: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Join tile members to `items` on `id`, apply `compare` to each tile, and return the resulting rows."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for tile in iter_group_batches(batches, *_TILE_KEYS)
            for row in compare(tile)
        )
        while batch_rows := list(islice(rows, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows, strict=True))), schema
            )

    partitioned = (
        tiles.drop("load")
        .join(items, "id")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "id")
    )
    return partitioned.mapInArrow(compare_tiles, from_arrow_schema(schema))
