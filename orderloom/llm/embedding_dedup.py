"""Detect near-duplicate embeddings with cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular
Distance").

Each hash rotates a vector three times using random sign flips and a fast Hadamard transform, then returns the nearest
signed axis. A hash table combines several hashes into a bucket key. Each vector has one primary bucket per table and
also probes the nearest other buckets (multi-probe LSH). Two vectors are candidates if one probes the other's primary
bucket, and are linked if their cosine similarity, computed in double precision, meets the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import cells
from orderloom.llm.runtime import (
    freeing_shuffles,
    ship_library,
    store,
    materialize_with_metrics,
)
from orderloom.llm.vectors import (
    assign_buckets,
    select_probe_keys,
    content_digest,
    is_valid_vector,
    to_normalized_matrix,
)
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import Lookup, look_up

ROTATIONS_PER_HASH = 3
# Shorter vectors are zero-padded to this dimension, below which the rotations are far from uniform.
MIN_DIMENSION = 32
BUCKETS_PER_VECTOR = 16
TRIAL_PAIRS = 1000
LINK_STATS_SCHEMA = pa.schema(
    {"id": pa.int64(), "links": pa.int64(), "root": pa.int64()}
)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        transformed = np.empty_like(columns)
        np.add(columns[:half], columns[half:], out=transformed[0::2])
        np.subtract(columns[:half], columns[half:], out=transformed[1::2])
        columns = transformed
    return columns


@dataclass(frozen=True)
class CrossPolytopes:
    """A cross-polytope LSH family with `tables` tables of `hashes` hashes each. `dimension` must be a power of two."""

    dimension: int
    tables: int
    hashes: int
    probes: int
    seed: int

    @classmethod
    def design(
        cls,
        num_vectors: int,
        length: int,
        threshold: float,
        miss_rate: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopes":
        """Choose enough hashes to leave most buckets empty, and enough tables to meet `miss_rate` at the threshold.

        Collision probability depends only on the angle, so it is estimated from random pairs rather than the data.
        """
        dimension = max(MIN_DIMENSION, 1 << (length - 1).bit_length())
        family = cls(
            dimension,
            4,
            math.ceil(math.log(BUCKETS_PER_VECTOR * num_vectors, 2 * dimension)),
            probes,
            seed,
        )
        samples, orthogonal = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(TRIAL_PAIRS, dimension, 2))
        )[0].T
        neighbors = threshold * samples + math.sqrt(1 - threshold**2) * orthogonal
        left = family.buckets(samples.T)
        right = family.buckets(neighbors.T)
        collision_rate = (
            ((left == right[..., :1]) | (right == left[..., :1])).any(axis=2).mean()
        )
        return replace(
            family,
            tables=math.ceil(
                math.log(miss_rate, 1 - np.clip(collision_rate, 1 / TRIAL_PAIRS, 0.9))
            ),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector and table, with the primary bucket first."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        rotated = unit_vectors.T.astype(np.float32)[:, None, None, :]
        for signs in rng.choice(
            np.float32([-1, 1]), (ROTATIONS_PER_HASH, self.dimension, *shape, 1)
        ):
            rotated = hadamard_transform(np.ascontiguousarray(rotated * signs))
        rotated = np.ascontiguousarray(rotated.transpose(3, 1, 2, 0))
        axes = np.argsort(-np.abs(rotated), axis=3)[..., : self.probes]
        top_coords = np.take_along_axis(rotated, axes, axis=3)
        vertices = (2 * axes + (top_coords < 0) + 1).astype(np.uint64)
        keys = vertices * (rng.integers(2**64, size=(*shape, 1), dtype=np.uint64) | 1)
        return select_probe_keys(
            (np.abs(top_coords[..., :1]) - np.abs(top_coords)) ** 2, keys, self.probes
        )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots


def _compute_tile_link_stats(
    tile: pa.RecordBatch, family: CrossPolytopes, threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Yield each linked member's id, its link count, and the smallest id in its connected component within the tile.

    A pair may be a candidate in many cells. It is counted only in the cell that owns the bucket of its first collision.
    """
    ids, copies, label_hashes, groups, chunks = (
        tile[name].to_numpy() for name in "id copies space group chunk".split()
    )
    unit_vectors = to_normalized_matrix(tile["vector"], family.dimension)
    left, right = np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
    is_eligible = (label_hashes[left] == label_hashes[right]) & (
        groups[left] != groups[right]
    )
    if tile["left"][0] != tile["right"][0]:
        is_eligible &= chunks[left] != chunks[right]
    if not is_eligible.any():
        return
    left = left[is_eligible]
    right = right[is_eligible]

    buckets = tile["buckets"].flatten().to_numpy().reshape(len(ids), family.tables, -1)
    in_cell = np.zeros(buckets.shape, bool)
    row_indices = np.repeat(np.arange(len(ids)), tile["slots"].value_lengths())
    in_cell.reshape(len(ids), -1)[row_indices, tile["slots"].flatten()] = True
    is_counted = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for table in range(family.tables):
        for indexed, probing in ((left, right), (right, left)):
            collides = (
                buckets[probing[pending], table] == buckets[indexed[pending], table, :1]
            ).any(axis=1)
            is_counted[pending[collides]] = in_cell[
                indexed[pending[collides]], table, 0
            ]
            pending = pending[~collides]
        if not len(pending):
            break
    left, right = left[is_counted], right[is_counted]

    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    link_stats = np.column_stack(
        [
            ids,
            link_counts.astype(np.int64),
            ids[_find_component_roots(len(ids), left, right)],
        ]
    )
    yield from map(tuple, link_stats[link_counts > 0].tolist())


def _find_cell_cliques(
    members: DataFrame,
    oversized_cells: DataFrame,
    distinct_vectors: DataFrame,
    dimension: int,
    threshold: float,
) -> DataFrame:
    """Find the vectors within half the threshold angle of their oversized cell's centroid.

    By the triangle inequality they form a clique, so they need no pairwise comparison. Each gets the smallest id in
    its clique as `group`, and the clique's vector count as `bundled`.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @F.arrow_udf("boolean")
    def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return pa.array(
            (
                to_normalized_matrix(vectors, dimension)
                * to_normalized_matrix(centroids, dimension)
            ).sum(axis=1)
            >= min_cosine
        )

    oversized_cell_members = look_up(
        members.select("cell", "id"), Lookup(oversized_cells, ["cell"], "inner")
    )
    largest_cell_by_id = oversized_cell_members.groupBy("id").agg(
        F.max(F.struct("chunks", "cell"))["cell"].alias("cell")
    )
    vectors = store(
        largest_cell_by_id.join(distinct_vectors.drop("buckets", "digest"), "id"),
        "crowded-vectors",
    )
    clique_keys = ["cell", "space"]
    sums = (
        vectors.select(*clique_keys, F.posexplode("vector"))
        .groupBy(*clique_keys, "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = sums.groupBy(*clique_keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("centre")
    )
    clique_members = look_up(
        vectors,
        Lookup(
            store(centroids.filter(is_valid_vector(F.col("centre"))), "centres"),
            clique_keys,
            "inner",
        ),
    )
    clique_members = store(
        clique_members.filter(is_near_centroid("vector", "centre")).select(
            *clique_keys, "id", "copies"
        ),
        "central-vectors",
    )
    clique_stats = clique_members.groupBy(*clique_keys).agg(
        F.min("id").alias("group"), F.sum("copies").alias("bundled")
    )
    return store(
        look_up(clique_members, Lookup(clique_stats, clique_keys, "inner")).select(
            "id", "group", "bundled"
        ),
        "bundles",
    )


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 0.001,
    probes: int = 6,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    chunk_items: int = cells.CHUNK_ITEMS,
) -> DataFrame:
    """Return each vector's `vec_id`, `n_links`, `component_id` (the smallest id in its component) and `kept` flag.

    No link has a cosine similarity below `threshold`. A pair exactly at the threshold is missed with a probability of
    about `miss_rate`, and more similar pairs far less often. Exact duplicates are processed as one vector. Oversized
    buckets are compared exhaustively in tiles bounded by `chunk_items`. Tiles emit only counts and roots, never pairs.

    Only vectors with the same label are compared, unless `label_column` is None. A vector has no links if its label is
    null, or if it is null, empty, zero or contains a non-finite value. Shorter vectors are zero-padded. Rows with a
    null id are dropped, and valid rows that share an id are deduplicated to the smallest by label and vector. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    spark = embeddings.sparkSession
    ship_library(spark)
    label = F.col(label_column) if label_column else F.lit(0)
    vector = F.col(vector_column)
    content = F.when(
        label.isNotNull() & is_valid_vector(vector),
        F.struct(label.alias("label"), vector.alias("vector")),
    )
    vectors = embeddings.select(
        F.col(id_column).cast("long").alias("id"), content.alias("content")
    ).dropna(subset="id")
    vectors = (
        vectors.groupBy("id")
        .agg(F.min("content").alias("content"))
        .select("id", "content.*")
    )
    vectors, metrics = materialize_with_metrics(
        vectors, "vectors", size=F.count("vector"), length=F.max(F.array_size("vector"))
    )
    family = CrossPolytopes.design(
        metrics["size"] or 1, metrics["length"] or 1, threshold, miss_rate, probes, seed
    )

    valid_vectors = vectors.filter(F.col("vector").isNotNull()).withColumn(
        "digest", content_digest("label", "vector")
    )
    distinct_vectors = valid_vectors.groupBy(
        "digest", F.xxhash64("label").alias("space")
    ).agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_vectors = store(
        distinct_vectors.select("*", assign_buckets(family.buckets, family.dimension)),
        "vector-classes",
    )
    # A vector that only probes a bucket can match only the vectors that have it as their primary bucket.
    is_primary = (F.col("slot") % probes == 0).cast("int")
    postings = distinct_vectors.select(
        "id", "space", F.posexplode("buckets").alias("slot", "bucket")
    ).select(
        F.xxhash64("space", "bucket").alias("key"),
        "id",
        "slot",
        (1 - is_primary).alias("size"),
        is_primary.alias("reach"),
        F.lit(1 / chunk_items).alias("load"),
    )
    members = cells.build_cell_members(postings)

    oversized_cells = cells.crowded_cells(members)
    if oversized_cells:
        cliques = _find_cell_cliques(
            members, oversized_cells, distinct_vectors, family.dimension, threshold
        )
    else:
        cliques = distinct_vectors.select(
            "id", F.col("id").alias("group"), F.col("copies").alias("bundled")
        ).limit(0)
    grouped = members.join(cliques.drop("bundled"), "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )
    compare = partial(_compute_tile_link_stats, family=family, threshold=threshold)
    link_stats = cells.compare_in_tiles(
        cells.replicate_to_tiles(grouped, oversized_cells),
        distinct_vectors.drop("digest"),
        compare,
        LINK_STATS_SCHEMA,
    )
    link_stats = store(link_stats, "link-tallies")
    with freeing_shuffles(spark):
        roots = connected_components(
            link_stats.select("id", "root").union(cliques.select("id", "group"))
        )

    results_by_digest = (
        distinct_vectors.select("id", "digest", "copies")
        .join(link_stats.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(cliques.drop("group"), "id", "left")
        .join(roots.toDF("id", "root"), "id", "left")
        .select(
            "digest",
            F.coalesce("bundled", "copies") - 1 + F.zeroifnull("links"),
            F.coalesce("root", "id"),
        )
        .toDF("digest", "n_links", "component_id")
    )
    valid_results = look_up(
        valid_vectors.select("id", "digest"),
        Lookup(store(results_by_digest, "class-links"), ["digest"], "inner"),
    )
    invalid_results = vectors.filter(F.col("vector").isNull()).select(
        "id", F.lit(0), "id"
    )
    result = valid_results.select(
        F.col("id").alias("vec_id"), "n_links", "component_id"
    ).union(invalid_results)
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
