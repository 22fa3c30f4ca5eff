"""Approximate nearest neighbour search using multi-probe p-stable LSH (Datar et al. 2004; Lv et al. 2007).

Vectors are L2-normalised, so Euclidean distance and cosine similarity give the same ranking. Each hash table quantises
several Gaussian projections of a vector into slots. A query probes its own bucket, then the buckets one slot away in
some projections. Probes are ordered by distance to the slot boundaries, so the buckets most likely to contain a
neighbour come first. Indexed vectors and queries are matched by bucket, and the candidates from all tables are merged
and ranked by exact cosine similarity.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import is_run_start, iter_group_batches
from orderloom.llm.runtime import ship_library, store, materialize_with_metrics
from orderloom.llm.vectors import (
    assign_buckets,
    select_probe_keys,
    content_digest,
    is_valid_vector,
    to_normalized_matrix,
)
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.ordering import top_rows_per_group

# Slot width as a multiple of the neighbour distance, with MIN_WIDTH as the lower bound on the width.
WIDTH_PER_DISTANCE = 3.0
MIN_WIDTH = 0.1
MAX_HASHES = 32
MAX_PROBES = 64

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ["bucket", "row_slice", "query_slice"]
# Rounding error in matrix products is inconsistent, so they are only used to select candidates, with this tolerance.
_ROUNDING_TOLERANCE = 1e-9

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PStableHashFamily:
    """LSH family with `tables` hash tables of `hashes` projections each.

    With zero hashes, all rows share one bucket and the search is exact. `recall` is the recall measured on a sample
    of queries when probing `probes` buckets per table.
    """

    dimension: int
    tables: int = 1
    hashes: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0
    recall: float = 1.0

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector and table, starting with the vector's own bucket."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        projections = rng.normal(size=(self.dimension, *shape))
        offsets = rng.random(shape)
        multipliers = rng.integers(2**64, size=shape, dtype=np.uint64) | 1
        salts = rng.integers(2**64, size=self.tables, dtype=np.uint64)
        slots, fractions = np.divmod(
            np.tensordot(unit_vectors, projections, 1) / self.width + offsets, 1
        )
        slots = slots.astype(np.int64)
        if self.probes == 1:
            return ((slots.view(np.uint64) * multipliers).sum(axis=2) + salts)[
                ..., None
            ]
        costs = np.stack(
            [np.zeros_like(fractions), fractions**2, (1 - fractions) ** 2], axis=3
        )
        keys = (slots[..., None] + [0, -1, 1]).view(np.uint64) * multipliers[..., None]
        return select_probe_keys(costs, keys, self.probes) + salts[:, None]


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two vectors `distance` apart to the same slot."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(
        2 / math.pi
    ) / ratio * -math.expm1(-(ratio**2) / 2)


def _merge_top_k(candidates: list[Matches], k: int) -> Matches:
    """Merge and deduplicate candidates, keeping the top `k` per query."""
    query_ids, vector_ids, scores = map(np.concatenate, zip(*candidates, strict=True))
    order = np.lexsort((vector_ids, -scores, query_ids))
    order = order[is_run_start(query_ids[order]) | is_run_start(vector_ids[order])]
    order = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    return query_ids[order], vector_ids[order], scores[order]


@dataclass(frozen=True)
class NeighbourSearch:
    """Find each query's top `count` rows by cosine similarity, excluding the row with the query's own id.

    All rows are indexed. The slot width, hashes per table and probe count are tuned on at most `sample_size` queries,
    whose true neighbours among all rows are computed by brute force. Buckets hold about `bucket_rows` rows, and enough
    are probed to reach `target_recall`. Oversized buckets are compared exhaustively, in tiles of `tile_rows` rows by
    `tile_rows` queries. Queries with too few candidates fall back to a full scan.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or contain non-finite values. Shorter
    vectors are zero-padded. Duplicate ids are resolved by keeping the smallest vector. Ties are broken by the smaller
    id. Other columns are ignored. If either input is empty, the result is empty.
    """

    count: int = 5
    target_recall: float = 0.96
    tables: int = 12
    bucket_rows: int = 256
    tile_rows: int = 512
    sample_size: int = 256
    seed: int = 0
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def search(
        self, corpus: DataFrame, queries: DataFrame, exact: bool = False
    ) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score`. If `exact` is set, use tiled brute-force search."""
        ship_library(corpus.sparkSession)
        metric_exprs = {
            "size": F.count("*"),
            "dimension": F.zeroifnull(F.max(F.size("vector"))),
        }
        # Ties are broken by id, so only the first `count + 1` of any identical vectors can appear in a result.
        eligible = top_rows_per_group(
            self._usable(corpus), self.count + 1, [content_digest("vector")], ["id"]
        )
        corpus, corpus_metrics = materialize_with_metrics(
            eligible.drop("position"), "indexed-vectors", **metric_exprs
        )
        queries, query_metrics = materialize_with_metrics(
            self._usable(queries), "query-vectors", **metric_exprs
        )
        exact_family = PStableHashFamily(
            max(corpus_metrics["dimension"], query_metrics["dimension"], 1)
        )
        hash_family = (
            exact_family
            if exact
            else self.fit(
                corpus, queries, corpus_metrics["size"], exact_family.dimension
            )
        )

        matches = self._probe(corpus, queries, hash_family)
        if not hash_family.hashes:
            return matches
        matches, match_metrics = materialize_with_metrics(
            matches, "neighbours", complete=F.count_if(F.col("rank") == self.count)
        )
        if match_metrics["complete"] == query_metrics["size"]:
            return matches
        complete_ids = matches.filter(F.col("rank") == self.count).select("query_id")
        incomplete_queries = queries.join(complete_ids.toDF("id"), "id", "left_anti")
        return matches.join(complete_ids, "query_id", "left_semi").union(
            self._probe(corpus, incomplete_queries, exact_family)
        )

    def fit(
        self, corpus: DataFrame, queries: DataFrame, corpus_size: int, dimension: int
    ) -> PStableHashFamily:
        """Return the most selective hash family that meets the target recall. Inputs need `id` and `vector` columns."""
        query_sample, corpus_sample = (
            df.orderBy(F.xxhash64(F.lit(self.seed + salt), "id"))
            .limit(self.sample_size)
            .toArrow()
            for salt, df in enumerate((queries, corpus))
        )
        if corpus_size <= max(self.bucket_rows, 1) or not len(query_sample):
            return PStableHashFamily(dimension)
        ground_truth = self._ranked(
            corpus.mapInArrow(
                lambda batches: self._scan(query_sample, batches, dimension),
                _MATCH_SCHEMA,
            )
        )
        pairs = corpus.join(
            F.broadcast(ground_truth), F.col("id") == F.col("vec_id")
        ).toArrow()
        query_sample = query_sample.sort_by("id")
        query_idx = (
            query_sample["id"].to_numpy().searchsorted(pairs["query_id"].to_numpy())
        )
        query_sample, corpus_sample, neighbours = (
            to_normalized_matrix(table["vector"], dimension)
            for table in (query_sample, corpus_sample, pairs)
        )

        neighbour_cosine = np.quantile(pairs["score"], 0.25)
        median_cosine = np.median(query_sample @ corpus_sample.T)
        width = max(
            WIDTH_PER_DISTANCE * math.sqrt(max(2 - 2 * neighbour_cosine, 0)), MIN_WIDTH
        )
        collision_prob = _collision_probability(
            math.sqrt(max(2 - 2 * median_cosine, _ROUNDING_TOLERANCE)), width
        )
        for num_hashes in range(
            min(
                round(math.log(self.bucket_rows / corpus_size, collision_prob)),
                MAX_HASHES,
            ),
            0,
            -1,
        ):
            family = PStableHashFamily(
                dimension, self.tables, num_hashes, width, seed=self.seed
            )
            hits = replace(family, probes=MAX_PROBES).buckets(query_sample)[
                query_idx
            ] == family.buckets(neighbours)
            recalls = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(axis=0)
            if recalls[-1] >= self.target_recall:
                num_probes = int(recalls.searchsorted(self.target_recall)) + 1
                return replace(
                    family, probes=num_probes, recall=float(recalls[num_probes - 1])
                )
        return PStableHashFamily(dimension)

    def _usable(self, df: DataFrame) -> DataFrame:
        vectors = df.select(
            F.col(self.id_column).cast("long"), self.vector_column
        ).toDF("id", "vector")
        vectors = vectors.filter(
            F.col("id").isNotNull() & is_valid_vector(F.col("vector"))
        )
        return vectors.groupBy("id").agg(F.min("vector").alias("vector"))

    def _probe(
        self, corpus: DataFrame, queries: DataFrame, hash_family: PStableHashFamily
    ) -> DataFrame:
        hashed_dfs = [
            df.select(
                "*",
                F.lit(is_query).alias("asks"),
                assign_buckets(family.buckets, family.dimension),
            )
            for df, is_query, family in (
                (corpus, False, replace(hash_family, probes=1)),
                (queries, True, hash_family),
            )
        ]
        is_query = F.col("asks")
        entries = (
            store(hashed_dfs[0].union(hashed_dfs[1]), "buckets")
            .withColumn("bucket", F.explode("buckets"))
            .drop("buckets")
        )
        slice_counts = entries.groupBy("bucket").agg(
            F.ceil(F.count_if(~is_query) / self.tile_rows).alias("row_slices"),
            F.ceil(F.count_if(is_query) / self.tile_rows).alias("query_slices"),
        )
        oversized_buckets = store(
            slice_counts.filter(F.greatest("row_slices", "query_slices") > 1),
            "crowded-buckets",
        )
        row_slices, query_slices = (
            F.coalesce(name, F.lit(1)) for name in ("row_slices", "query_slices")
        )
        own_slices = F.when(is_query, query_slices).otherwise(row_slices)
        other_slices = F.when(is_query, row_slices).otherwise(query_slices)
        salted = look_up(entries, Lookup(oversized_buckets, ["bucket"])).filter(
            other_slices > 0
        )
        salted = salted.withColumn("own", F.pmod(F.xxhash64("id"), own_slices))
        tiles = salted.withColumn(
            "facing", F.explode(F.sequence(F.lit(0), other_slices - 1))
        ).select(
            *entries.columns,
            F.when(is_query, F.col("facing"))
            .otherwise(F.col("own"))
            .alias("row_slice"),
            F.when(is_query, F.col("own"))
            .otherwise(F.col("facing"))
            .alias("query_slice"),
        )

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiles_with_counts = (
                (tile, tile["asks"].false_count)
                for tile in iter_group_batches(batches, *_TILE_KEYS)
            )
            batch_pairs = (
                (tile[num_indexed:], tile[:num_indexed])
                for tile, num_indexed in tiles_with_counts
                if 0 < num_indexed < len(tile)
            )
            return self._nearest(batch_pairs, hash_family.dimension)

        sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "asks"
        )
        return self._ranked(sorted_tiles.mapInArrow(score_tiles, _MATCH_SCHEMA))

    def _scan(
        self, queries: pa.Table, batches: Iterator[pa.RecordBatch], dimension: int
    ) -> Iterator[pa.RecordBatch]:
        return self._nearest(((queries, batch) for batch in batches), dimension)

    def _nearest(
        self, batch_pairs: Iterable[tuple], dimension: int
    ) -> Iterator[pa.RecordBatch]:
        """Score (queries, corpus) batch pairs, buffering candidates and yielding each query's top matches per flush."""
        candidates, num_buffered = [], 0
        for queries, corpus in batch_pairs:
            query_ids = queries["id"].to_numpy()
            vector_ids = corpus["id"].to_numpy()
            query_matrix = to_normalized_matrix(queries["vector"], dimension)
            corpus_matrix = to_normalized_matrix(corpus["vector"], dimension)
            approx_scores = np.where(
                query_ids[:, None] == vector_ids,
                -np.inf,
                query_matrix @ corpus_matrix.T,
            )
            kth = max(len(vector_ids) - self.count, 0)
            query_idx, corpus_idx = np.nonzero(
                approx_scores
                > np.partition(approx_scores, kth, axis=1)[:, [kth]]
                - _ROUNDING_TOLERANCE
            )
            candidates.append(
                (
                    query_ids[query_idx],
                    vector_ids[corpus_idx],
                    (query_matrix[query_idx] * corpus_matrix[corpus_idx])
                    .sum(axis=1)
                    .clip(-1, 1),
                )
            )
            if (num_buffered := num_buffered + len(query_idx)) >= 1 << 18:
                yield pa.record_batch(
                    list(_merge_top_k(candidates, self.count)),
                    ["query_id", "vec_id", "score"],
                )
                candidates, num_buffered = [], 0
        if candidates:
            yield pa.record_batch(
                list(_merge_top_k(candidates, self.count)),
                ["query_id", "vec_id", "score"],
            )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        deduplicated = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        top_matches = top_rows_per_group(
            deduplicated, self.count, ["query_id"], [F.desc("score"), "vec_id"]
        )
        return top_matches.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def recall(matches: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in `matches`, or 1 if `ground_truth` is empty."""
    joined = ground_truth.join(
        matches.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]
