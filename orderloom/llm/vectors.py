"""Shared helpers for the embedding operators: vector validation, L2 normalization and probe ordering."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.arrays import ArrowColumn

# Vectors are hashed in batches of about this many components.
BATCH_COMPONENTS = 1 << 13


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null, empty or all zeros, and has no null, NaN or infinite components."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def content_digest(*values: Column | str) -> Column:
    """Return a 128-bit hash for detecting exact duplicates."""
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )


def to_normalized_matrix(vectors: ArrowColumn, dimension: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with zero-padded, L2-normalized rows."""
    matrix = np.zeros((len(vectors), dimension))
    has_value = np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def select_probe_keys(
    costs: np.ndarray, keys: np.ndarray, num_probes: int
) -> np.ndarray:
    """Return the summed keys of the `num_probes` lowest-cost combinations of one option per hash, cheapest first.

    The last two axes of `costs` and `keys` are the hash and its options. Costs are additive, so a beam search that
    keeps only the best partial combinations after each hash is exact.
    """
    batch_shape = costs.shape[:-2]
    total_costs = np.zeros((*batch_shape, 1), costs.dtype)
    total_keys = np.zeros((*batch_shape, 1), np.uint64)
    for hash_index in range(costs.shape[-2]):
        total_costs = (
            total_costs[..., None, :] + costs[..., hash_index, :, None]
        ).reshape(*batch_shape, -1)
        total_keys = (
            total_keys[..., None, :] + keys[..., hash_index, :, None]
        ).reshape(*batch_shape, -1)
        best = np.argsort(total_costs, axis=-1, kind="stable")[..., :num_probes]
        total_costs = np.take_along_axis(total_costs, best, -1)
        total_keys = np.take_along_axis(total_keys, best, -1)
    return total_keys


def assign_buckets(
    hash_fn: Callable[[np.ndarray], np.ndarray], dimension: int
) -> Column:
    """Return a `buckets` column with all keys that `hash_fn` produces for the normalized `vector` column."""
    batch_size = BATCH_COMPONENTS // dimension + 1

    @F.arrow_udf("array<long>")
    def bucket_keys_udf(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        keys = np.concatenate(
            [hash_fn(to_normalized_matrix(batch, dimension)) for batch in batches]
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * keys[0].size, keys.ravel()
        )

    return bucket_keys_udf("vector").alias("buckets")
