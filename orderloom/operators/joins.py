"""Skew-aware lookup joins for data where one key, such as the house account, covers a large share of the rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from orderloom.session import shuffle_partitions
from orderloom.sources.scratch import materialize_measured

# Input bytes to sample per shuffle partition for hot key detection, subject to a minimum sampling fraction.
SAMPLE_BYTES_PER_PARTITION = 256 << 10
MIN_SAMPLE_FRACTION = 1e-4
# Key counts below this are indistinguishable from sampling noise.
MIN_SAMPLE_COUNT = 10
# A key is hot if it would fill more than this fraction of an average shuffle partition.
HOT_KEY_PARTITION_FRACTION = 0.25
# Prefiltering a lookup table is only worthwhile if it is at least this many times larger than the left side.
MIN_PREFILTER_RATIO = 10
# Maximum measured size of a batch's keys for broadcasting, and the per-key overhead included in that size.
MAX_BATCH_KEY_BYTES = 128 << 20
BYTES_PER_KEY = 48
# Maximum input size per shuffle partition for using a shuffle hash join on a table with unique keys.
MAX_HASHED_BYTES_PER_PARTITION = 4 << 20

# Join columns -> number of salt buckets -> hashes of the hot keys that need that many buckets.
HotKeys = dict[tuple[str, ...], dict[int, list[int]]]


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table to equi-join using the `on` columns. `how` is "left", "inner", "left_semi" or "left_anti".

    Disable `may_broadcast` if the table has about as many rows as the left side. Enable `unique` if it has one row
    per key: its partitions are then balanced, and if they fit in memory a shuffle hash join avoids sorting either side.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    may_broadcast: bool = True
    unique: bool = False


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(plan.stats().sizeInBytes())


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of `rows`. Sources of unknown size, such as databases, count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether `rows` fits within the session's broadcast threshold, based on its input file sizes.

    The optimizer's estimate accounts for column pruning but multiplies the sizes of both sides of a join, so the sum
    of the input sizes is checked first.
    """
    threshold = _get_broadcast_threshold(rows)
    return threshold > 0 and (
        _estimate_input_bytes(rows) <= threshold
        or _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold
    )


def _hint_shuffle_hash_if_fits(lookup: Lookup) -> DataFrame:
    max_bytes = (
        shuffle_partitions(lookup.table.sparkSession) * MAX_HASHED_BYTES_PER_PARTITION
    )
    return (
        lookup.table.hint("shuffle_hash")
        if lookup.unique and _estimate_input_bytes(lookup.table) <= max_bytes
        else lookup.table
    )


def look_up(
    rows: DataFrame, *lookups: Lookup, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join `rows` to each lookup table in order. The join strategy affects only the plan, never the result.

    * Small lookup tables are broadcast to avoid shuffling `rows`.
    * If `rows` is small and the table is much larger, a broadcast semi-join prefilters the table before the shuffle.
    * Otherwise both sides are shuffled. Unless `rows` is small, hot keys are detected by sampling and salted across
      several partitions, with the matching lookup rows replicated for each salt.

    Every `on` column must exist in `rows`, and neither side may be much larger than its input sources.
    To avoid resampling the same rows across joins, pass the same `hot_keys` dictionary to each call.
    """
    small_lookups = [lookup for lookup in lookups if is_broadcastable(lookup.table)]
    shuffle_lookups = [
        lookup
        for lookup in lookups
        if not (lookup.may_broadcast and lookup in small_lookups)
    ]
    left_bytes = _estimate_input_bytes(rows)
    is_left_small = left_bytes <= _get_broadcast_threshold(rows)
    hot_keys = {} if hot_keys is None else hot_keys
    if not is_left_small and (
        unsampled_keys := [
            lookup.on for lookup in shuffle_lookups if tuple(lookup.on) not in hot_keys
        ]
    ):
        hot_keys.update(find_hot_keys(rows, *unsampled_keys))
    skewed_lookups = {
        lookup: keys
        for lookup in shuffle_lookups
        if (keys := hot_keys.get(tuple(lookup.on)))
    }

    joined_df = rows.withColumn("_lot", _lot(rows)) if skewed_lookups else rows
    for lookup in lookups:
        table, on = lookup.table, list(lookup.on)
        if lookup in small_lookups:
            table = (
                F.broadcast(table)
                if lookup.may_broadcast
                else table.hint("shuffle_hash")
            )
        elif (
            is_left_small
            and _estimate_input_bytes(table) >= MIN_PREFILTER_RATIO * left_bytes
        ):
            table = table.join(
                F.broadcast(rows.select(*on).distinct()), on, "left_semi"
            )
        else:
            table = _hint_shuffle_hash_if_fits(lookup)
        joined_df = (
            _salted_join(joined_df, lookup, skewed_lookups[lookup])
            if lookup in skewed_lookups
            else joined_df.join(table, on, lookup.how)
        )
    return joined_df.drop("_lot") if skewed_lookups else joined_df


def build_key_prefilter(
    batch: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the rows whose `on` keys appear in `batch`.

    A range predicate on the first key column is pushed down to the scan, which enables file skipping if the table is
    sorted by that column. The batch keys are broadcast if their measured size is within `MAX_BATCH_KEY_BYTES`, which
    avoids shuffling the table. Otherwise, the rows within the range are shuffled.
    """
    key_bytes = F.zeroifnull(
        F.sum(F.octet_length(F.concat_ws("", *on)) + BYTES_PER_KEY)
    )
    keys = batch.select(*on).distinct()
    keys, metrics = materialize_measured(
        keys, "keys", size=key_bytes, low=F.min(on[0]), high=F.max(on[0])
    )
    keys = F.broadcast(keys) if metrics["size"] <= MAX_BATCH_KEY_BYTES else keys
    in_range = F.col(on[0]).between(metrics["low"], metrics["high"])
    return (
        lambda table: table.filter(in_range)
        .join(keys, list(on), "left_semi")
        .select(*table.columns)
    )


def look_up_batch(batch: DataFrame, *lookups: Lookup) -> DataFrame:
    """Run `look_up` on a materialized batch, prefiltering large lookup tables to the batch keys before the shuffle."""
    prefiltered_lookups = (
        (
            lookup
            if is_broadcastable(lookup.table)
            else replace(
                lookup, table=build_key_prefilter(batch, lookup.on)(lookup.table)
            )
        )
        for lookup in lookups
    )
    return look_up(batch, *prefiltered_lookups)


def _key_hash(on: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(column).cast("string") for column in on))


def sample_key_distribution(rows: DataFrame) -> DataFrame:
    """Sample enough rows to estimate the key distribution across shuffle partitions."""
    target_bytes = shuffle_partitions(rows.sparkSession) * SAMPLE_BYTES_PER_PARTITION
    return rows.sample(
        max(
            target_bytes / max(_estimate_input_bytes(rows), target_bytes),
            MIN_SAMPLE_FRACTION,
        ),
        seed=0,
    )


def find_hot_keys(rows: DataFrame, *join_keys: Sequence[str]) -> HotKeys:
    """Detect hot keys for each list of join columns, in the format `look_up` expects. Small inputs yield none.

    All joins share one sampling pass. Only a few keys per shuffle partition can be hot, which bounds the result size.
    """
    hot_keys: HotKeys = {tuple(on): {} for on in join_keys}
    if _estimate_input_bytes(rows) <= _get_broadcast_threshold(rows):
        return hot_keys
    num_partitions = shuffle_partitions(rows.sparkSession)
    hashes = F.posexplode(F.array(*map(_key_hash, hot_keys))).alias("lookup", "key")
    counts = (
        sample_key_distribution(rows).select(hashes).groupBy("lookup", "key").count()
    )
    threshold_fraction = HOT_KEY_PARTITION_FRACTION / num_partitions / len(hot_keys)
    count_threshold = counts.agg(
        F.greatest(F.sum("count") * threshold_fraction, F.lit(MIN_SAMPLE_COUNT))
    ).scalar()
    load_factors = counts.select(
        "lookup", "key", (F.col("count") / count_threshold).alias("load")
    )
    hot_keys_by_join = list(hot_keys.values())
    for index, key_hash, load_factor in load_factors.filter(
        F.col("load") > 1
    ).collect():
        hot_keys_by_join[index].setdefault(
            2 ** math.ceil(math.log2(2 * load_factor)), []
        ).append(key_hash)
    return hot_keys


def _is_hashable(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_hashable(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _is_hashable(dtype.elementType)
    return not isinstance(dtype, MapType | VariantType)


def _lot(rows: DataFrame) -> Column:
    """Return a row hash for salting, skipping columns that contain maps or variants, which Spark cannot hash."""
    hashable_cols = (
        field.name for field in rows.schema if _is_hashable(field.dataType)
    )
    # The partition ID spreads out duplicate rows and, unlike a random number, is stable across task retries.
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def _salted_join(
    rows: DataFrame, lookup: Lookup, keys_by_salt_count: dict[int, list[int]]
) -> DataFrame:
    key_hash = _key_hash(lookup.on)
    num_salts = F.coalesce(
        *(
            F.when(key_hash.isin(keys), count)
            for count, keys in keys_by_salt_count.items()
        ),
        F.lit(1),
    )
    salted_df = rows.withColumn("_salt", F.pmod("_lot", num_salts).cast("int"))
    replicated_df = _hint_shuffle_hash_if_fits(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*lookup.on, "_salt"], lookup.how).drop(
        "_salt"
    )
