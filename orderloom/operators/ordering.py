"""Row numbering, running totals and rankings that avoid moving an entire table or group into a single partition."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import MONEY
from orderloom.operators.joins import is_broadcastable, sample_key_distribution
from orderloom.session import shuffle_partitions
from orderloom.sources.scratch import materialize, materialize_measured

SortKeys = Sequence[Column | str]

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID in the high bits.
_PARTITION_OFFSET_BITS = 33
# For small tables, this many partitions are counted during the write. Otherwise a separate pass is cheaper.
_OBSERVED_RANGES = 8


def estimate_range_bounds(df: DataFrame, sort_key: Column) -> list[int]:
    """Estimate from a sample the bounds that split the numeric `sort_key` into one range per shuffle partition.

    Returns no bounds if `df` is small, or if one value would fill a whole range, which only more sort keys can split.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    if num_partitions == 1 or is_broadcastable(df):
        return []
    probabilities = [index / num_partitions for index in range(num_partitions + 1)]
    quantiles = (
        sample_key_distribution(df)
        .agg(F.percentile_approx(sort_key, probabilities, 100 * num_partitions))
        .first()[0]
        or []
    )
    return quantiles[1:-1] if len(set(quantiles)) == len(quantiles) else []


def _range_partition_and_sort(
    df: DataFrame, order_by: SortKeys, bounds: Sequence[int]
) -> DataFrame:
    if not bounds:
        # Break ties by source partition ID so a large group of equal sort keys can be split across ranges.
        return df.withColumn("_origin", F.spark_partition_id()).orderBy(
            *order_by, "_origin"
        )
    splits = sorted({-math.inf, *map(float, bounds), math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_by[0], outputCol="_range"
    ).transform(df)
    return bucketed_df.repartitionById(
        len(splits) - 1, F.col("_range").cast("int")
    ).sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame,
    key_col: str,
    order_by: SortKeys,
    after: int = 0,
    columns: Sequence[str] | None = None,
    bounds: Sequence[int] = (),
) -> DataFrame:
    """Prepend a gapless sequential key to `columns` (default: all), starting at `after` + 1 in `order_by` order.

    Rows are range-partitioned and sorted. Each key is derived from the row's offset in its partition plus the row count
    of all preceding partitions. Materializing the offsets pins the sampled bounds, so executor loss cannot change keys.

    To sample those bounds, Spark recomputes the rows from their last shuffle. If the first sort key names a numeric
    column, passing `bounds` for it avoids that extra pass. The bounds affect partition balance, but never the keys.
    """
    columns = df.columns if columns is None else columns
    sorted_df = _range_partition_and_sort(df, order_by, bounds)
    partition_id = F.shiftright("_place", _PARTITION_OFFSET_BITS).cast("int")
    indexed_df = sorted_df.select(
        *columns, F.monotonically_increasing_id().alias("_place")
    )
    num_observed = _OBSERVED_RANGES if is_broadcastable(df) else 0
    count_exprs = {
        str(n): F.expr(f"count_if(shiftright(_place, {_PARTITION_OFFSET_BITS}) = {n})")
        for n in range(num_observed)
    }
    indexed_df, metrics = materialize_measured(
        indexed_df,
        key_col,
        plain=True,
        last_range=F.zeroifnull(F.max(partition_id)),
        **count_exprs,
    )
    partition_sizes = {int(index): metrics[index] for index in count_exprs}
    if metrics["last_range"] > num_observed:
        partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    start_keys = accumulate(
        (partition_sizes.get(index, 0) for index in range(metrics["last_range"])),
        initial=after + 1,
    )
    start_key = F.from_json(F.lit(str(list(start_keys))), "array<bigint>")[partition_id]
    return indexed_df.select(
        (start_key + F.col("_place") % (1 << _PARTITION_OFFSET_BITS)).alias(key_col),
        *columns,
    )


def leading_digits(text: Column, num_digits: int) -> Column:
    """Map a string to an order-preserving integer below 10 ** `num_digits` that distinguishes most numeric strings.

    The digit prefix is right-padded with nines if the next character sorts after all digits, and with zeros otherwise.
    """
    prefix = F.regexp_extract(text, rf"\A[0-9]{{0,{num_digits}}}", 0)
    pad_char = F.when(text >= F.concat(prefix, F.lit(":")), "9").otherwise("0")
    return F.rpad(prefix, num_digits, pad_char).cast("long")


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortKeys,
    position: str,
    sums: Mapping[str, str],
    earlier_maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-group row numbers (`position`), cumulative money `sums`, and `earlier_maxima` over preceding rows.

    Both mappings go from output column to input column. Rows are evenly range-partitioned, so a skewed group spans
    many partitions. Windows run within each partition and are combined with the group's totals from preceding ones.
    """
    maxima = earlier_maxima or {}
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, position)
    partition_keys = ["_slice", *group_by]

    totals = partitioned_df.groupBy(*partition_keys).agg(
        F.count("*").alias(position),
        *(F.sum(column).alias(name) for name, column in sums.items()),
        *(F.max(column).alias(name) for name, column in maxima.items()),
    )
    prefix_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = totals.select(
        F.struct(*partition_keys).alias("_piece"),
        *(F.sum(name).over(prefix_window).alias(name) for name in (position, *sums)),
        *(F.max(name).over(prefix_window).alias(name) for name in maxima),
    ).filter(F.col(position).isNotNull())

    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    joined_df = partitioned_df.join(
        F.broadcast(prefix_totals), F.struct(*partition_keys) == F.col("_piece"), "left"
    )
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    return joined_df.select(
        *df.columns,
        (F.row_number().over(local_window) + F.zeroifnull(position)).alias(position),
        *(
            (
                F.sum(column).over(cumulative_window).cast(MONEY)
                + F.zeroifnull(name).cast(MONEY)
            ).alias(name)
            for name, column in sums.items()
        ),
        *(
            F.greatest(F.max(column).over(preceding_window), name).alias(name)
            for name, column in maxima.items()
        ),
    )


def top_rows(df: DataFrame, n: int, order_by: SortKeys) -> DataFrame:
    """Return the top `n` rows with a 1-based `position`. Each task emits only its local top `n`."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_rows_per_group(
    df: DataFrame, n: int, group_by: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Return the top `n` rows per group with their `position`. Spark also applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)
