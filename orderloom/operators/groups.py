"""Per-group row and value selection that uses partial aggregation to reduce skewed groups before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ordering import top_rows_per_group


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the `occurrences` of each `value`, including null, per `table_name` and `column_name` of string tables."""
    unpivoted_df = union_all(
        table.unpivot([], table.columns, "column_name", "value").withColumn(
            "table_name", F.lit(name)
        )
        for name, table in tables.items()
    )
    return unpivoted_df.groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("occurrences")
    )


def nulls_last(*columns: str) -> Column:
    """Build a struct that sorts by `columns` with nulls last. Its `min` selects a group's first row in that order."""
    return F.struct(
        *(
            field
            for column in columns
            for field in (F.isnull(column).alias(f"no_{column}"), column)
        )
    )


def most_frequent(value: Column, occurrences: Column) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values, breaking ties by the smallest value."""
    return F.min(
        F.when(value.isNotNull(), F.struct(-occurrences, value.alias("value")))
    )["value"]


def group_mode(
    df: DataFrame, group_by: Sequence[str], value: Column, fallback: str = "mixed"
) -> DataFrame:
    """Return each group's `mode` (or `fallback` if all values are null), `mode_count` and `row_count`.

    Values are counted first, so no task holds all the distinct values of a group as Spark's `mode` would.
    """
    counts = df.groupBy(*group_by, value.alias("_value")).count()
    return counts.groupBy(*group_by).agg(
        F.coalesce(
            most_frequent(F.col("_value"), F.col("count")), F.lit(fallback)
        ).alias("mode"),
        F.max(F.when(F.isnull("_value"), 0).otherwise(F.col("count"))).alias(
            "mode_count"
        ),
        F.sum("count").alias("row_count"),
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample `sample_size` rows uniformly per stratum, adding a `weight` for the number of rows each one represents.

    Sampling uses a hash of the `strata` and `id_cols` columns, so it is deterministic regardless of row order.
    """
    sampled_df = top_rows_per_group(
        df, sample_size, strata, [F.xxhash64(F.lit(seed), *strata, *id_cols), *id_cols]
    )
    weights = df.groupBy(*strata).agg(
        F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    )
    return sampled_df.join(weights, list(strata)).select(*df.columns, "weight")
