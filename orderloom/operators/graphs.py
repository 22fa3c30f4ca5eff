"""Graph algorithms whose iteration count grows logarithmically with path length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import Lookup, find_hot_keys, look_up
from orderloom.sources.scratch import materialize, materialize_measured


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, identified by the minimum reachable node.

    The minimum node of each component is omitted from the result. Uses the alternating large-star and small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond".
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct(), "links")
    while True:
        # Large-star leaves `high` unchanged, so both joins can share one sample of the materialized edges.
        hot_keys = find_hot_keys(edges, ["low"], ["high"])
        # Large-star: connect each node's larger neighbors to its minimum neighbor.
        min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("smallest")
        )
        large_star_edges = look_up(
            edges.select("high", "low"),
            Lookup(min_neighbors, ["low"]),
            hot_keys=hot_keys,
        ).select(
            "high",
            F.coalesce("smallest", "low").alias("low"),
            F.col("smallest").isNotNull().alias("moved"),
        )
        # Small-star: connect each node and its other smaller neighbors to its minimum neighbor.
        min_neighbors = large_star_edges.groupBy("high").agg(
            F.min("low").alias("smallest")
        )
        is_rewired = F.col("low") != F.col("smallest")
        small_star_edges = (
            look_up(
                large_star_edges,
                Lookup(min_neighbors, ["high"], "inner"),
                hot_keys=hot_keys,
            )
            .groupBy(
                F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("node"),
                "smallest",
            )
            .agg(F.bool_or(F.col("moved") | is_rewired))
            .toDF("high", "low", "moved")
        )
        edges, metrics = materialize_measured(
            small_star_edges, "links", moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def subtree_totals(
    nodes: DataFrame, node_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Replace each node's `measures` with their sums over the node and all of its descendants.

    A node with a null or unknown parent is a root. Every node on a cycle gets the total of all nodes that reach the
    cycle, each counted once. Uses pointer jumping to avoid building the transitive closure: in each iteration, a node
    propagates its sums to the ancestor it points to, then doubles its jump distance.
    """
    dtypes = dict(nodes.dtypes)
    output_cols = [column for column in nodes.columns if column != parent_col]
    original_measures = {f"_own_{measure}": F.col(measure) for measure in measures}
    state = materialize(
        nodes.withColumns({**original_measures, "_least": F.col(node_col)}), "subtrees"
    )
    state_cols = state.columns
    prev_reached_count = None
    while True:
        incoming_sums = state.groupBy(F.col(parent_col).alias(node_col)).agg(
            F.struct(*map(_sum_column, measures)).alias("_handed")
        )
        ancestors = state.select(
            F.col(node_col).alias(parent_col),
            F.col(parent_col).alias("_next"),
            F.col("_least").alias("_cycle"),
        )
        next_state = look_up(
            state.select(*state_cols),
            Lookup(incoming_sums, [node_col]),
            Lookup(ancestors, [parent_col]),
        ).withColumns(
            {
                **{
                    m: (F.col(m) + F.zeroifnull(f"_handed.{m}").cast(dtypes[m])).cast(
                        dtypes[m]
                    )
                    for m in measures
                },
                parent_col: F.col("_next"),
                "_least": F.least("_least", "_cycle"),
                "_reached": F.col("_handed").isNotNull(),
                "_unsettled": F.col("_handed").isNotNull()
                & (F.col("_cycle") != F.col("_least")),
            }
        )
        state, metrics = materialize_measured(
            next_state.drop("_handed", "_next"),
            "subtrees",
            reached=F.count_if("_reached"),
            unsettled=F.count_if("_unsettled"),
        )
        if not metrics["reached"]:
            return state.select(*output_cols)
        # Once the reached count stops decreasing, those nodes lie on cycles, each identified by its minimum node.
        if metrics["reached"] == prev_reached_count and not metrics["unsettled"]:
            return _with_cycle_totals(
                state, {measure: dtypes[measure] for measure in measures}
            ).select(*output_cols)
        prev_reached_count = metrics["reached"]


def _sum_column(column: str) -> Column:
    return F.sum(column).alias(column)


def _with_cycle_totals(state: DataFrame, dtypes: dict[str, str]) -> DataFrame:
    totals = state.groupBy("_cycle").agg(
        F.struct(*(_sum_column(f"_own_{measure}") for measure in dtypes)).alias(
            "_whole"
        )
    )
    return look_up(state, Lookup(totals, ["_cycle"])).withColumns(
        {
            measure: F.when(
                F.col("_reached"), F.col(f"_whole._own_{measure}").cast(dtype)
            ).otherwise(F.col(measure))
            for measure, dtype in dtypes.items()
        }
    )
