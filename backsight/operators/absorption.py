"""Absorption probabilities for Markov chains defined by weighted transitions, with one chain per group.

The chains are solved exactly by state elimination. Each iteration hashes the remaining states into
blocks. When an edge connects two blocks, one of its states is deferred so that the blocks stay
independent. A task computes each block's exit probabilities, and joins then replace every edge into the
block with the edges out of it. No subtraction is involved, so high-weight cycles don't lose precision.

The iteration count depends only on the graph structure, never on the weights: one if a chain fits in a
single block, logarithmic for a sparse chain, and about one per block for a dense one.
"""

import sys
from collections.abc import Mapping
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backsight.functions.columns import sum_if
from backsight.operators.joins import prepare_for_skew_join, union_all
from backsight.sources.scratch import stage

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BLOCK_STATES = 512
_FROM = ["chain", "state"]
_TO = ["chain", "next_state"]


def absorption_probabilities(
    edges_df: DataFrame,
    group_col: str,
    absorbing_states: Mapping[str, str],
    block_states: int = MAX_BLOCK_STATES,
) -> DataFrame:
    """Return `out_weight` and the absorption probabilities for each group and non-absorbing `state`.

    `edges_df` has one row per group, `state` and `next_state`, with a `weight`. `absorbing_states` maps
    output column names to absorbing states. Any state without outgoing edges is also absorbing.
    """
    # Wrap the group in a struct to make the join key null-safe.
    keyed_df = edges_df.select(
        F.struct(group_col).alias("chain"), "state", "next_state", "weight"
    )
    initial_df = stage(
        keyed_df.where(~F.col("state").isin(*absorbing_states.values())), "moves"
    )
    edges_df = initial_df.withColumns(
        {"weight": F.col("weight").cast("double"), "solved": F.lit(False)}
    )
    for iteration in count():
        if edges_df.where("NOT solved").isEmpty():
            break
        blocks_df = stage(
            _find_independent_blocks(
                edges_df.where("NOT solved"), block_states, iteration
            ),
            "blocks",
        )
        edges_df = stage(_eliminate_states(edges_df, blocks_df), "moves")

    prob_cols = [
        F.least(sum_if(F.col("next_state") == state, "chance"), F.lit(1.0)).alias(name)
        for name, state in absorbing_states.items()
    ]
    combined_df = union_all(
        [initial_df, edges_df.withColumnRenamed("weight", "chance")]
    )
    return combined_df.groupBy(f"chain.{group_col}", "state").agg(
        F.sum("weight").alias("out_weight"), *prob_cols
    )


def _find_independent_blocks(
    edges_df: DataFrame, block_states: int, seed: int
) -> DataFrame:
    """Select states and assign each a `block`, such that no edge connects two different blocks."""
    endpoints_df = edges_df.selectExpr(
        "chain", "stack(2, state, true, next_state, false) AS (state, is_left)"
    )
    states_df = endpoints_df.groupBy(*_FROM).agg(
        F.count("*").alias("links"), F.bool_or("is_left").alias("is_left")
    )
    states_df = stage(states_df.where("is_left"), "states")
    block = F.pmod(
        F.xxhash64(F.lit(seed), "state"), F.ceil(F.col("count") / block_states)
    )
    # Defer high-degree states, because eliminating one would connect all its neighbours to each other.
    rank = F.struct(F.floor(F.log(8.0, "links")).alias("busy"), block.alias("block"))
    ranked_df = states_df.join(
        prepare_for_skew_join(states_df.groupBy("chain").count()), "chain"
    ).select(*_FROM, rank.alias("rank"))
    deferred_df = (
        edges_df.join(ranked_df, _FROM)
        .join(ranked_df.toDF(*_TO, "next_rank"), _TO)
        .where("rank.block != next_rank.block")
        .selectExpr("chain", "IF(rank > next_rank, state, next_state) AS state")
    )
    return ranked_df.join(deferred_df.distinct(), _FROM, "left_anti").select(
        *_FROM, "rank.block"
    )


def _eliminate_states(edges_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return equivalent edges with none leading into `blocks_df`. The weights of `solved` states are probabilities."""
    tagged_df = stage(
        edges_df.join(blocks_df, _FROM, "left").join(
            blocks_df.toDF(*_TO, "next_block"), _TO, "left"
        ),
        "moves",
    )
    block_edges_df = tagged_df.where("block IS NOT NULL")
    other_edges_df = tagged_df.where("block IS NULL")
    ends_in_block = F.isnotnull("next_block")
    total_weight = F.sum("weight").alias("weight")

    # Aggregate edges leaving the block into one per state, so a task's input is at most quadratic in block size.
    collapsed_df = block_edges_df.groupBy(
        "block", *_FROM, F.when(ends_in_block, F.col("next_state")).alias("next_state")
    ).agg(total_weight)
    schema = collapsed_df.selectExpr(*_FROM, "state AS door", "weight AS factor").schema
    exit_factors_df = collapsed_df.groupBy("chain", "block").applyInPandas(
        _exit_probabilities, schema
    )
    outbound_df = block_edges_df.where(~ends_in_block).selectExpr(
        "chain", "state AS door", "next_state", "weight"
    )
    exits = exit_factors_df.join(outbound_df, ["chain", "door"], "left").groupBy(
        *_FROM, "next_state"
    )
    exits = stage(
        exits.agg(F.expr("sum(factor * coalesce(weight, 1)) AS weight")), "exits"
    )

    inbound_df = other_edges_df.where(ends_in_block).join(
        exits.toDF(*_TO, "beyond", "chance"), _TO
    )
    rerouted_df = inbound_df.selectExpr(
        *_FROM, "beyond AS next_state", "weight * chance AS weight", "solved"
    )
    remaining_df = union_all([other_edges_df.where(~ends_in_block), rerouted_df]).where(
        "NOT state <=> next_state"
    )
    merged_df = remaining_df.groupBy(*_FROM, "next_state", "solved").agg(total_weight)
    return merged_df.unionByName(exits.withColumn("solved", F.lit(True)))


def _exit_probabilities(block: pd.DataFrame) -> pd.DataFrame:
    """Compute each state's probability of leaving the block through each exit state (`door`).

    Probabilities are divided by the exit state's outbound weight. A null `door` means the walk never leaves.
    """
    states = pd.Index(sorted(set(block["state"])))
    n_states = len(states)
    rows = states.get_indexer(block["state"])
    targets = states.get_indexer(block["next_state"])
    # Transition matrix: one column per state, one per exit state, and one for never leaving the block.
    matrix = np.zeros((n_states, 2 * n_states + 1))
    matrix[rows, np.where(targets < 0, n_states + rows, targets)] = block["weight"]
    exit_weights = np.append(matrix[:, n_states:-1].diagonal(), 1.0)
    for state, row in enumerate(matrix):
        row[state] = 0
        row[-1] += not row.any()
        row /= row.sum()
        predecessors = np.flatnonzero(matrix[:, state])
        matrix[predecessors] += np.outer(matrix[predecessors, state], row)
        matrix[:, state] = 0
    rows, exits = np.nonzero(matrix[:, n_states:])
    names = np.array([*states, None], object)
    result = {
        "state": names[rows],
        "door": names[exits],
        "factor": matrix[rows, n_states + exits] / exit_weights[exits],
    }
    return pd.DataFrame({"chain": [block["chain"].iloc[0]] * len(rows), **result})
