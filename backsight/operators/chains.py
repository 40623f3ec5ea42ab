"""Order simultaneous changes by chaining each new value to the change with the matching old value.

A chain starts at the lowest-id unvisited change that has no unvisited predecessor or, if there is
none, at the lowest unvisited id. It continues with the lowest-id unvisited change whose old value
equals the current new value. Nulls never match.

The traversal is sequential, so each tie group is processed in a single task. Large groups are reduced
first: unlinked changes bypass the traversal, and runs of identical changes are run-length encoded.
Spark then expands the runs and assigns each change its position.
"""

import heapq
import sys
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backsight.functions.columns import is_distinct_from
from backsight.operators.joins import join_null_safe, union_all
from backsight.operators.ordered import SLICE_COLUMN, OrderedGroups
from backsight.operators.partitioning import repartition_by_keys
from backsight.sources.scratch import stage

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leave the first changes of a run uncompressed: chains often start there, which requires their ids.
MAX_UNCOMPRESSED_CHANGES = 64
_MAX_TURN = 2**63 - 1
_BLOCK_ROWS = 10_000


class ChangeRun(NamedTuple):
    """Identical changes that are consecutive among those with the same old value. `id` is the first change's id."""

    id: int
    old: int | None
    new: int | None
    size: int


class VisitRange(NamedTuple):
    """Visits to `changes` changes of run index `run`, from offset `nth`, starting at `step` and `stride` steps apart.

    `turn` is the sort key: the highest id that has started a chain so far, or `_MAX_TURN` after a cycle.
    A stride of 0 means each change forms its own chain, sorted by the greater of `turn` and its id.
    """

    run: int
    nth: int
    changes: int
    step: int
    stride: int
    chain: int
    starts_chain: int
    turn: int


def order_by_chain(
    changes: DataFrame,
    tie: Sequence[str],
    single_changes: int = MAX_UNCOMPRESSED_CHANGES,
) -> DataFrame:
    """Return the `visit_no` and `chain_no` of every change that shares its `tie` columns with another.

    `changes` must have a unique `id`, an `old_value` and a `new_value`. Values are compared by a 64-bit hash.
    """

    def hash_value(side: str) -> Column:
        return F.when(F.isnotnull(f"{side}_value"), F.xxhash64(f"{side}_value")).alias(
            side
        )

    hashed = changes.select(
        *tie,
        "id",
        hash_value("old"),
        hash_value("new"),
        F.lit(1).cast("long").alias("size"),
    )
    tie_groups = (
        OrderedGroups.of(hashed, tie, ["id"])
        .overall("tied", F.count("*"))
        .where(F.col("tied") > 1)
    )
    tie_groups = tie_groups.overall("lowest", F.min("id"))
    ordered = [
        _walk(tie_groups.ordinary, tie, ["id"]).withColumnsRenamed(
            {"step": "visit_no", "chain": "chain_no"}
        )
    ]
    if tie_groups.crowded is not None:
        ordered.append(_order_large_ties(tie_groups.crowded, tie, single_changes))
    return union_all(df.select("id", *tie, "visit_no", "chain_no") for df in ordered)


def traverse_chains(runs: Sequence[ChangeRun]) -> list[VisitRange] | None:
    """Return the visits for a tie group's id-sorted runs, or None if the order depends on an id inside a run."""
    traversal = _ChainTraversal(runs)
    has_deferred = False
    for min_index in range(len(runs)):
        while traversal.heads or traversal.left[min_index]:
            in_cycle = not traversal.heads
            start = min_index if in_cycle else heapq.heappop(traversal.heads)
            run = runs[start]
            remaining = traversal.left[start]
            if not remaining:
                continue
            if not in_cycle and run.size > 1 and traversal.run_from(run.new) is None:
                traversal.visit(
                    start, remaining, traversal.steps, stride=0, starts_chain=True
                )
                has_deferred |= run.id < traversal.turn
            elif (
                remaining < run.size
                or has_deferred
                and not in_cycle
                and run.id < traversal.turn
            ):
                return None
            else:
                traversal.follow(
                    start, _MAX_TURN if in_cycle else max(traversal.turn, run.id)
                )
                has_deferred = False
    return traversal.visits


class _ChainTraversal:
    """Traversal state for one tie group. `heads` is a heap of the indexes of runs with no unvisited predecessor."""

    def __init__(self, runs: Sequence[ChangeRun]):
        self.runs = runs
        self.left = [run.size for run in runs]
        self.steps = 0
        self.chains = 0
        self.turn = runs[0].id
        self.visits: list[VisitRange] = []
        self._leading_to = Counter()
        self._starting_from = defaultdict(deque)
        for run_index, run in enumerate(runs):
            if run.new is not None:
                self._leading_to[run.new] += run.size
            if run.old is not None:
                self._starting_from[run.old].append(run_index)
        self.heads = list(filter(self._is_head, range(len(runs))))

    def run_from(self, value: int | None) -> int | None:
        """Return the index of the first run with unvisited changes whose old value is `value`, if any."""
        candidates = self._starting_from[value]
        while candidates and not self.left[candidates[0]]:
            candidates.popleft()
        return candidates[0] if candidates else None

    def visit(
        self,
        run_index: int,
        count: int,
        step: int,
        stride: int,
        starts_chain: bool = False,
    ) -> None:
        """Mark the next `count` changes of a run as visited."""
        offset = self.runs[run_index].size - self.left[run_index]
        self.visits.append(
            VisitRange(
                run_index,
                offset,
                count,
                step,
                stride,
                self.chains,
                int(starts_chain),
                self.turn,
            )
        )
        self.left[run_index] -= count
        self._leading_to[self.runs[run_index].new] -= count

    def follow(self, start: int, turn: int) -> None:
        """Traverse one chain, batching repetitions of a cycle whose runs all have changes remaining."""
        self.chains, self.turn = self.chains + 1, turn
        run_index = start
        first_step = self.steps + 1
        path = {}
        while run_index is not None:
            if run_index in path:
                self._repeat(list(path)[path[run_index] :])
                path = {}
            path[run_index] = len(path)
            self.steps += 1
            self.visit(run_index, 1, self.steps, 1, self.steps == first_step)
            if not self.left[run_index]:
                path = {}
            value = self.runs[run_index].new
            if 0 <= self._leading_to[value] <= 1:
                for new_head in filter(self._is_head, self._starting_from[value]):
                    heapq.heappush(self.heads, new_head)
            run_index = self.run_from(value)
        if self._is_head(start):
            heapq.heappush(self.heads, start)

    def _repeat(self, cycle: list[int]) -> None:
        if repetitions := min(self.left[run_index] for run_index in cycle) - 1:
            for step, run_index in enumerate(cycle, self.steps + 1):
                self.visit(run_index, repetitions, step, len(cycle))
            self.steps += repetitions * len(cycle)

    def _is_head(self, run_index: int) -> bool:
        run = self.runs[run_index]
        return self.left[run_index] > 0 and self._leading_to[run.old] <= (
            run.old == run.new
        )


def _walk(runs: DataFrame, tie: Sequence[str], carried: Sequence[str]) -> DataFrame:
    """Return each tie group's `VisitRange` rows, with the `carried` columns of their run.

    A group whose order can't be resolved produces a single row with `changes` set to 0.
    """
    passthrough_cols = [*tie, *carried]
    visit_cols = VisitRange._fields[1:]

    def traverse_groups(table: pa.Table) -> list[pa.RecordBatch]:
        runs = list(
            map(ChangeRun, *(table[name].to_pylist() for name in ChangeRun._fields))
        )
        group_starts = np.flatnonzero(np.diff(table["lowest"].to_numpy())) + 1
        visits = []
        for start, stop in pairwise([0, *group_starts, len(runs)]):
            visits.append(
                np.array(
                    traverse_chains(runs[start:stop])
                    or [[0] * len(VisitRange._fields)],
                    np.int64,
                )
            )
            visits[-1][:, 0] += start
        run_indexes, *columns = np.concatenate(visits).T
        return pa.table(
            [*table.select(passthrough_cols).take(run_indexes).columns, *columns],
            [*passthrough_cols, *visit_cols],
        ).to_batches()

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            group_ids = batch["lowest"].to_numpy()
            last_group_start = np.argmax(group_ids == group_ids[-1])
            if last_group_start:
                yield from traverse_groups(
                    pa.Table.from_batches([*pending_batches, batch[:last_group_start]])
                )
                pending_batches = []
            pending_batches.append(batch[last_group_start:])
        if pending_batches:
            yield from traverse_groups(pa.Table.from_batches(pending_batches))

    schema = runs.select(
        *passthrough_cols, *(F.col("id").alias(name) for name in visit_cols)
    ).schema
    sorted_runs = runs.repartition(*tie).sortWithinPartitions(*tie, "id")
    return sorted_runs.select(
        *dict.fromkeys([*passthrough_cols, *ChangeRun._fields]), "lowest"
    ).mapInArrow(traverse_partition, schema)


def _order_large_ties(
    df: DataFrame, tie: Sequence[str], single_changes: int
) -> DataFrame:
    """Order large tie groups, traversing only the changes whose old or new value is a junction.

    A junction occurs as both an old and a new value in the group. Every other change forms its own
    chain, sorted by id, and is merged with the traversed chains by distributed row numbering.
    """
    junctions = _find_junctions(df, tie)
    slice_keys = [*tie, SLICE_COLUMN]
    for side in ("old", "new"):
        link_flags = junctions.selectExpr(
            *slice_keys, f"value AS {side}", f"true AS {side}_links"
        )
        df = df.join(link_flags, [*slice_keys, side], "left")
    is_linked = F.coalesce("old_links", "new_links", F.lit(False)).alias("linked")
    df = stage(df.select(*tie, *ChangeRun._fields, "lowest", is_linked), "large-ties")
    unlinked = df.where("NOT linked").selectExpr(
        *tie, "id", "1L AS starts_chain", "id AS turn"
    )
    traversed = _traverse_runs(df.where("linked"), tie, single_changes)
    combined = stage(union_all([unlinked, traversed]), "tie-turns")
    tie_groups = OrderedGroups.of(combined, tie, ["turn", "step", "waits", "id"])
    return (
        tie_groups.number("visit_no")
        .running_sum("chain_no", F.col("starts_chain"))
        .rows
    )


def _find_junctions(df: DataFrame, tie: Sequence[str]) -> DataFrame:
    """Return each junction `value` once per slice containing it, to avoid a hot key when joining back."""
    value_window = Window.partitionBy(*tie, "value")
    return (
        df.selectExpr(
            *tie, SLICE_COLUMN, "stack(2, old, true, new, false) AS (value, is_old)"
        )
        .groupBy(*tie, SLICE_COLUMN, "value")
        .agg(
            F.bool_or("is_old").alias("is_left"),
            F.bool_or(~F.col("is_old")).alias("is_reached"),
        )
        .withColumn(
            "is_junction",
            F.bool_or("is_left").over(value_window)
            & F.bool_or("is_reached").over(value_window),
        )
        .where("is_junction")
    )


def _traverse_runs(df: DataFrame, tie: Sequence[str], single_changes: int) -> DataFrame:
    """Compute each change's `turn` and `step` from its position (`place`) among changes with the same old value."""
    by_old_value = (
        OrderedGroups.of(df, [*tie, "old"], ["id"])
        .shift(earlier_new=("new", -1))
        .number("place")
    )
    is_run_start = (F.col("place") == 1) | is_distinct_from("new", "earlier_new")
    numbered = stage(
        by_old_value.running_max(
            "run_place", F.when(is_run_start, F.col("place"))
        ).rows,
        "tie-places",
    )
    start_position = F.least("place", F.col("run_place") + single_changes).alias(
        "place"
    )
    by_run = numbered.groupBy(*tie, "lowest", "old", "new", start_position)
    runs = by_run.agg(F.min("id").alias("id"), F.count("*").alias("size"))
    visits = stage(_walk(runs, tie, ["old", "place"]), "visits")
    unresolved = visits.where("changes = 0")
    if not unresolved.isEmpty():
        visits = visits.where("changes > 0").union(
            _walk(numbered.join(unresolved, [*tie], "semi"), tie, ["old", "place"])
        )

    blocks = visits.withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), F.col("changes") - 1, F.lit(_BLOCK_ROWS))),
    )
    offset = F.explode(
        F.sequence("block", F.least(F.col("block") + _BLOCK_ROWS, "changes") - 1)
    )
    exploded = repartition_by_keys(blocks, *tie, "old", "place", "block").withColumn(
        "lap", offset
    )
    exploded = exploded.withColumns(
        {"place": F.expr("place + nth + lap"), "step": F.expr("step + lap * stride")}
    )
    turn_expr = "IF(stride = 0, greatest(turn, id), turn) AS turn"
    joined = join_null_safe(numbered, exploded, [*tie, "old", "place"])
    return joined.selectExpr(
        *tie, "id", "starts_chain", turn_expr, "step", "stride = 0 AS waits"
    )
