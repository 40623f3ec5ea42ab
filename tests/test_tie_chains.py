"""Test the ordering of changes with tied timestamps against a brute-force reference implementation."""

from collections import defaultdict
from itertools import groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backsight.operators import chains
from backsight.operators.chains import ChangeRun, traverse_chains, order_by_chain
from backsight.operators.ordered import DEFAULT_SLICE_ROWS, SLICE_ROWS_SETTING
from backsight.plans.quality.change_log import tie_chain_order
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_rows, spark_settings

VALUES = st.sampled_from([None, "", "a", "b", "c", "d"])


def brute_force_chains(changes):
    """Return the chains of change IDs for changes given as {id: (old value, new value)}."""
    unvisited, id_chains = sorted(changes), []

    def links_to(from_id, to_id):
        return (
            from_id != to_id
            and changes[from_id][1] is not None
            and changes[from_id][1] == changes[to_id][0]
        )

    while unvisited:
        heads = [
            change_id
            for change_id in unvisited
            if not any(links_to(other_id, change_id) for other_id in unvisited)
        ]
        candidates, chain = heads or unvisited, []
        while candidates:
            chain.append(candidates[0])
            unvisited.remove(chain[-1])
            candidates = [
                change_id for change_id in unvisited if links_to(chain[-1], change_id)
            ]
        id_chains.append(chain)
    return id_chains


def walked_chains(changes, ids_by_run):
    """Return the chains found by `traverse_chains`, given each run's change IDs, or None if it needs more IDs."""
    visits = traverse_chains(
        [ChangeRun(ids[0], *changes[ids[0]], len(ids)) for ids in ids_by_run]
    )
    if visits is None:
        return None
    positions = [
        (
            visit.turn if visit.stride else max(visit.turn, change_id),
            visit.step + offset * visit.stride,
            not visit.stride,
            change_id,
            visit,
        )
        for visit in visits
        for offset, change_id in enumerate(
            ids_by_run[visit.run][visit.nth :][: visit.changes]
        )
    ]
    id_chains = []
    for *_, change_id, visit in sorted(positions):
        id_chains += [[]] * visit.starts_chain
        id_chains[-1].append(change_id)
    return id_chains


@given(st.lists(st.tuples(VALUES, VALUES), min_size=1, max_size=14))
@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
def test_traversal_matches_brute_force(changes):
    singleton_runs = [[change_id] for change_id in range(len(changes))]
    assert walked_chains(changes, singleton_runs) == brute_force_chains(
        dict(enumerate(changes))
    )


def repetitive_changes(seed):
    rng = Random(seed)
    transitions = [
        tuple(rng.choices([None, *"abcd"], k=2)) for _ in range(rng.randint(1, 6))
    ]
    return rng.choices(
        transitions, [rng.choice([1, 8]) for _ in transitions], k=rng.randint(2, 24)
    )


def test_run_length_encoded_traversal_matches_brute_force_when_resolved():
    resolved_count = 0
    for changes in map(repetitive_changes, range(6000)):
        sorted_ids = sorted(
            range(len(changes)), key=lambda change_id: changes[change_id][0] or ""
        )
        actual = walked_chains(
            changes,
            sorted(list(run) for _, run in groupby(sorted_ids, changes.__getitem__)),
        )
        assert actual in (None, brute_force_chains(dict(enumerate(changes)))), changes
        resolved_count += actual is not None
    assert resolved_count > 3000


def test_large_tie_groups_of_repeated_changes_match_brute_force(spark):
    repeated = [("a", "b")] * 20 + [("b", "c")]
    alternating = [("a", "b"), ("b", "a")] * 12 + [("a", "b")] * 5
    rows, expected = [], []
    for tie_id, changes in enumerate(
        [
            repeated,
            alternating,
            [*repeated, ("z", "a")],
            *map(repetitive_changes, range(80)),
        ]
    ):
        changes_by_id = dict(enumerate(changes, len(rows)))
        rows += [
            (change_id, tie_id, *change) for change_id, change in changes_by_id.items()
        ]
        visits = [
            (change_id, chain_no)
            for chain_no, chain in enumerate(brute_force_chains(changes_by_id), 1)
            for change_id in chain
        ]
        expected += [
            (change_id, tie_id, visit_no, chain_no)
            for visit_no, (change_id, chain_no) in enumerate(visits, 1)
        ]
    changes = spark.createDataFrame(
        rows, "id bigint, tie int, old_value string, new_value string"
    )
    with spark_settings(spark, {SLICE_ROWS_SETTING: "3"}):
        assert collect_sorted_rows(
            order_by_chain(changes, ["tie"], single_changes=1)
        ) == sorted(expected)


def test_repeated_and_alternating_changes_are_compressed_before_traversal(
    spark, monkeypatch
):
    size = 200_000
    original_walk = chains._walk
    walk_inputs = []
    monkeypatch.setattr(
        chains,
        "_walk",
        lambda runs_df, *args: walk_inputs.append(runs_df)
        or original_walk(runs_df, *args),
    )
    repeated_df = spark.range(size + 1).selectExpr(
        "id", "0", f"IF(id = {size}, 'b', 'a')", f"IF(id = {size}, 'c', 'b')"
    )
    alternating_df = spark.range(-size, 0).selectExpr(
        "id", "1", "string(id % 2)", "string((id - 1) % 2)"
    )
    result_df = order_by_chain(
        repeated_df.union(alternating_df).toDF("id", "tie", "old_value", "new_value"),
        ["tie"],
    )
    sorted_result = result_df.toArrow().sort_by("id")
    assert sorted_result["visit_no"].to_pylist() == [
        *range(1, size + 1),
        1,
        *range(3, size + 2),
        2,
    ]
    assert sorted_result["chain_no"].to_pylist() == [
        *[1] * size,
        *range(1, size + 1),
        1,
    ]
    assert sum(runs_df.count() for runs_df in walk_inputs) < 200


@pytest.mark.parametrize("slice_rows", [DEFAULT_SLICE_ROWS, 1])
def test_orders_every_tie_group_in_change_log(spark, awkward_dir, slice_rows):
    tie_groups = defaultdict(dict)
    for row in generate_edge_case_tables(seed=1)["field_history"]:
        tie_groups[row["opportunity_id"], row["field"], row["createddate"]][
            row["id"]
        ] = (row["old_value"], row["new_value"])
    expected = []
    for tie_key, changes in tie_groups.items():
        visits = [
            (change_id, chain_no)
            for chain_no, chain in enumerate(brute_force_chains(changes), 1)
            for change_id in chain
        ]
        if len(visits) > 1:
            expected += [
                (change_id, *tie_key, visit_no, chain_no)
                for visit_no, (change_id, chain_no) in enumerate(visits, 1)
            ]

    with spark_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        assert collect_sorted_rows(tie_chain_order(spark, awkward_dir)) == sorted(
            expected
        )


def test_chain_spanning_multiple_batches_is_traversed_in_reverse_id_order(spark):
    changes_df = spark.range(25_000).selectExpr(
        "id", "0 AS tie", "string(id + 1) AS old_value", "string(id) AS new_value"
    )
    assert collect_sorted_rows(order_by_chain(changes_df, ["tie"])) == [
        (n, 0, 25_000 - n, 1) for n in range(25_000)
    ]
