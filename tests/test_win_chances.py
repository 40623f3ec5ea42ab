"""Test absorption probabilities against analytical solutions and fixed-point iteration."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from backsight.operators.absorption import MAX_BLOCK_STATES, absorption_probabilities
from backsight.plans.sales.fields import LOST, WON
from backsight.plans.sales.outlook import weighted_open_value
from backsight.plans.sales.stages import stage_win_chances
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_rows, write_tables

TRANSITIONS = [
    (None, "a", "b", 1),
    (None, "a", "lost", 1),
    (None, "b", "a", 1),
    (None, "b", "won", 2),
    (None, "b", "dead end", 1),
    (None, "won", "a", 9),
    (None, "doomed", "lost", 3),
    (None, "loop 1", "loop 2", 1),
    (None, "loop 2", "loop 1", 1),
    ("small", "a", "won", 5),
    ("stuck", "a", "b", 1),
]


@pytest.mark.parametrize("block_states", [MAX_BLOCK_STATES, 2])
def test_absorption_handles_cycles_dead_ends_and_reopened_deals(spark, block_states):
    transitions_df = spark.createDataFrame(
        TRANSITIONS, "kind string, state string, next_state string, weight bigint"
    )
    probabilities_df = absorption_probabilities(
        transitions_df, "kind", {"win": "won", "loss": "lost"}, block_states
    )
    assert collect_sorted_rows(probabilities_df) == [
        (
            None,
            "a",
            2,
            pytest.approx(2 / 7, abs=1e-12),
            pytest.approx(4 / 7, abs=1e-12),
        ),
        (
            None,
            "b",
            4,
            pytest.approx(4 / 7, abs=1e-12),
            pytest.approx(1 / 7, abs=1e-12),
        ),
        (None, "doomed", 3, 0, 1),
        (None, "loop 1", 1, 0, 0),
        (None, "loop 2", 1, 0, 0),
        ("small", "a", 5, 1, 0),
        ("stuck", "a", 1, 0, 0),
    ]


def test_high_weight_cycles_are_accurate_across_chain_sizes(spark):
    cases = {(3000, 100), (3001, 100), (4, 10**6), (4, 10**15)}
    rows = [
        (f"{size} {cycle_weight}", *transition)
        for size, cycle_weight in cases
        for transition in [
            ("a", "b", cycle_weight),
            ("b", "a", cycle_weight),
            ("a", "won", 1),
            ("b", "lost", 1),
        ]
        + [(f"feeder {index}", "a", 1) for index in range(size - 4)]
    ]
    transitions_df = spark.createDataFrame(
        rows, "kind string, state string, next_state string, weight bigint"
    )
    probabilities = absorption_probabilities(
        transitions_df, "kind", {"win": "won"}
    ).collect()
    assert len(probabilities) == sum(size - 2 for size, _ in cases)
    for kind, state, _, win_probability in probabilities:
        cycle_weight = int(kind.split()[1])
        assert win_probability == pytest.approx(
            (cycle_weight + (state != "b")) / (2 * cycle_weight + 1), abs=1e-13
        )


def test_multi_block_random_chain_matches_linear_system_solution(spark):
    rng, size = np.random.default_rng(0), 30
    weights = rng.integers(1, 1000, (size, size + 2)) * (
        rng.random((size, size + 2)) < 0.1
    )
    weights[:, -1] += 1
    rows = [
        (1, str(src), str(dst), int(weights[src, dst]))
        for src, dst in zip(*np.nonzero(weights))
    ]
    transitions_df = spark.createDataFrame(
        rows, "kind int, state string, next_state string, weight bigint"
    )
    actual = dict(
        collect_sorted_rows(
            absorption_probabilities(
                transitions_df, "kind", {"win": str(size)}, block_states=10
            ),
            "state",
            "win",
        )
    )
    expected = np.linalg.solve(
        np.diag(weights.sum(1)) - weights[:, :size], weights[:, size]
    )
    assert [actual[str(state)] for state in range(size)] == pytest.approx(
        expected, abs=1e-10
    )


def test_stage_win_chances_match_fixed_point_iteration(spark, awkward_dir):
    tables = generate_edge_case_tables(seed=1)
    deal_types = {
        row["opportunity_id"]: row["deal_type"] for row in tables["opportunity"]
    }
    changes = {
        (row["opportunity_id"], row["old_value"], row["new_value"])
        for row in tables["field_history"]
        if row["field"] == "StageName" and row["opportunity_id"] in deal_types
    }
    weights = Counter(
        ((deal_types[opportunity_id], old_stage), new_stage)
        for opportunity_id, old_stage, new_stage in changes
        if old_stage not in (None, new_stage, WON, LOST) and new_stage is not None
    )
    out_weights = Counter(state for state, _ in weights.elements())

    def compute_reference_probabilities(absorbing_stage):
        probabilities = Counter()
        for _ in range(2000):
            previous, probabilities = probabilities, Counter()
            for (state, new_stage), weight in weights.items():
                probabilities[state] += (
                    weight
                    / out_weights[state]
                    * (
                        1
                        if new_stage == absorbing_stage
                        else previous[state[0], new_stage]
                    )
                )
        return probabilities

    win_probs = compute_reference_probabilities(WON)
    loss_probs = compute_reference_probabilities(LOST)
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(stage_win_chances(spark, awkward_dir))
    } == {
        state: pytest.approx((weight, win_probs[state], loss_probs[state]), abs=1e-12)
        for state, weight in out_weights.items()
    }


def test_no_transitions_returns_no_rows(spark, empty_dir):
    assert collect_sorted_rows(stage_win_chances(spark, empty_dir)) == []


def test_open_value_is_weighted_by_stage_win_probability(spark, tmp_path):
    due_date = date(2024, 8, 20)
    deals = [
        (WON, 9, due_date),
        *[(LOST, 9, due_date)] * 3,
        ("Proposal", 400, due_date),
        ("Proposal", None, due_date),
        (None, 7, None),
    ]
    data_dir = write_tables(
        tmp_path,
        opportunity=[
            {
                "opportunity_id": opportunity_id,
                "stage": stage,
                "amount": amount,
                "close_date": close_date,
            }
            for opportunity_id, (stage, amount, close_date) in enumerate(deals)
        ],
        field_history=[
            {
                "opportunity_id": opportunity_id,
                "field": "StageName",
                "old_value": "Proposal",
                "new_value": stage,
            }
            for opportunity_id, (stage, _, _) in enumerate(deals)
        ],
    )
    assert collect_sorted_rows(weighted_open_value(spark, data_dir)) == [
        (None, None, 1, 7, 7, 0),
        (date(2024, 7, 1), None, 2, 400, 0, 100),
    ]
