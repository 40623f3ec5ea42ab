"""Tests comparing approximate distinct counts and quantiles with exact values."""

import pytest

from backsight.plans.quality.audits import DELAY_QUANTILES, approx_load_delay_quantiles
from backsight.plans.quality.change_log import approx_edited_deals_rolling
from backsight.plans.sales.stages import (
    STAGE_DURATION_QUANTILES,
    approx_stage_stay_quantiles,
)
from backsight.plans.shopfloor.pallets import approx_pallets_rollup
from tests.support import run_reference_query, sample_dir


@pytest.fixture(params=["awkward", "sample", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    return {"awkward": awkward_dir, "sample": sample_dir("sf0.1"), "empty": empty_dir}[
        request.param
    ]


def pair_with_actuals(estimates_df, reference):
    """Pair each estimated row with the last column of its reference row. All other reference columns must match exactly."""
    *key_columns, value_column = reference.column_names
    rows = estimates_df.collect()
    estimates_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    actuals_by_key = {
        tuple(row[name] for name in key_columns): row[value_column]
        for row in reference.to_pylist()
    }
    assert estimates_by_key.keys() == actuals_by_key.keys() and len(rows) == len(
        actuals_by_key
    )
    return [(estimates_by_key[key], actuals_by_key[key]) for key in actuals_by_key]


@pytest.mark.parametrize(
    ("report", "truth"),
    [
        (approx_pallets_rollup, "distinct_pallets_rollup"),
        (approx_edited_deals_rolling, "edited_deals_rolling"),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, data_dir, report, truth):
    for row, exact_count in pair_with_actuals(
        report(spark, data_dir), run_reference_query(truth, data_dir)
    ):
        assert abs(row[-1] - exact_count) <= max(0.05 * exact_count, 2)


@pytest.mark.parametrize(
    ("report", "truth", "quantiles"),
    [
        (approx_stage_stay_quantiles, "finished_stays", STAGE_DURATION_QUANTILES),
        (approx_load_delay_quantiles, "load_delays", DELAY_QUANTILES),
    ],
)
def test_quantile_rank_error_is_within_one_percent(
    spark, data_dir, report, truth, quantiles
):
    for row, values in pair_with_actuals(
        report(spark, data_dir), run_reference_query(truth, data_dir)
    ):
        bounds = [min(values), *(row[name] for name in quantiles), max(values)]
        assert bounds == sorted(bounds)
        for name, probability in quantiles.items():
            assert sum(value <= row[name] for value in values) >= (
                probability - 0.01
            ) * len(values)
            assert sum(value < row[name] for value in values) <= (
                probability + 0.01
            ) * len(values)
