"""Tests that every batch report with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from backsight.catalog import reports
from backsight.definitions import definition_files
from backsight.operators.fanout import SALT_THRESHOLD_SETTING
from backsight.operators.ordered import SLICE_ROWS_SETTING
from tests.support import assert_same_rows, run_reference_query, sample_dir

REPORTS_WITH_SQL = sorted(
    name
    for name in reports()
    if name in definition_files() and not name.startswith("stream_")
)
HOT_KEY_REPORTS = [
    "account_growth_bridge",
    "account_totals",
    "activity_ledger_load",
    "amount_at_stage_change",
    "change_chain_breaks",
    "change_tie_winners",
    "change_time_ranks",
    "field_validity_intervals",
    "mapped_site_months",
    "neighbouring_change_times",
    "opportunity_snapshots",
    "shipments_around_wins",
    "stage_stays",
]
# Step views share their code with the jobs, so the edge-case tables give them enough coverage.
JOBS_AND_REPORTS = [
    name
    for name in REPORTS_WITH_SQL
    if not reports()[name].__module__.endswith(".steps")
]
CASES = [
    *((name, "awkward") for name in REPORTS_WITH_SQL),
    *((name, "sliced") for name in HOT_KEY_REPORTS),
    *((name, tables) for tables in ("sample", "empty") for name in JOBS_AND_REPORTS),
]


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir, empty_dir):
    """Map each scenario to its session and data directory. "sliced" treats small groups as hot keys and disables auto-broadcast."""
    sliced_session = spark.newSession()
    sliced_session.conf.set(SLICE_ROWS_SETTING, "3")
    sliced_session.conf.set(SALT_THRESHOLD_SETTING, "1")
    sliced_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return {
        "awkward": (spark, awkward_dir),
        "sample": (spark, sample_dir("sf0.001")),
        "empty": (spark, empty_dir),
        "sliced": (sliced_session, awkward_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected cases concurrently and yield their futures. Spark is mostly idle on tables this small."""

    def run_report(name, tables):
        return reports()[name](*inputs[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_report, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_report_matches_definition(inputs, results, name, tables):
    _, data_dir = inputs[tables]
    actual = results[name, tables].result()
    assert_same_rows(actual, run_reference_query(name, data_dir))
    assert actual.num_rows or tables in ("sample", "empty")
