"""Test reports against hand-computed results on small synthetic datasets, and check their invariants."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from backsight.catalog import reports
from backsight.plans.sales.fields import LOST, WON
from backsight.plans.shopfloor.activity import MEASURES
from tests.support import collect_sorted_rows, write_tables


def deal(opportunity_id, created_date, **columns):
    return {
        "opportunity_id": opportunity_id,
        "created_date": date.fromisoformat(created_date),
        **columns,
    }


def build_change_log(*changes):
    """Build field history rows from (opportunity_id, field, changed_at, old_value, new_value) tuples.

    An optional sixth element sets loaded_at, which defaults to changed_at.
    """
    return [
        {
            "id": change_id,
            "opportunity_id": opportunity_id,
            "field": field,
            "createddate": datetime.fromisoformat(changed_at),
            "old_value": old_value,
            "new_value": new_value,
            "loaded_at": datetime.fromisoformat(
                loaded_at[0] if loaded_at else changed_at
            ),
        }
        for change_id, (
            opportunity_id,
            field,
            changed_at,
            old_value,
            new_value,
            *loaded_at,
        ) in enumerate(changes)
    ]


def shipments(*batches):
    """Build shipment rows marked as shipped from (site_id, created_at, count) tuples."""
    return [
        {
            "site_id": site_id,
            "created_at": datetime.fromisoformat(created_at),
            "shipped": True,
        }
        for site_id, created_at, count in batches
        for _ in range(count)
    ]


def sites(*site_ids):
    return [
        {"unit_id": site_id, "kind": "site", "name": f"Site {site_id}"}
        for site_id in site_ids
    ]


def links(*pairs):
    return [
        {"site_id": site_id, "crm_account_id": account_id}
        for site_id, account_id in pairs
    ]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: reports()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_waterfall(report):
    result = report(
        "open_value_waterfall",
        opportunity=[
            deal(1, "2022-12-31"),
            deal(2, "2023-01-31", amount=Decimal(40)),
            deal(3, "2023-01-02", amount=Decimal(999), stage=WON),
        ],
        field_history=build_change_log(
            (1, "Amount", "2023-01-31 23:59", "100", "130"),
            (1, "Amount", "2023-02-10", "130", "500"),
            (1, "StageName", "2023-02-11", "Proposal", WON),
            (2, "StageName", "2023-03-01", None, LOST),
        ),
    )
    monthly_values = [row[2:] for row in collect_sorted_rows(result)]
    assert monthly_values[:3] == [
        (100, 40, 30, 0, 0, 170),
        (170, 0, 0, 130, 0, 40),
        (40, 0, 0, 0, 40, 0),
    ]
    assert monthly_values[3:] == [(0,) * 6] * 14


def test_forecast_accuracy(report):
    forecast_fields = {"close_date": date(2023, 3, 31), "forecast_acv": Decimal(10)}
    result = report(
        "quarter_forecast_accuracy",
        opportunity=[
            *(
                deal(opportunity_id, "2023-01-15", **forecast_fields)
                for opportunity_id in range(1, 6)
            ),
            deal(6, "2023-01-16", **forecast_fields),
        ],
        field_history=build_change_log(
            (1, "StageName", "2023-03-31 23:00", "Proposal", WON),
            (1, "ForecastACV__c", "2023-01-16", "7", "9"),
            (2, "StageName", "2023-04-01", "Proposal", LOST),
            (3, "CloseDate", "2023-02-01", "2023-03-01", "2024-04-01"),
            (4, "CloseDate", "2023-02-01", "2023-03-01", "TBD"),
            (5, "StageName", "2023-01-15 18:00", "Proposal", LOST),
        ),
    )
    expected = [("overdue", 2, 20, 20), ("slipped", 1, 10, 10), ("won", 1, 7, 9)]
    assert collect_sorted_rows(result) == [
        (date(2023, 1, 1), None, *row) for row in expected
    ]


def test_win_rates_credit_owner_as_of_close_date(report):
    result = report(
        "owner_win_rates",
        crm_user=[{"id": 1, "name": "Ash"}],
        opportunity=[
            deal(
                1,
                "2023-01-01",
                stage=WON,
                close_date=date(2023, 1, 11),
                opportunity_owner=1,
            ),
            deal(2, "2023-01-01", stage=LOST, close_date=date(2023, 1, 22)),
            deal(
                3,
                "2023-02-03",
                stage=WON,
                close_date=date(2023, 2, 1),
                opportunity_owner=1,
            ),
            deal(
                4,
                "2023-01-01",
                stage="Proposal",
                close_date=date(2023, 2, 1),
                opportunity_owner=1,
            ),
        ],
        field_history=build_change_log(
            (2, "Owner", "2023-01-23", "Ash", "Blair"),
            (3, "Owner", "2023-02-01 20:00", "Ash", "Blair"),
        ),
    )
    assert collect_sorted_rows(result) == [
        ("Ash", date(2023, 1, 1), 2, 1, 0.5, 15.5),
        ("Blair", date(2023, 1, 1), 1, 1, 1, -2),
    ]


def test_growth_bridge(report):
    counts_by_day = {
        "2020-03-01": {2: 4, 3: 10, 4: 10},
        "2021-03-31": {1: 3, 3: 17, 4: 8},
    }
    batches = [
        (site_id, day, count)
        for day, site_counts in counts_by_day.items()
        for site_id, count in site_counts.items()
    ]
    result = report(
        "account_growth_bridge",
        org_units=sites(1, 2, 3, 4),
        crm_mapping=links((1, 7), (2, 7), (3, 7), (3, 7), (4, 7), (5, 7)),
        shipments=shipments(*batches, (5, "2021-03-02", 50)),
    )
    assert collect_sorted_rows(result.where("month_start = '2021-03-01'")) == [
        (7, date(2021, 3, 1), 24, 3, 7, 2, 4, 28, 25)
    ]


def test_reconciliation_reports_first_matching_exclusion_reason(report):
    day = datetime(2021, 1, 1)
    pallets = [
        (None, None, None),
        (1, None, datetime(2019, 12, 31)),
        (1, 9, datetime(2024, 8, 1)),
        (None, None, day),
    ]
    pallets += [
        (None, 9, day),
        (None, 1, day),
        (2, 1, day),
        *((1, 1, day + timedelta(n)) for n in (0, 30, 31)),
    ]
    result = report(
        "activity_reconciliation",
        org_units=sites(1),
        pallets=[
            dict(zip(("pallet_id", "site_id", "created_at"), pallet))
            for pallet in pallets
        ],
        pallet_lines=[
            {"pallet_id": 1, "kind": "production"},
            {"pallet_id": 2, "kind": "receipt_item"},
        ],
    )
    exclusion_reasons = [
        "no_time",
        "before_start",
        "after_end",
        "no_site",
        "unknown_site",
        "no_id",
        "not_qualifying",
        "repeat",
    ]
    assert dict(collect_sorted_rows(result, "outcome", "row_count")) == dict.fromkeys(
        exclusion_reasons, 1
    ) | {"counted": 2}


def test_shipments_around_wins(report):
    boundary_cases = [
        ("2022-12-31 23:59", 100),
        ("2023-01-01", 1),
        ("2023-03-31 23:59", 3),
    ]
    boundary_cases += [
        ("2023-04-01", 2),
        ("2023-06-29 23:59", 4),
        ("2023-06-30", 100),
        ("2024-03-16", 1),
    ]
    result = report(
        "shipments_around_wins",
        opportunity=[
            deal(1, "2023-01-01", stage=WON, account_id=7, close_date=date(2023, 4, 1)),
            deal(
                2, "2023-01-01", stage=WON, account_id=7, close_date=date(2024, 3, 17)
            ),
            deal(3, "2023-01-01", stage=WON, close_date=date(2023, 4, 1)),
        ],
        crm_mapping=links((1, 7), (1, 7), (1, None)),
        shipments=shipments(*((1, *case) for case in boundary_cases)),
    )
    assert [row[3:] for row in collect_sorted_rows(result)] == [
        (4, 6, 50),
        (1, 0, None),
        (0, 0, None),
    ]


def test_movements_are_net_changes_between_reporting_dates(report):
    result = report(
        "deal_movements",
        opportunity=[deal(1, "2023-01-03")],
        field_history=build_change_log(
            (1, "StageName", "2023-01-15 23:00", "Discovery", "Proposal"),
            (1, "Amount", "2023-01-17", "5", "8"),
            (1, "Amount", "2023-01-18", "8", "5.00"),
        ),
    )
    assert collect_sorted_rows(
        result,
        "scaffold_date",
        "is_new",
        "old_main_stage",
        "new_main_stage",
        "new_amount",
    ) == [
        (date(2023, 1, 9), True, None, "Discovery", 5),
        (date(2023, 1, 15), False, "Discovery", "Proposal", 5),
    ]


def test_late_arriving_changes_revise_reporting_dates_before_load_date(report):
    result = report(
        "late_change_revisions",
        opportunity=[deal(1, "2023-01-02")],
        field_history=build_change_log(
            (1, "Amount", "2022-12-01", "1", "2", "2023-01-09 23:59"),
            (1, "Amount", "2023-01-15 20:00", "2", None, "2023-06-01"),
            (1, "Amount", "2023-01-20", None, "4"),
        ),
    )
    revisions = [
        (scaffold_date.day, *values)
        for scaffold_date, *values in collect_sorted_rows(
            result, "scaffold_date", "known_value", "revised_value"
        )
    ]
    assert revisions == [(2, "1", "2"), (15, "2", None), (16, "2", None)]


def test_pallet_with_unknown_site_has_null_site_columns(report):
    result = report(
        "pallet_line_counts",
        org_units=sites(1),
        pallets=[
            {
                "pallet_id": site_id,
                "site_id": site_id,
                "created_at": datetime(2021, 1, 1),
            }
            for site_id in (1, 2)
        ],
        pallet_lines=[
            {"pallet_id": 1, "kind": kind}
            for kind in ["production"] * 2 + ["receipt_item"] * 3
        ],
    )
    assert collect_sorted_rows(result, "site_id", "site_name", "joined_rows") == [
        (None, None, 1),
        (1, "Site 1", 6),
    ]


def test_stored_account_is_missing_only_latest_month(report):
    keys = collect_sorted_rows(
        report("unstored_growth_keys", org_units=sites(1, 2), crm_mapping=links((1, 7)))
    )
    assert [account_id for account_id, _ in keys] == [None] * 54 + [7] and keys[-1] == (
        7,
        date(2024, 6, 1),
    )


def test_overall_estimate_is_zero_without_pallets(report):
    assert collect_sorted_rows(report("approx_pallets_rollup")) == [(None, None, 0)]


@pytest.mark.parametrize(
    ("name", "identity"),
    [
        ("open_value_waterfall", "opening + added + resized - won - lost = closing"),
        (
            "account_growth_bridge",
            "prev_year_activity + started + grown - shrunk - stopped = activity",
        ),
    ],
)
def test_components_sum_to_total(spark, awkward_dir, name, identity):
    assert (
        reports()[name](spark, awkward_dir)
        .selectExpr(f"bool_and(({identity}) IS TRUE)")
        .first()[0]
    )


def test_counted_rows_match_site_totals(spark, awkward_dir):
    counted_df = reports()["activity_reconciliation"](spark, awkward_dir).where(
        "outcome = 'counted'"
    )
    sum_exprs = (F.sum(measure.name).alias(measure.name) for measure in MEASURES)
    totals = (
        reports()["site_monthly_metrics"](spark, awkward_dir).agg(*sum_exprs).first()
    )
    expected = {
        measure.table: sum(totals[m.name] for m in MEASURES if m.table == measure.table)
        for measure in MEASURES
    }
    assert (
        dict(collect_sorted_rows(counted_df, "source_table", "row_count")) == expected
    )
