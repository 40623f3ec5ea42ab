"""Tests for model accuracy on held-out data and for target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel

from backsight.plans.models.deals import (
    DEFAULT_TEST_FROM,
    days_to_close_model,
    win_probability_model,
)
from backsight.plans.models.forecast import account_activity_forecast
from backsight.plans.models.sites import (
    SHARE_COLUMNS,
    site_churn_model,
    site_usage_segments,
)
from backsight.plans.sales.fields import LOST, WON
from backsight.plans.shopfloor.activity import RECORD_IDS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    sample_dir,
    write_tables,
)

# (model, SQL definition of the non-prediction columns, prediction column, prediction upper bound)
MODELS = [
    (win_probability_model, "deal_outcomes", "win_probability", 1),
    (days_to_close_model, "deal_durations", "predicted_days", 1e6),
    (account_activity_forecast, "forecast_actuals", "forecast", 1e6),
    (site_churn_model, "churn_outcomes", "churn_probability", 1),
    (site_usage_segments, "site_mixes", "segment", 3),
]


def area_under_roc(labels, scores):
    is_positive = labels.astype(bool)
    ranks = scores.rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("tables", ["awkward", "one row", "empty"])
@pytest.mark.parametrize(("model", "facts", "prediction", "highest"), MODELS)
def test_every_row_gets_a_prediction_in_range(
    spark, tmp_path, tables, model, facts, prediction, highest
):
    event_time = datetime(2023, 10, 5)
    datasets = {
        "awkward": generate_edge_case_tables(seed=1),
        "one row": {
            "opportunity": [
                {
                    "opportunity_id": 1,
                    "created_date": date(2023, 1, 1),
                    "close_date": event_time,
                    "stage": WON,
                }
            ],
            "org_units": [{"unit_id": 1, "kind": "site"}],
            "crm_mapping": [{"site_id": 1, "crm_account_id": 1}],
            "shipments": [
                {
                    "site_id": 1,
                    "shipped": True,
                    "created_at": event_time,
                    "loaded_at": event_time,
                }
            ]
            * 12,
        },
        "empty": {},
    }
    data_dir = write_tables(tmp_path, **datasets[tables])
    result = model(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns(prediction), run_reference_query(facts, data_dir)
    )
    assert all(0 <= value <= highest for value in result[prediction].to_pylist())


def test_win_probability_meets_auc_and_calibration_thresholds_on_test_split(
    spark, tmp_path
):
    model_path = str(tmp_path / "model")
    test_pdf = (
        win_probability_model(spark, sample_dir("sf0.1"), model_path=model_path)
        .where("data_split = 'test'")
        .toPandas()
    )
    assert area_under_roc(test_pdf.won, test_pdf.win_probability) >= 0.70
    assert abs(test_pdf.win_probability.mean() - test_pdf.won.mean()) <= 0.08
    assert (
        spark.read.parquet(f"{model_path}/effects")
        .where("trait = 'deal_type=Renewal'")
        .count()
        == 1
    )


def test_predictions_reflect_every_rare_owner_at_high_cardinality(spark, tmp_path):
    created_date = date(2023, 1, 1)
    deals = [
        {
            "opportunity_owner": owner,
            "stage": stage,
            "created_date": created_date,
            "close_date": created_date + timedelta(days),
        }
        for owner in range(6000)
        for stage, days in [
            *[(WON, 10) if owner % 2 else (LOST, 200)] * 5,
            ("Proposal", 0),
        ]
    ]
    data_dir = write_tables(
        tmp_path,
        opportunity=[deal | {"opportunity_id": i} for i, deal in enumerate(deals)],
    )
    for row in (
        win_probability_model(spark, data_dir).where("data_split = 'score'").collect()
    ):
        assert row.win_probability == pytest.approx(
            row.opportunity_id // 6 % 2, abs=0.1
        )
    for row in (
        days_to_close_model(spark, data_dir).where("data_split = 'score'").collect()
    ):
        assert row.predicted_days == pytest.approx(
            10 if row.opportunity_id // 6 % 2 else 200, rel=0.6
        )


def test_identical_usage_vectors_are_saved_as_single_centroid(spark, tmp_path):
    created_at = datetime(2024, 1, 5)
    data_dir = write_tables(
        tmp_path,
        org_units=[{"unit_id": site_id, "kind": "site"} for site_id in (1, 2)],
        shipments=[
            {"site_id": site_id, "shipped": True, "created_at": created_at}
            for site_id in (1, 2)
        ]
        * 12,
    )
    segments = site_usage_segments(
        spark, data_dir, model_path=str(tmp_path / "centres")
    ).collect()
    assert [row.segment for row in segments] == [0, 0]
    np.testing.assert_array_equal(
        KMeansModel.load(str(tmp_path / "centres")).clusterCenters(),
        [[0, 1, 0, 0, 0, 0]],
    )


def test_days_to_close_beats_median_baseline_on_test_split(spark):
    deals_pdf = days_to_close_model(spark, sample_dir("sf0.1")).toPandas()
    train_pdf = deals_pdf[deals_pdf.data_split == "train"]
    test_pdf = deals_pdf[deals_pdf.data_split == "test"]
    baseline_mae = (test_pdf.actual_days - train_pdf.actual_days.median()).abs().mean()
    assert (
        test_pdf.actual_days - test_pdf.predicted_days
    ).abs().mean() <= 0.8 * baseline_mae


def test_forecast_beats_prior_year_baseline(spark):
    forecast_pdf = account_activity_forecast(spark, sample_dir("sf0.1")).toPandas()
    baseline_error = (
        (forecast_pdf.activity - forecast_pdf.prev_year_activity).abs().sum()
    )
    assert (
        forecast_pdf.activity - forecast_pdf.forecast
    ).abs().sum() <= 0.95 * baseline_error


def test_churn_model_meets_auc_threshold(spark):
    sites_pdf = site_churn_model(spark, sample_dir("sf0.1")).toPandas()
    assert area_under_roc(sites_pdf.churned, sites_pdf.churn_probability) >= 0.72


def test_segments_have_low_inertia_and_centroids_are_saved(spark, tmp_path):
    model_path = str(tmp_path / "centres")
    sites_pdf = site_usage_segments(
        spark, sample_dir("sf0.1"), model_path=model_path
    ).toPandas()
    features = sites_pdf[list(SHARE_COLUMNS)].to_numpy()
    centroids = sites_pdf.groupby("segment")[list(SHARE_COLUMNS)].mean().to_numpy()
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == sites_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(sites_pdf)), sites_pdf.segment].sum()
        <= 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    np.testing.assert_allclose(
        KMeansModel.load(model_path).clusterCenters(), centroids, atol=1e-3
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(model, prediction) for model, _, prediction, _ in MODELS[:4]],
)
def test_held_out_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, prediction
):
    tables = generate_edge_case_tables(seed=1)
    for deal in tables["opportunity"]:
        if (
            deal["stage"] in (WON, LOST)
            and (deal["close_date"] or date.min) >= DEFAULT_TEST_FROM
        ):
            deal.update(
                stage=LOST if deal["stage"] == WON else WON,
                close_date=deal["close_date"] + timedelta(40),
            )
    holdout_start = (
        datetime(2023, 12, 1) if model is site_churn_model else datetime(2024, 3, 1)
    )
    for table in RECORD_IDS:
        tables[table] = [
            row
            for row in tables[table]
            if (row["created_at"] or datetime.min) < holdout_start
        ]

    def get_predictions(data_dir):
        result_pdf = model(spark, data_dir).toPandas()
        return result_pdf.set_index(
            [name for name in result_pdf if name.endswith(("_id", "_start"))]
        )[prediction].sort_index()

    pd.testing.assert_series_equal(
        get_predictions(write_tables(tmp_path, **tables)),
        get_predictions(awkward_dir),
        rtol=1e-9,
    )
