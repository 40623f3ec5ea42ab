"""Site churn prediction and usage segmentation."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE, MonthRange, month_start
from backsight.functions.columns import sum_each
from backsight.functions.ratios import safe_divide
from backsight.operators.partitioning import repartition_by_keys
from backsight.operators.series import monthly_window, fill_missing_months, rolling_sum
from backsight.plans.models.fitting import fit_and_score, linear_model
from backsight.plans.models.seasons import seasonal_index
from backsight.plans.shopfloor.activity import (
    MEASURE_NAMES,
    get_closed_months,
    aggregate_site_activity,
)
from backsight.plans.shopfloor.metrics import SITE_KEY
from backsight.sources.scratch import new_folder, stage
from backsight.sources.warehouse import Warehouse

# A site has churned if it was active in a three-month window and inactive in the one ending six months later.
QUARTER_MONTHS = 3
CHURN_MONTHS = 6

SHARE_COLUMNS = (
    "pallet_share",
    "shipment_share",
    "receipt_share",
    "work_order_share",
    "ist_share",
    "ost_share",
)


def churn_features() -> Column:
    """Build a vector of volume, decline and inactivity features from seasonally `adjusted` activity up to each month."""

    def log_mean(max_lag: int, min_lag: int) -> Column:
        return F.log1p(
            F.zeroifnull(
                F.avg("adjusted").over(
                    monthly_window("site_id").rowsBetween(-max_lag, -min_lag)
                )
            )
        )

    last_month = log_mean(0, 0)
    last_quarter = log_mean(2, 0)
    baselines = [log_mean(5, 3), log_mean(11, 6), log_mean(17, 12)]
    declines = [
        F.greatest(baseline - recent, F.lit(0.0))
        for baseline in baselines
        for recent in (last_month, last_quarter)
    ]
    inactivity_flags = [
        (log_mean(months - 1, 0) == 0).cast("double") for months in (1, 2)
    ]
    return array_to_vector(
        F.array(last_month, last_quarter, *baselines, *declines, *inactivity_flags)
    )


def predict_churn(
    site_activity: DataFrame, months: MonthRange, model_path: str
) -> DataFrame:
    """Predict churn for active sites as of a cutoff six months before the end of `months`.

    Each earlier site-month whose label was known by the cutoff is one training example.
    """
    history_months = MonthRange(months.first, month_start(months.last, -CHURN_MONTHS))
    site_activity = stage(site_activity.select(*SITE_KEY, "activity"), "site-months")
    window = monthly_window("site_id")
    examples = (
        fill_missing_months(
            repartition_by_keys(site_activity, "site_id"),
            ["site_id"],
            months,
            ["activity"],
        )
        .withColumn(
            "adjusted",
            F.col("activity") / seasonal_index(site_activity, history_months),
        )
        .withColumn("recent_activity", rolling_sum("activity", window, QUARTER_MONTHS))
        .select(
            *SITE_KEY,
            "recent_activity",
            (F.lead("recent_activity", CHURN_MONTHS).over(window) == 0).alias(
                "churned"
            ),
            churn_features().alias("features"),
        )
        .where(
            (F.col("recent_activity") > 0)
            & (F.col("month_start") <= history_months.last)
        )
    )
    examples = stage(examples, "churn-examples")
    training_df = examples.where(
        F.col("month_start") <= month_start(history_months.last, -CHURN_MONTHS)
    )
    scored = fit_and_score(
        partial(linear_model, "binomial"),
        training_df.select("features", F.col("churned").cast("double").alias("label")),
        examples.where(F.col("month_start") == history_months.last),
        model_path,
        without_training=0.5,
    )
    return scored.select(
        "site_id",
        "recent_activity",
        "churned",
        F.col("prediction").alias("churn_probability"),
    )


def segment_sites(
    site_activity: DataFrame, segments: int, min_activity: int, model_path: str
) -> DataFrame:
    """Cluster sites that meet `min_activity` by each measure's share of activity. The saved model holds the centroids."""
    share_cols = [
        safe_divide(measure, "activity").alias(name)
        for measure, name in zip(MEASURE_NAMES, SHARE_COLUMNS)
    ]
    site_shares = (
        site_activity.groupBy("site_id")
        .agg(*sum_each([*MEASURE_NAMES, "activity"]))
        .where(F.col("activity") >= min_activity)
        .select("site_id", "activity", *share_cols)
    )
    features_df = stage(site_shares, "site-mixes").withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    # K-means fails when iterating on a single distinct point. That point is already the centroid, so skip iterating.
    has_variance = features_df.agg(
        F.min(F.struct(*SHARE_COLUMNS)) != F.max(F.struct(*SHARE_COLUMNS))
    ).first()[0]
    kmeans = KMeans(k=segments, maxIter=100 if has_variance else 0, seed=1)
    scored = fit_and_score(
        lambda _: kmeans, features_df, features_df, model_path, without_training=0
    )
    return scored.select(*site_shares.columns, F.col("prediction").alias("segment"))


def site_churn_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Return each active site's churn probability as of six months ago, with the actual outcome."""
    months = get_closed_months(run_date)
    site_activity = aggregate_site_activity(Warehouse(spark, data_dir), months)
    return predict_churn(
        site_activity, months, model_path or new_folder(spark, "churn-model")
    )


def site_usage_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    segments: int = 4,
    min_activity: int = 12,
    model_path: str | None = None,
) -> DataFrame:
    """Cluster sites by their activity mix over the last 12 months to distinguish plants, warehouses and hubs."""
    site_activity = aggregate_site_activity(
        Warehouse(spark, data_dir), MonthRange.ending(month_start(run_date, -1), 12)
    )
    return segment_sites(
        site_activity,
        segments,
        min_activity,
        model_path or new_folder(spark, "segment-centres"),
    )
