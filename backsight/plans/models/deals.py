"""Models that predict a deal's win probability and days to close.

Categorical features are target encoded: each category maps to the mean deviation of its training labels
from the global mean, smoothed towards zero for rare categories. The encodings are stored as a table and
joined to the deals, so cardinality is unbounded, and unseen categories encode as zero. Both models are
linear in the encodings and the log deal size. The creation date is excluded because of right censoring:
recent deals have only closed if they closed quickly, and a model would mistake that for a trend.
"""

from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.functions.columns import first_matching_label, is_true, sum_if
from backsight.plans.models.fitting import fit_and_score, linear_model
from backsight.plans.sales.fields import WON, is_closed, with_function_type, with_owner
from backsight.sources.scratch import new_folder, stage
from backsight.sources.warehouse import Tables, Warehouse

DEFAULT_TEST_FROM = date(2024, 1, 1)

CATEGORICAL_FEATURES = (
    "deal_type",
    "opportunity_record_type",
    "revenue_type",
    "opportunity_currency",
    "function_type",
    "opportunity_owner",
    "opportunity_owner_role",
    "opportunity_owner_active",
)
# Smoothing strength: each category is encoded as if it had this many extra deals at the global mean.
PRIOR_DEALS = 10
# Training deals use out-of-fold encodings to prevent target leakage.
NUM_FOLDS = 8
TYPICAL_DEAL_SIZE = 25_000
MAX_DEAL_DAYS = 36_500.0


def deal_features(tables: Tables) -> DataFrame:
    """Return each opportunity's stage and dates, plus the `traits` and `size` features, which depend on neither."""
    deals = with_function_type(
        with_owner(tables["opportunity"], tables["crm_user"]), tables["crm_account"]
    )
    deal_value = F.coalesce(
        *(F.when(F.col(name) > 0, F.col(name)) for name in ("amount", "forecast_acv"))
    )
    categorical_cols = {
        **{name: F.col(name) for name in CATEGORICAL_FEATURES},
        "has_value": deal_value.isNotNull(),
        "is_customer": is_true(F.col("existing_acv") > 0),
    }
    categories = F.array(
        *(
            F.concat_ws("=", F.lit(name), column)
            for name, column in categorical_cols.items()
        )
    )
    log_size = F.zeroifnull(F.log(deal_value.cast("double") / TYPICAL_DEAL_SIZE))
    feature_cols = [categories.alias("traits"), log_size.alias("size")]
    return stage(
        deals.select(
            "opportunity_id", "stage", "created_date", "close_date", *feature_cols
        ),
        "deal-features",
    )


def predict_wins(deals: DataFrame, test_from: date, model_path: str) -> DataFrame:
    """Score every deal with a logistic regression trained on deals closed before `test_from`."""
    deals = deals.withColumn("won", F.when(is_closed("stage"), F.col("stage") == WON))
    deals = deals.withColumn("data_split", _split("won", test_from))
    scored = _fit_and_score(
        deals, F.col("won").cast("double"), "binomial", model_path, without_training=0.5
    )
    return scored.select(
        "opportunity_id",
        "data_split",
        "won",
        F.col("prediction").alias("win_probability"),
    )


def predict_days_to_close(
    deals: DataFrame, test_from: date, model_path: str
) -> DataFrame:
    """Predict every deal's days to close with a regression trained on deals closed before `test_from`.

    Durations are long-tailed. Fitting on the log scale predicts the median, which keeps
    the absolute error low.
    """
    days_to_close = F.datediff("close_date", "created_date")
    deals = deals.withColumn(
        "actual_days", F.when(is_closed("stage") & (days_to_close >= 0), days_to_close)
    )
    deals = deals.withColumn("data_split", _split("actual_days", test_from))
    scored = _fit_and_score(
        deals, F.log1p("actual_days"), "gaussian", model_path, without_training=0.0
    )
    predicted_days = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(MAX_DEAL_DAYS)
    )
    return scored.select(
        "opportunity_id",
        "data_split",
        "actual_days",
        predicted_days.alias("predicted_days"),
    )


def win_probability_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = DEFAULT_TEST_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each deal's win probability, using a time-based train/test split."""
    deals = deal_features(Warehouse(spark, data_dir))
    return predict_wins(deals, test_from, model_path or new_folder(spark, "win-model"))


def days_to_close_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = DEFAULT_TEST_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each deal's days from creation to close, as a check on planned close dates."""
    deals = deal_features(Warehouse(spark, data_dir))
    return predict_days_to_close(
        deals, test_from, model_path or new_folder(spark, "days-model")
    )


def _fit_and_score(
    deals: DataFrame,
    label: Column,
    family: str,
    model_path: str,
    without_training: float,
) -> DataFrame:
    """Fit and save the target encodings and linear model under `model_path`, then reload them to score all deals."""
    is_training = F.col("data_split") == "train"
    fold = F.pmod(F.hash("opportunity_id"), F.lit(NUM_FOLDS))
    deals = deals.withColumns(
        {
            "label": F.when(is_training, label),
            "fold": F.when(is_training, fold).otherwise(NUM_FOLDS),
        }
    )
    _fit_target_encoding(deals.where(is_training)).write.parquet(
        f"{model_path}/effects"
    )

    categories = deals.select(
        "opportunity_id", "fold", F.posexplode("traits").alias("place", "trait")
    )
    encoded = categories.join(
        deals.sparkSession.read.parquet(f"{model_path}/effects"), "trait", "left"
    )
    encoding = F.struct("place", F.zeroifnull(F.get("effects", "fold")).alias("value"))
    deal_encodings = encoded.groupBy("opportunity_id").agg(
        F.sort_array(F.collect_list(encoding)).alias("effects")
    )
    features = array_to_vector(F.array_append("effects.value", F.col("size")))
    features_df = stage(
        deals.join(deal_encodings, "opportunity_id").withColumn("features", features),
        "deal-inputs",
    )
    estimator_factory = partial(linear_model, family)
    return fit_and_score(
        estimator_factory,
        features_df.where(is_training),
        features_df,
        f"{model_path}/linear",
        without_training,
    )


def _fit_target_encoding(training_df: DataFrame) -> DataFrame:
    """Return an array per category: one out-of-fold encoding per fold, followed by the encoding over all folds."""
    deviation = F.col("label") - training_df.agg(F.avg("label")).scalar()
    categories = training_df.withColumn("deviation", deviation).select(
        "fold", "deviation", F.explode("traits").alias("trait")
    )
    out_of_fold_masks = (F.col("fold") != fold for fold in range(NUM_FOLDS + 1))
    encodings = [
        sum_if(mask, "deviation") / (F.count_if(mask) + PRIOR_DEALS)
        for mask in out_of_fold_masks
    ]
    return categories.groupBy("trait").agg(F.array(*encodings).alias("effects"))


def _split(label_col: str, test_from: date) -> Column:
    has_label = F.isnotnull(label_col)
    return first_matching_label(
        train=has_label & (F.col("close_date") < test_from),
        test=has_label & (F.col("close_date") >= test_from),
    ).otherwise("score")
