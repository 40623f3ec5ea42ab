"""Reports on sales stage transitions, durations, funnels and win probabilities."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.functions.columns import is_distinct_from, first_matching_label
from backsight.functions.dates import month_of, quarter_of, seconds_between
from backsight.functions.ratios import safe_divide
from backsight.operators.absorption import absorption_probabilities
from backsight.operators.joins import prepare_for_skew_join, union_all
from backsight.operators.ordered import OrderedGroups
from backsight.operators.ranking import approximate_quantiles
from backsight.plans.sales.fields import AMOUNT, LOG_ORDER, LOST, STAGE, WON
from backsight.sources.warehouse import Warehouse

STAGE_DURATION_QUANTILES = {
    "p50_seconds": 0.5,
    "p75_seconds": 0.75,
    "p95_seconds": 0.95,
}


def filter_stage_transitions(change_log: DataFrame) -> DataFrame:
    """Filter the change log to transitions between two different stages."""
    transitions = change_log.where(
        STAGE.is_changed & (F.col("old_value") != F.col("new_value"))
    )
    return transitions.selectExpr(
        "opportunity_id",
        "createddate",
        "old_value AS from_stage",
        "new_value AS to_stage",
    )


def with_deal_type(df: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Add the opportunity's `deal_type`, dropping rows with no matching opportunity."""
    return df.join(
        opportunities.select("opportunity_id", "deal_type"), "opportunity_id"
    )


def count_transitions(change_log: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count transitions per quarter, deal type and stage pair. Duplicate log entries count once."""
    counts_per_deal = (
        filter_stage_transitions(change_log)
        .groupBy(
            "opportunity_id",
            quarter_of("createddate").alias("quarter_start"),
            "from_stage",
            "to_stage",
        )
        .agg(F.count_distinct("createddate").alias("moves"))
    )
    from_stage_keys = ["quarter_start", "deal_type", "from_stage"]
    return (
        with_deal_type(counts_per_deal, opportunities)
        .groupBy(*from_stage_keys, "to_stage")
        .agg(F.sum("moves").alias("moves"), F.count("*").alias("opportunities"))
        .withColumn(
            "move_share",
            safe_divide(
                "moves", F.sum("moves").over(Window.partitionBy(*from_stage_keys))
            ),
        )
    )


def build_stage_intervals(change_log: DataFrame) -> OrderedGroups:
    """Build each opportunity's ordered stage intervals: `stage`, `entered_at` and `left_at` (null for the last)."""
    stage_entries = change_log.where(
        STAGE.is_changed & F.col("new_value").isNotNull()
    ).selectExpr(
        "opportunity_id", "id", "new_value AS stage", "createddate AS entered_at"
    )
    return (
        OrderedGroups.of(stage_entries, ["opportunity_id"], ["entered_at", "id"])
        .shift(previous_stage=("stage", -1))
        .where(is_distinct_from("stage", "previous_stage"))
        .shift(left_at=("entered_at", 1))
    )


def build_stage_funnel(change_log: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count the deals that ever reached each stage, and how many of them were won, per creation-month cohort."""
    logged_stages = change_log.where(STAGE.is_changed).select(
        "opportunity_id", F.explode(F.array("old_value", "new_value")).alias("stage")
    )
    reached_stages = (
        union_all([logged_stages, opportunities.select("opportunity_id", "stage")])
        .dropna()
        .distinct()
    )
    deals = opportunities.select(
        "opportunity_id",
        month_of("created_date").alias("cohort_month"),
        (F.col("stage") == WON).alias("is_won"),
    )
    cohort_sizes = deals.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    stage_counts = (
        reached_stages.join(deals, "opportunity_id")
        .groupBy("cohort_month", "stage")
        .agg(F.count("*").alias("reached"), F.count_if("is_won").alias("won"))
    )
    return (
        stage_counts.join(prepare_for_skew_join(cohort_sizes), "cohort_month")
        .select("cohort_month", "stage", "cohort_size", "reached", "won")
        .withColumns(
            {
                "reach_rate": safe_divide("reached", "cohort_size"),
                "win_rate": safe_divide("won", "reached"),
            }
        )
    )


def join_amounts_to_stage_changes(
    change_log: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Return each stage change of a known opportunity, with the amount at that time and its source.

    This as-of join orders stage and amount changes on one timeline and forward-fills the amount.
    Amount changes sort first when timestamps tie.
    """
    changes = change_log.where(STAGE.is_changed | AMOUNT.is_changed).select(
        "opportunity_id",
        *LOG_ORDER,
        "old_value",
        "new_value",
        STAGE.is_changed.alias("is_stage")
    )

    def build_amount_struct(value_column: str) -> Column:
        return F.when(
            ~F.col("is_stage"), F.struct(*LOG_ORDER, F.col(value_column).alias("text"))
        )

    timeline = (
        OrderedGroups.of(changes, ["opportunity_id"], ["createddate", "is_stage", "id"])
        .running_max("latest", build_amount_struct("new_value"))
        .overall("earliest", F.min(build_amount_struct("old_value")))
    )
    logged_amount = F.coalesce("latest", "earliest")
    amount_source = first_matching_label(
        change=F.isnotnull("latest"), initial=F.isnotnull("earliest")
    ).otherwise("current")
    return (
        timeline.rows.where("is_stage")
        .join(opportunities.select("opportunity_id", "amount"), "opportunity_id")
        .select(
            "id",
            "opportunity_id",
            "createddate",
            F.col("new_value").alias("stage"),
            F.when(logged_amount.isNull(), F.col("amount"))
            .otherwise(AMOUNT.parse(logged_amount["text"]))
            .alias("amount"),
            amount_source.alias("amount_source"),
        )
    )


def compute_win_probabilities(
    change_log: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Compute win and loss probabilities per deal type and stage from historical transitions.

    Each transition is weighted by the number of distinct deals that made it, so a single deal cannot
    dominate by cycling between stages.
    """
    transitions = (
        filter_stage_transitions(change_log)
        .selectExpr("opportunity_id", "from_stage AS state", "to_stage AS next_state")
        .distinct()
    )
    weights = (
        with_deal_type(transitions, opportunities)
        .groupBy("deal_type", "state", "next_state")
        .agg(F.count("*").alias("weight"))
    )
    probabilities = absorption_probabilities(
        weights, "deal_type", {"win_chance": WON, "loss_chance": LOST}
    )
    return probabilities.withColumnRenamed("state", "stage")


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage-to-stage transition counts per deal type and quarter."""
    tables = Warehouse(spark, data_dir)
    return count_transitions(tables["field_history"], tables["opportunity"])


def stage_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deal's stage intervals, with their duration and per-stage visit number."""
    intervals = (
        build_stage_intervals(Warehouse(spark, data_dir)["field_history"])
        .number("stay_no")
        .number("visit_no", ["stage"])
    )
    duration = seconds_between("entered_at", "left_at").alias("stay_seconds")
    return intervals.rows.select(
        "opportunity_id",
        "stay_no",
        "stage",
        "entered_at",
        "left_at",
        duration,
        "visit_no",
    )


def approx_stage_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate duration quantiles of completed stage intervals per deal type and stage."""
    tables = Warehouse(spark, data_dir)
    completed_intervals = build_stage_intervals(tables["field_history"]).rows.where(
        "left_at IS NOT NULL"
    )
    duration = seconds_between("entered_at", "left_at")
    stage_durations = with_deal_type(
        completed_intervals, tables["opportunity"]
    ).withColumn("seconds", duration)
    return approximate_quantiles(
        stage_durations,
        ["deal_type", "stage"],
        "seconds",
        STAGE_DURATION_QUANTILES,
        F.count("*").alias("stays"),
    )


def cohort_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many opportunities in each monthly cohort reached each stage, and how many of those were won."""
    tables = Warehouse(spark, data_dir)
    return build_stage_funnel(tables["field_history"], tables["opportunity"])


def amount_at_stage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every stage change with the deal amount as of that change."""
    tables = Warehouse(spark, data_dir)
    return join_amounts_to_stage_changes(tables["field_history"], tables["opportunity"])


def stage_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that a deal in each stage is eventually won or lost, for weighting pipeline value."""
    tables = Warehouse(spark, data_dir)
    return compute_win_probabilities(tables["field_history"], tables["opportunity"])
