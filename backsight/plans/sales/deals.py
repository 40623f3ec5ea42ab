"""Deal-level and owner-level sales reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE
from backsight.functions.columns import is_true, sum_each
from backsight.functions.dates import day_of, quarter_of
from backsight.functions.ratios import safe_divide
from backsight.operators.ranking import with_median
from backsight.plans.sales.fields import CLOSE_DATE, OWNER, WON, is_closed, with_owner
from backsight.plans.sales.states import compute_daily_net_changes
from backsight.sources.warehouse import Warehouse


def owners_at_close(
    change_log: DataFrame, opportunities: DataFrame, users: DataFrame
) -> DataFrame:
    """Return closed deals that have a close date, with their `owner` as of the end of that day."""
    closed_deals = opportunities.where(
        is_closed("stage") & F.col("close_date").isNotNull()
    )
    on_or_before_close = F.col("day") <= F.col("close_date")
    owner_changes = (
        compute_daily_net_changes(change_log, [OWNER])
        .join(closed_deals.select("opportunity_id", "close_date"), "opportunity_id")
        .groupBy("opportunity_id")
        .agg(
            F.max(
                F.when(
                    on_or_before_close,
                    F.struct("day", F.col("new_value").alias("name")),
                )
            ).alias("latest"),
            F.min(F.struct("day", F.col("old_value").alias("name"))).alias("earliest"),
        )
    )
    logged_owner = F.coalesce("latest", "earliest")
    owner = F.when(logged_owner.isNull(), F.col(OWNER.current_column)).otherwise(
        logged_owner["name"]
    )
    return (
        with_owner(closed_deals, users)
        .join(owner_changes, "opportunity_id", "left")
        .withColumn("owner", owner)
    )


def score_owners(deals: DataFrame) -> DataFrame:
    """Compute closed and won deal counts, win rate and exact median days to close per `owner` and quarter."""
    group_keys = ["owner", "quarter_start"]
    histogram = deals.groupBy(
        "owner",
        quarter_of("close_date").alias("quarter_start"),
        F.datediff("close_date", "created_date").alias("days"),
    ).agg(
        F.count("*").alias("closed_deals"),
        F.count_if(F.col("stage") == WON).alias("won_deals"),
    )
    return (
        with_median(histogram, group_keys, "days", "closed_deals", "median_days")
        .groupBy(*group_keys, "median_days")
        .agg(*sum_each(["closed_deals", "won_deals"]))
        .select(
            *group_keys,
            "closed_deals",
            "won_deals",
            safe_divide("won_deals", "closed_deals").alias("win_rate"),
            "median_days"
        )
    )


def summarise_close_date_changes(change_log: DataFrame) -> DataFrame:
    """Aggregate close date changes per opportunity, ignoring those where either date is null or unparseable."""
    date_changes = (
        change_log.where(CLOSE_DATE.is_changed)
        .select(
            "opportunity_id",
            "createddate",
            CLOSE_DATE.parse("old_value").alias("old_date"),
            CLOSE_DATE.parse("new_value").alias("new_date"),
        )
        .where("old_date != new_date")
        .distinct()
    )
    shift_days = F.datediff("new_date", "old_date")
    return date_changes.groupBy("opportunity_id").agg(
        F.count_if(shift_days > 0).alias("pushes"),
        F.count_if(shift_days < 0).alias("pulls"),
        F.sum(shift_days).alias("net_days"),
        F.greatest(F.max(shift_days), F.lit(0)).alias("longest_push_days"),
        F.count_if(quarter_of("new_date") > quarter_of("old_date")).alias(
            "quarter_slips"
        ),
    )


def flag_stale_deals(
    change_log: DataFrame,
    opportunities: DataFrame,
    users: DataFrame,
    run_date: date,
    idle_after_days: int,
) -> DataFrame:
    """Return open deals flagged as `idle`, `overdue` or `ownerless` as of the run date."""
    last_changes = change_log.groupBy("opportunity_id").agg(
        day_of(F.max("createddate")).alias("last_change")
    )
    last_touched = F.greatest("created_date", "last_change")
    idle_days = F.datediff(F.lit(run_date), last_touched)
    return (
        with_owner(opportunities.where(~is_closed("stage")), users)
        .join(last_changes, "opportunity_id", "left")
        .select(
            "opportunity_id",
            "stage",
            last_touched.alias("last_touched"),
            idle_days.alias("idle_days"),
            (idle_days >= idle_after_days).alias("idle"),
            is_true(F.col("close_date") < run_date).alias("overdue"),
            (~is_true("opportunity_owner_active")).alias("ownerless"),
        )
        .where("idle OR overdue OR ownerless")
    )


def owner_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report win rates per owner and quarter, attributing each deal to its owner at close."""
    tables = Warehouse(spark, data_dir)
    return score_owners(
        owners_at_close(
            tables["field_history"], tables["opportunity"], tables["crm_user"]
        )
    )


def close_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how far each deal's expected close date was pushed out or pulled in."""
    return summarise_close_date_changes(Warehouse(spark, data_dir)["field_history"])


def stale_open_deals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    idle_after_days: int = 60,
) -> DataFrame:
    """Report open deals that are idle, past their close date or without an active owner."""
    tables = Warehouse(spark, data_dir)
    change_log = tables["field_history"]
    opportunities = tables["opportunity"]
    users = tables["crm_user"]
    return flag_stale_deals(change_log, opportunities, users, run_date, idle_after_days)
