"""Reports that compare opportunities with their accounts' shop-floor activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.clock import DEFAULT_RUN_DATE, MonthRange, month_start
from backsight.functions.columns import first_matching_label, sum_if, sum_each
from backsight.functions.dates import day_of
from backsight.functions.ratios import percent_change
from backsight.operators.fanout import salted_join
from backsight.operators.joins import prepare_for_skew_join, union_all
from backsight.plans.sales.fields import WON, is_closed
from backsight.plans.shopfloor.accounts import RECENT_MONTHS
from backsight.plans.shopfloor.activity import SHIPMENTS, aggregate_site_activity
from backsight.plans.shopfloor.hierarchy import get_account_sites, deduplicate_mapping
from backsight.sources.warehouse import Tables, Warehouse


def score_renewal_risk(tables: Tables, recent_months: MonthRange) -> DataFrame:
    """Assign each open renewal a risk label from its account's activity in `recent_months` and a year earlier."""
    periods = {
        "recent_activity": recent_months,
        "prior_activity": recent_months.shifted(-12),
    }
    site_activity = (
        aggregate_site_activity(
            tables, MonthRange(periods["prior_activity"].first, recent_months.last)
        )
        .groupBy("site_id")
        .agg(
            *(
                sum_if(F.col("month_start").between(p.first, p.last), "activity").alias(
                    name
                )
                for name, p in periods.items()
            )
        )
    )
    account_activity = (
        get_account_sites(tables)
        .join(site_activity, "site_id", "left")
        .groupBy(F.col("crm_account_id").alias("account_id"))
        .agg(F.count("*").alias("sites"), *sum_each(periods))
    )
    risk = first_matching_label(
        no_sites=F.col("sites") == 0,
        inactive=F.col("recent_activity") == 0,
        declining=F.col("recent_activity") < F.col("prior_activity"),
    ).otherwise("steady")
    open_renewals = tables["opportunity"].where(
        (F.col("deal_type") == "Renewal") & ~is_closed("stage")
    )
    return (
        open_renewals.join(
            prepare_for_skew_join(account_activity), "account_id", "left"
        )
        .fillna(0, ["sites", *periods])
        .select(
            "opportunity_id",
            "account_id",
            "existing_acv",
            "sites",
            *periods,
            risk.alias("risk")
        )
    )


def compare_shipments_around_close(
    tables: Tables, run_date: date, window_days: int
) -> DataFrame:
    """Return won deals with their account's shipment counts in the `window_days` before and after closing.

    The close date counts as after. Close dates are unioned with the account's daily shipment counts,
    and both totals are derived from cumulative sums. Each window partition has at most one row per
    day, regardless of how many deals and shipments the account has.
    """
    won_deals = tables["opportunity"].where(
        (F.col("stage") == WON) & F.isnotnull("close_date")
    )
    daily_shipments = (
        tables["shipments"]
        .where(F.expr(SHIPMENTS.condition) & F.isnotnull("created_at"))
        .groupBy("site_id", day_of("created_at").alias("close_date"))
        .count()
    )
    site_accounts = deduplicate_mapping(tables["crm_mapping"]).withColumnRenamed(
        "crm_account_id", "account_id"
    )
    join_keys = ["account_id", "close_date"]

    def cumulative_shipments(offset: int) -> Column:
        account_window = Window.partitionBy("account_id").orderBy(
            F.unix_date("close_date")
        )
        return F.zeroifnull(
            F.sum("shipped").over(
                account_window.rangeBetween(Window.unboundedPreceding, offset - 1)
            )
        )

    shipment_totals = (
        union_all(
            [
                salted_join(daily_shipments, site_accounts, "site_id"),
                won_deals.selectExpr(*join_keys, "true AS won"),
            ]
        )
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("shipped"), F.bool_or("won").alias("won"))
        .withColumns(
            {
                "shipped_before": cumulative_shipments(0)
                - cumulative_shipments(-window_days),
                "shipped_after": cumulative_shipments(window_days)
                - cumulative_shipments(0),
            }
        )
        .where("won")
    )
    count_cols = ["shipped_before", "shipped_after"]
    change_pct = F.when(
        F.date_add("close_date", window_days) <= run_date,
        percent_change("shipped_after", "shipped_before"),
    )
    return (
        won_deals.join(prepare_for_skew_join(shipment_totals), join_keys, "left")
        .fillna(0, count_cols)
        .select(
            "opportunity_id", *join_keys, *count_cols, change_pct.alias("change_pct")
        )
    )


def renewal_usage_risk(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rate each open renewal by the year-over-year change in its account's recent activity."""
    return score_renewal_risk(
        Warehouse(spark, data_dir),
        MonthRange.ending(month_start(run_date, -1), RECENT_MONTHS),
    )


def shipments_around_wins(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 90,
) -> DataFrame:
    """Return the account's shipment volume before and after each won deal."""
    return compare_shipments_around_close(Warehouse(spark, data_dir), run_date, days)
