"""Definitions and helpers for the opportunity fields tracked in the change log."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backsight.functions.columns import ColumnOrName, as_column, is_true
from backsight.functions.values import MONEY, parse_date, parse_money

WON = "Closed Won"
LOST = "Closed Lost"

# The id breaks ties between changes with the same timestamp.
LOG_ORDER = ("createddate", "id")


@dataclass(frozen=True)
class TrackedField:
    """Maps a change log field to a typed report column."""

    name: str
    column: str
    current_column: str
    no_history_flag: str
    data_type: str = "string"

    @property
    def is_changed(self) -> Column:
        """Whether a log row records a change to this field."""
        return F.col("field") == self.name

    def parse(self, raw_value: ColumnOrName) -> Column:
        """Parse a logged string as this field's data type, returning null if it is invalid."""
        return {"string": as_column, "date": parse_date, MONEY: parse_money}[
            self.data_type
        ](raw_value)

    def typed(self, raw_value: ColumnOrName) -> Column:
        """Parse `raw_value` for this field's rows and return null for all other rows."""
        return F.when(self.is_changed, self.parse(raw_value))


# Arguments: CRM field name, report column, current-value column, missing-history flag and optional data type.
STAGE = TrackedField("StageName", "main_stage", "stage", "no_stage")
OWNER = TrackedField("Owner", "owner", "opportunity_owner_name", "no_owner")
CLOSE_DATE = TrackedField(
    "CloseDate", "close_date", "close_date", "no_close_date", "date"
)
AMOUNT = TrackedField("Amount", "amount", "amount", "no_amount", MONEY)
FORECAST_ACV = TrackedField(
    "ForecastACV__c", "forecast_acv", "forecast_acv", "no_forecast_acv", MONEY
)
TOTAL_ACV = TrackedField(
    "Forecast_Total_ACV_Backup__c",
    "forecast_total_acv_backup",
    "forecast_total_acv_backup",
    "no_forecast_total_acv",
    MONEY,
)
TRACKED_FIELDS = (STAGE, OWNER, CLOSE_DATE, AMOUNT, FORECAST_ACV, TOTAL_ACV)
MONEY_FIELDS = (AMOUNT, FORECAST_ACV, TOTAL_ACV)
TRACKED_SCHEMA = ", ".join(
    f"{field.column} {field.data_type}" for field in TRACKED_FIELDS
)


def filter_field_changes(
    change_log: DataFrame, fields: Iterable[TrackedField] = TRACKED_FIELDS
) -> DataFrame:
    """Filter the change log to the given fields."""
    return change_log.where(F.col("field").isin([field.name for field in fields]))


def is_closed(stage: ColumnOrName) -> Column:
    """Check whether a stage exactly matches `WON` or `LOST`. A null stage is treated as open."""
    return is_true(as_column(stage).isin(WON, LOST))


def with_owner(opportunities: DataFrame, users: DataFrame) -> DataFrame:
    """Add the current owner's name, role and active status, or nulls if no user matches."""
    owners = users.selectExpr(
        "id AS opportunity_owner",
        "name AS opportunity_owner_name",
        "role AS opportunity_owner_role",
        "active AS opportunity_owner_active",
    )
    return opportunities.join(owners, "opportunity_owner", "left")


def with_function_type(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's line of business, or null if no account matches."""
    return opportunities.join(
        accounts.selectExpr("id AS account_id", "function_type"), "account_id", "left"
    )
