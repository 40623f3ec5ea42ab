"""Tables updated incrementally from the shipment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.functions.columns import sum_each
from backsight.functions.dates import day_of
from backsight.operators.fanout import salted_join
from backsight.plans.shopfloor.activity import (
    FIRST_MONTH,
    SHIPMENTS,
    select_qualifying_records,
)
from backsight.plans.shopfloor.hierarchy import deduplicate_mapping
from backsight.sources.schemas import SCHEMAS
from backsight.sources.stored import KeyedTable, StoredTable
from backsight.sources.warehouse import Tables
from backsight.streaming.job import StreamJob


class AccountTrailingWeek(StreamJob):
    """Count shipped shipments per CRM account over seven-day sliding windows with a one-day slide.

    Each batch is pre-aggregated by site and day, then joined to the CRM mapping and exploded into windows.
    """

    feeds = ("shipments",)
    window_days = 7
    keys = ("crm_account_id", "window_start", "window_year")

    def __init__(self, spark: SparkSession, static_tables: Tables, target: str):
        super().__init__(spark, static_tables, target)
        schema = f"crm_account_id bigint, window_start date, window_year int, {SHIPMENTS.name} bigint"
        self.windows = KeyedTable(
            spark, f"{target}/windows", schema, self.keys, "window_year"
        )

    def transform(self, streams: Tables) -> DataFrame:
        return select_qualifying_records(
            streams, FIRST_MONTH, period_of=day_of, measures=[SHIPMENTS]
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        daily_counts_df = batch_df.groupBy("site_id", "period").agg(
            F.count("*").alias(SHIPMENTS.name)
        )
        windows_df = (
            salted_join(
                daily_counts_df,
                deduplicate_mapping(self.static_tables["crm_mapping"]),
                "site_id",
            )
            .withColumn(
                "days_back",
                F.explode(F.sequence(F.lit(0), F.lit(self.window_days - 1))),
            )
            .withColumn("window_start", F.date_sub("period", "days_back"))
            .withColumn("window_year", F.year("window_start"))
        )
        self.accumulate(self.windows, windows_df, self._add_up, label)

    def result(self) -> DataFrame:
        window_end = F.date_add("window_start", self.window_days - 1).alias(
            "window_end"
        )
        return self.windows.read().select(
            "crm_account_id", "window_start", window_end, SHIPMENTS.name
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*sum_each([SHIPMENTS.name]))


class ShipmentUpsert(StreamJob):
    """Upsert the latest record for each shipment. Records with a null ID go to `quarantine`."""

    feeds = ("shipments",)
    # Keep the record that sorts last by these columns. They include every non-key column, so the result is deterministic.
    precedence = ("loaded_at", "shipped", "created_at", "site_id", "notes")

    def __init__(self, spark: SparkSession, static_tables: Tables, target: str):
        super().__init__(spark, static_tables, target)
        schema = f"{SCHEMAS['shipments']}, deliveries bigint"
        self.shipments = KeyedTable(
            spark, f"{target}/shipments", schema, ["shipment_id"]
        )
        self.quarantine = StoredTable(
            spark, f"{target}/quarantine", SCHEMAS["shipments"]
        )

    def transform(self, streams: Tables) -> DataFrame:
        return streams["shipments"].withColumn("deliveries", F.lit(1).cast("long"))

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.append(batch_df.where("shipment_id IS NULL"), label)
        self.accumulate(
            self.shipments,
            batch_df.where("shipment_id IS NOT NULL"),
            self._keep_latest,
            label,
        )

    def result(self) -> DataFrame:
        return self.shipments.read()

    def _keep_latest(self, df: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct(*self.precedence)).alias("winner")
        shipments_df = df.groupBy("shipment_id").agg(
            latest_record, F.sum("deliveries").alias("deliveries")
        )
        return shipments_df.select("shipment_id", "winner.*", "deliveries")


def stream_account_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay shipments as a stream and return seven-day shipment counts per CRM account."""
    return AccountTrailingWeek.replay(spark, data_dir).result()


def stream_shipment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay shipments as a stream and return one row per shipment, deduplicated and with corrections applied."""
    return ShipmentUpsert.replay(spark, data_dir).result()
