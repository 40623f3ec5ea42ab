"""Shop-floor counts updated incrementally, avoiding a full recomputation on each refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.functions.columns import sum_each
from backsight.functions.dates import start_of_day, month_of, in_time_range
from backsight.operators.joins import union_all
from backsight.plans.shopfloor.activity import (
    FIRST_MONTH,
    MEASURES,
    PALLETS,
    RECEIPTS,
    count_by_month,
)
from backsight.plans.shopfloor.hierarchy import filter_known_sites
from backsight.plans.shopfloor.metrics import SITE_KEY
from backsight.sources.schemas import SCHEMAS
from backsight.sources.stored import KeyedTable, StoredTable
from backsight.sources.warehouse import Tables
from backsight.streaming.job import StreamJob

ROW_MEASURES = tuple(measure for measure in MEASURES if measure != PALLETS)


def _open_site_month_table(
    spark: SparkSession, path: str, measures_ddl: str
) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        f"site_id bigint, month_start date, {measures_ddl}",
        SITE_KEY,
        "month_start",
    )


class SiteMonthCounts(StreamJob):
    """Compute the five row-count measures as a streaming aggregation with one state row per site and month."""

    feeds = ("shipments", "receipts", "work_orders", "stock_transfers")
    output_mode = "update"

    def __init__(self, spark: SparkSession, static_tables: Tables, target: str):
        super().__init__(spark, static_tables, target)
        measures_ddl = ", ".join(f"{measure.name} bigint" for measure in ROW_MEASURES)
        self.counts = _open_site_month_table(spark, f"{target}/counts", measures_ddl)

    def transform(self, streams: Tables) -> DataFrame:
        return count_by_month(streams, FIRST_MONTH, measures=ROW_MEASURES)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        updates_df = self.stage(batch_df)
        self.counts.upsert(
            filter_known_sites(updates_df, self.static_tables["org_units"]), label
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class PalletsProduced(StreamJob):
    """Count distinct produced pallets per site and month. Pallets and production lines may arrive in any order.

    Either side of the join can be arbitrarily late, so join state is kept in a Parquet table
    rather than in executor state. A pallet is counted in the first batch where both sides are present.
    """

    feeds = ("pallets", "pallet_lines")

    def __init__(self, spark: SparkSession, static_tables: Tables, target: str):
        super().__init__(spark, static_tables, target)
        state_schema = "pallet_id bigint, site_id bigint, month_start date, kind string"
        self.seen = KeyedTable(
            spark,
            f"{target}/seen",
            state_schema,
            ["pallet_id", "site_id", "month_start", "kind"],
        )
        self.counts = _open_site_month_table(
            spark, f"{target}/counts", f"{PALLETS.name} bigint"
        )

    def transform(self, streams: Tables) -> DataFrame:
        pallets_df = (
            streams["pallets"]
            .where(in_time_range("created_at", FIRST_MONTH))
            .select(
                "pallet_id",
                "site_id",
                month_of("created_at").alias("month_start"),
                F.lit("pallet").alias("kind"),
            )
        )
        production_df = (
            streams["pallet_lines"]
            .where("kind = 'production'")
            .select("pallet_id", "kind")
        )
        return union_all([pallets_df, production_df]).where(PALLETS.condition)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = self.stage(batch_df.distinct())
        existing_df = self.seen.matching(incoming_df, ["pallet_id"]).withColumn(
            "was_seen", F.lit(True)
        )
        is_new = (F.count("was_seen") == 0).alias("is_new")
        state_df = self.stage(
            union_all([incoming_df, existing_df])
            .groupBy(*incoming_df.columns)
            .agg(is_new)
        )
        production_df = state_df.where("kind = 'production'").selectExpr(
            "pallet_id", "is_new AS is_newly_produced"
        )
        new_matches_df = (
            state_df.where("kind = 'pallet'")
            .join(production_df, "pallet_id")
            .where("is_new OR is_newly_produced")
        )
        counts_df = new_matches_df.groupBy(*SITE_KEY).agg(
            F.count("*").alias(PALLETS.name)
        )
        # Write the counts first: until the batch is committed to `seen`, a retry finds the same new rows.
        self.accumulate(
            self.counts,
            filter_known_sites(counts_df, self.static_tables["org_units"]),
            self._add_up,
            label,
        )
        self.seen.upsert(state_df.where("is_new").drop("is_new"), label)

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*SITE_KEY).agg(*sum_each([PALLETS.name]))


class MonthClose(StreamJob):
    """Count completed receipts per site and month, frozen at month end. Late arrivals go to `late_receipts`.

    Lateness is based on each row's `loaded_at`, so a delayed or retried batch can't change it.
    """

    feeds = ("receipts",)

    def __init__(self, spark: SparkSession, static_tables: Tables, target: str):
        super().__init__(spark, static_tables, target)
        measures_ddl = (
            "frozen_count bigint, late_count bigint, last_late_at timestamp_ntz"
        )
        self.counts = _open_site_month_table(spark, f"{target}/counts", measures_ddl)
        self.late_receipts = StoredTable(
            spark, f"{target}/late_receipts", f"{SCHEMAS['receipts']}, month_start date"
        )

    def transform(self, streams: Tables) -> DataFrame:
        return (
            streams["receipts"]
            .where(
                F.expr(RECEIPTS.condition)
                & F.isnotnull("site_id")
                & in_time_range("created_at", FIRST_MONTH)
            )
            .withColumn("month_start", month_of("created_at"))
            .withColumn(
                "late",
                F.col("loaded_at") >= start_of_day(F.add_months("month_start", 1)),
            )
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.late_receipts.append(batch_df.where("late"), label)
        increments_df = batch_df.selectExpr(
            *SITE_KEY,
            "bigint(NOT late) AS frozen_count",
            "bigint(late) AS late_count",
            "IF(late, loaded_at, NULL) AS last_late_at",
        )
        self.accumulate(self.counts, increments_df, self._add_up, label)

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        last_late_at = F.max("last_late_at").alias("last_late_at")
        return df.groupBy(*SITE_KEY).agg(
            *sum_each(["frozen_count", "late_count"]), last_late_at
        )


def stream_site_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the activity tables as streams and return the five row-count measures per site and month."""
    return SiteMonthCounts.replay(spark, data_dir).result()


def stream_pallets_produced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay pallets and pallet lines as streams and return produced pallet counts per site and month."""
    return PalletsProduced.replay(spark, data_dir).result()


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay receipts as a stream and return frozen and late receipt counts per site and month."""
    return MonthClose.replay(spark, data_dir).result()
