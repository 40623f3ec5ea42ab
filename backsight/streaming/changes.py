"""Current state, validity intervals and edit sessions, updated incrementally from the change stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.functions.columns import is_true, sum_each
from backsight.functions.dates import day_of, start_of_day, month_of, seconds_between
from backsight.operators.joins import matching, union_all
from backsight.operators.merging import compute_changes
from backsight.plans.sales.fields import (
    LOG_ORDER,
    STAGE,
    TRACKED_FIELDS,
    TRACKED_SCHEMA,
    filter_field_changes,
)
from backsight.sources.stored import KeyedTable, key_range
from backsight.sources.warehouse import Tables
from backsight.streaming.job import StreamJob


class OpportunityState(StreamJob):
    """Maintain one current row per opportunity using a streaming aggregation.

    The state holds the timestamp and ID of each field's latest change, so a late-arriving change
    can't overwrite a newer one.
    """

    feeds = ("field_history",)
    output_mode = "update"
    schema = f"opportunity_id bigint, {TRACKED_SCHEMA}, changes bigint, last_changed_at timestamp_ntz"

    def __init__(self, spark: SparkSession, static_tables: Tables, target: str):
        super().__init__(spark, static_tables, target)
        self.states = KeyedTable(
            spark, f"{target}/states", self.schema, ["opportunity_id"]
        )

    def transform(self, streams: Tables) -> DataFrame:
        change = F.struct(*LOG_ORDER, "new_value")
        return (
            filter_field_changes(streams["field_history"])
            .groupBy("opportunity_id")
            .agg(
                *(
                    F.max(F.when(field.is_changed, change)).alias(field.column)
                    for field in TRACKED_FIELDS
                ),
                F.count("*").alias("changes"),
                F.max("createddate").alias("last_changed_at"),
            )
            .withColumns(
                {
                    field.column: field.parse(f"{field.column}.new_value")
                    for field in TRACKED_FIELDS
                }
            )
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        if self.states.has_load(label):
            # Spark must evaluate a retried batch to update its state store, even if the output is already committed.
            batch_df.write.format("noop").mode("append").save()
        self.states.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.states.read()


class FieldIntervals(StreamJob):
    """Maintain daily SCD Type 2 intervals per opportunity and field. A late change splits the interval containing it.

    Closed intervals are partitioned by end month, separately from open intervals. A change can only
    affect intervals that end after it, so each batch prunes the months before its earliest change.
    Each affected field's history is rebuilt from at most one row per day.
    """

    feeds = ("field_history",)
    keys = ("opportunity_id", "field", "valid_from")
    schema = """
        opportunity_id bigint, field string, valid_from date, valid_to date, change_id bigint,
        new_value string, changed_at timestamp_ntz, shelf string"""

    def __init__(self, spark: SparkSession, static_tables: Tables, target: str):
        super().__init__(spark, static_tables, target)
        self.intervals = KeyedTable(
            spark, f"{target}/intervals", self.schema, [*self.keys, "shelf"], "shelf"
        )

    def transform(self, streams: Tables) -> DataFrame:
        return streams["field_history"].selectExpr(
            "opportunity_id",
            "field",
            "date(createddate) AS valid_from",
            "id AS change_id",
            "new_value",
            "createddate AS changed_at",
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        field_keys = ["opportunity_id", "field"]
        incoming_df = self.stage(self._last_of_each_day(batch_df))
        existing_df = self.stage(
            _read_affected_rows(
                self.intervals,
                incoming_df,
                field_keys,
                month_of("valid_from").cast("string"),
            )
        )
        versions_df = self._last_of_each_day(
            union_all([existing_df, incoming_df]).repartition(*field_keys)
        )
        window = Window.partitionBy(*field_keys).orderBy("valid_from")
        updated_df = versions_df.withColumn(
            "valid_to", F.lead("valid_from").over(window)
        )
        # Partition values for open intervals sort after all months.
        partition_expr = F.coalesce(
            month_of("valid_to").cast("string"),
            F.concat(F.lit("open-"), key_range("opportunity_id")),
        )
        self.intervals.upsert(
            compute_changes(
                existing_df,
                updated_df.withColumn("shelf", partition_expr),
                self.intervals.keys,
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.intervals.read().drop("changed_at", "shelf")

    def _last_of_each_day(self, changes_df: DataFrame) -> DataFrame:
        latest_change = F.max(F.struct("changed_at", "change_id", "new_value")).alias(
            "last"
        )
        return (
            changes_df.groupBy(*self.keys)
            .agg(latest_change)
            .select(*self.keys, "last.*")
        )


class EditSessions(StreamJob):
    """Sessionize edits per opportunity. Inactivity longer than `gap` starts a new session.

    Spark's session windows drop rows behind the watermark, so sessions are merged in the stored
    table instead. Each batch is pre-aggregated into time buckets of length `gap`, whose changes must
    share a session. This bounds the rows per opportunity by elapsed time rather than edit volume.
    Sessions are partitioned by end month, and each batch prunes the months too early for it to affect.
    """

    feeds = ("field_history",)
    gap = timedelta(minutes=30)
    keys = ("opportunity_id", "first_change", "last_month")
    schema = """
        opportunity_id bigint, first_change timestamp_ntz, last_change timestamp_ntz, changes bigint,
        stage_changes bigint, last_month date"""

    def __init__(self, spark: SparkSession, static_tables: Tables, target: str):
        super().__init__(spark, static_tables, target)
        self.sessions = KeyedTable(
            spark, f"{target}/sessions", self.schema, self.keys, "last_month"
        )

    def transform(self, streams: Tables) -> DataFrame:
        day = day_of("createddate")
        time_bucket = F.floor(
            seconds_between(start_of_day(day), "createddate") / self.gap.total_seconds()
        )
        return streams["field_history"].select(
            "opportunity_id",
            day.alias("day"),
            time_bucket.alias("slot"),
            F.col("createddate").alias("first_change"),
            F.col("createddate").alias("last_change"),
            F.lit(1).alias("changes"),
            STAGE.is_changed.cast("int").alias("stage_changes"),
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = self.stage(self._fuse(batch_df, "day", "slot"))
        lookback_month = month_of(F.col("first_change") - F.lit(self.gap))
        existing_df = self.stage(
            _read_affected_rows(
                self.sessions, incoming_df, ["opportunity_id"], lookback_month
            )
        )
        window = Window.partitionBy("opportunity_id").orderBy(
            "first_change", "last_change"
        )
        max_previous_end = F.max("last_change").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized_df = (
            union_all([existing_df, incoming_df])
            .withColumn(
                "starts_session",
                ~is_true(F.col("first_change") - max_previous_end <= F.lit(self.gap)),
            )
            .withColumn("session", F.count_if("starts_session").over(window))
        )
        updated_df = self._fuse(sessionized_df, "session").withColumn(
            "last_month", month_of("last_change")
        )
        self.sessions.upsert(compute_changes(existing_df, updated_df, self.keys), label)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("last_month")

    @staticmethod
    def _fuse(df: DataFrame, *group_cols: str) -> DataFrame:
        bounds = [
            F.min("first_change").alias("first_change"),
            F.max("last_change").alias("last_change"),
        ]
        return (
            df.groupBy("opportunity_id", *group_cols)
            .agg(*bounds, *sum_each(["changes", "stage_changes"]))
            .drop(*group_cols)
        )


def stream_opportunity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log as a stream and return the current row for each opportunity."""
    return OpportunityState.replay(spark, data_dir).result()


def stream_field_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log as a stream and return the daily validity intervals for each field."""
    return FieldIntervals.replay(spark, data_dir).result()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log as a stream and return the edit sessions for each opportunity."""
    return EditSessions.replay(spark, data_dir).result()


def _read_affected_rows(
    table: KeyedTable, incoming_df: DataFrame, keys: list[str], lower_bound: Column
) -> DataFrame:
    """Read stored rows matching the batch on `keys`, pruning partitions below the batch's minimum `lower_bound`."""
    min_partition = incoming_df.agg(F.min(lower_bound)).first()[0]
    return matching(
        table.read().where(F.col(table.storage.partition_by) >= F.lit(min_partition)),
        incoming_df,
        keys,
    )
