"""The persisted sales snapshot table, refreshed incrementally for new dates and late-arriving changes."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.clock import FIRST_AND_LAST_RUN, format_run_id
from backsight.operators.calendars import ReportingCalendar
from backsight.operators.merging import (
    DELETED,
    INSERTED,
    compute_changes,
    with_updated_at,
)
from backsight.operators.partitioning import repartition_by_keys
from backsight.operators.spans import diff_spans
from backsight.plans.sales.snapshots import (
    DEFAULT_RULES,
    SNAPSHOT_COLUMNS,
    SnapshotRules,
    build_all_spans,
    explode_spans,
)
from backsight.sources.scratch import discarding_staged, new_folder
from backsight.sources.stored import KEY_QUARTER, KeyedTable, StoredTable
from backsight.sources.warehouse import Tables, Warehouse

KEY_COLUMNS = ("scaffold_date", "opportunity_id")
NON_KEY_COLUMNS = [name for name in SNAPSHOT_COLUMNS if name not in KEY_COLUMNS]


class SnapshotTable:
    """Opportunity snapshots stored under `base_path` and partitioned by quarter.

    A late-arriving change or a new duplicate opportunity name can affect any past date, so a refresh
    must compare all dates. It does so by diffing spans, which are stored alongside the rows. Only
    inserted, updated or deleted rows are generated, and only the affected partitions are rewritten.

    Rows are written in span order. This keeps an opportunity's dates adjacent, so their repeated
    values compress well. A table partitioned by reporting date can still be read, and its next
    refresh migrates it to quarterly partitions.

    If `namespace` is set, the rows are also published as the `opportunity_snapshots` view in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        rules: SnapshotRules = DEFAULT_RULES,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.rules = rules
        row_schema = f"{_schema(SNAPSHOT_COLUMNS)}, updated_at timestamp_ntz"
        view_name = f"{namespace}.opportunity_snapshots" if namespace else None
        self.rows = KeyedTable(
            spark,
            f"{base_path}/quarters",
            row_schema,
            KEY_COLUMNS,
            KEY_QUARTER,
            view_name,
            arranged=True,
        )
        self.rows_by_date = KeyedTable(
            spark, f"{base_path}/rows", row_schema, KEY_COLUMNS, "scaffold_date"
        )
        span_schema = (
            f"{_schema(['opportunity_id', *NON_KEY_COLUMNS])}, start int, stop int"
        )
        # Span bounds are reporting date indexes, so spans from different calendars must never be compared.
        calendar_name = f"{rules.first_date}-{rules.weekday:d}-{rules.days_ahead}"
        self.spans = StoredTable(
            spark, f"{base_path}/spans-{calendar_name}", span_schema
        )

    def read(self) -> DataFrame:
        """Read the snapshots, each with the timestamp of the last run that inserted or updated it."""
        return (self.rows if self.rows.last_label() else self.rows_by_date).read()

    def refresh(self, tables: Tables, run_at: datetime) -> None:
        """Refresh the table idempotently: repeating a completed run leaves the data unchanged."""
        run_id = format_run_id(run_at)
        if not self.rows.last_label() and (
            legacy_run_id := self.rows_by_date.last_label()
        ):
            self.rows.upsert(self.rows_by_date.read(), legacy_run_id)
        if self.rows.has_load(run_id) or self.rows_by_date.has_load(run_id):
            # The run may have failed between writing data and publishing the view, or the catalog may be new.
            self.rows.publish()
            return
        with discarding_staged(self.spark):
            self.spans.replace(
                build_all_spans(tables, run_at.date(), self.rules), run_id
            )
        changes = self._changes(run_id, self.rules.calendar(run_at.date()))
        self.rows.upsert(with_updated_at(changes, run_at), run_id)

    def _changes(self, run_id: str, calendar: ReportingCalendar) -> DataFrame:
        """Compute the row-level changes between the stored rows and the given run's spans."""
        new_spans = self.spans.read_load(run_id)
        previous_run_id = self.rows.last_label()
        if (
            previous_run_id is None
            or previous_run_id > run_id
            or not self.spans.has_load(previous_run_id)
        ):
            return compute_changes(
                self.rows.read(),
                explode_spans(
                    repartition_by_keys(new_spans, "opportunity_id"), calendar
                ),
                KEY_COLUMNS,
            )
        span_diffs = diff_spans(
            self.spans.read_load(previous_run_id),
            new_spans,
            "opportunity_id",
            NON_KEY_COLUMNS,
        )
        is_deleted = F.isnull("after").alias(DELETED)
        is_inserted = F.isnull("before").alias(INSERTED)
        return span_diffs.select(
            calendar.each_date("start", "stop"),
            "opportunity_id",
            "after.*",
            is_deleted,
            is_inserted,
        )


def snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = FIRST_AND_LAST_RUN,
    target: str | None = None,
) -> DataFrame:
    """Refresh the snapshot table for each run time and return its final contents."""
    table = SnapshotTable(spark, target or new_folder(spark, "snapshots"))
    for tables, run_at in Warehouse(spark, data_dir).replay(run_times):
        table.refresh(tables, run_at)
    return table.read()


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {SNAPSHOT_COLUMNS[name]}" for name in columns)
