"""Base class for streaming jobs, providing file ingestion, exactly-once batch writes and replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backsight.clock import DEFAULT_RUN_TIMES
from backsight.functions.dates import timestamp_ntz_lit
from backsight.sources.schemas import SCHEMAS
from backsight.sources.scratch import discarding_staged, new_folder, stage
from backsight.sources.stored import KeyedTable
from backsight.sources.warehouse import Tables, Warehouse

DEFAULT_CUTOFFS = DEFAULT_RUN_TIMES[:-1]

# Aggregates rows in a table's schema to one row per key. It must be commutative and associative,
# like sum or max, so that the result is independent of batch boundaries.
Combine = Callable[[DataFrame], DataFrame]


class StreamJob(ABC):
    """Incrementally update the tables under `target` from Parquet files arriving in `<input_dir>/<table>/`.

    Late data is always accepted, so there are no watermarks. Every write is labelled with its batch
    ID: when Spark retries a batch after a restart, tables that already committed it skip the write.
    The checkpoint is also stored under `target`, which keeps batch IDs consistent with the tables.
    """

    feeds: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, static_tables: Tables, target: str):
        self.spark = spark
        self.static_tables = static_tables
        self.target = target

    @abstractmethod
    def transform(self, streams: Tables) -> DataFrame:
        """Build the streaming DataFrame from the input streams."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of the streaming query's output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and return it in the job's session, where adaptive query execution is available."""
        return stage(df, "batch", self.spark)

    def accumulate(
        self, table: KeyedTable, df: DataFrame, combine: Combine, label: str
    ) -> None:
        """Merge `df` into `table` using `combine`, updating only the keys present in `df`."""
        if table.has_load(label):
            return
        updates_df = combine(df)
        if table.last_label():
            incoming_df = self.stage(updates_df)
            updates_df = combine(
                table.matching(incoming_df, table.keys).unionByName(incoming_df)
            )
        table.upsert(updates_df, label)

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_files_per_batch: int = 10_000,
    ) -> StreamingQuery:
        """Start or resume the job. Without a trigger `interval`, such as "1 minute", it stops once caught up."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
        streams = {
            table: reader.schema(SCHEMAS[table]).parquet(f"{input_dir}/{table}")
            for table in self.feeds
        }
        return (
            self.transform(streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle_batch)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        data_dir: str,
        cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
    ) -> Self:
        """Replay the warehouse tables through a new job in load order.

        The input is split into one increment per cutoff, plus one for the remaining rows. The job stops
        after each increment and resumes from its checkpoint for the next, as it would on a schedule.
        """
        tables = Warehouse(spark, data_dir)
        replay_dir = new_folder(spark, "replay")
        job = cls(spark, tables, f"{replay_dir}/tables")
        input_dir = f"{replay_dir}/inbox"
        cutoff_filters = [
            F.lit(False),
            *(
                F.col("loaded_at") <= timestamp_ntz_lit(cutoff)
                for cutoff in sorted(cutoffs)
            ),
            F.lit(True),
        ]
        for is_processed, is_loaded in pairwise(cutoff_filters):
            for table in cls.feeds:
                tables[table].where(is_loaded & ~is_processed).write.mode(
                    "append"
                ).parquet(f"{input_dir}/{table}")
            job.start(input_dir).awaitTermination()
        return job

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_staged(self.spark):
            self.write_batch(batch_df, f"batch-{batch_id}")
