"""Result tables stored as Parquet directories, with one new subdirectory (a load) per write.

    site_metrics/load=00000001.add.run-20240510T120000000000/month_start=2020-01-01/part-...

A load is committed once Spark has written its `_SUCCESS` marker, and nothing is overwritten or
deleted. A partial write therefore leaves the table unchanged, and the label in the directory
name makes retries idempotent. Concurrent writers to the same table are not supported.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from backsight.functions.dates import quarter_of
from backsight.operators.joins import (
    join_null_safe,
    split_by_bloom_match,
    prepare_for_skew_join,
)
from backsight.operators.merging import DELETED, INSERTED
from backsight.sources.files import exists, list_names, read_file, write_file
from backsight.sources.schemas import parse_schema

LOAD_COLUMN = "load"
_LOAD_FOLDER_PATTERN = re.compile(
    rf"{LOAD_COLUMN}=(?P<number>\d+)\.(?P<kind>add|full)\.(?P<label>[\w-]+)"
)

# A keyed table without a partition column is partitioned by ranges of its first key, modulo a fixed directory count.
KEY_RANGE = "key_range"
IDS_PER_RANGE = 1 << 22
RANGE_FOLDERS = 4096
KEY_QUARTER = "key_quarter"
_EARLIER_PARTITIONS_FILE = "_earlier_partitions.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# An upsert broadcasts up to this many changed keys. Above the threshold, it broadcasts a Bloom filter instead.
MAX_BROADCAST_KEYS = 100_000

# Every open file buffers a row group, so these two limits bound the memory of a task that writes without sorting.
_OPEN_FILES, _ROW_GROUP_BYTES = 24, 16 << 20
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class Load(NamedTuple):
    """Metadata for a single write. A `full` load supersedes all earlier loads."""

    number: int
    full: bool
    label: str
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A table that supports appends and full overwrites. A missing table reads as empty.

    `partition_by` writes one directory per column value. `cluster_by` only co-locates equal
    values in the same files, so readers can skip files using their statistics. `view` names
    a view in the session catalog that is refreshed on every write. With `arranged`, rows are
    written without a shuffle or sort, preserving the caller's partitioning and row order.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    cluster_by: str | None = None
    view: str | None = None
    arranged: bool = False

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return self.read_loads(self.live_loads()).drop(LOAD_COLUMN)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append `rows`, unless a load with this label is already committed."""
        self._write(rows, "add", label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with `rows`, unless a load with this label is already committed."""
        self._write(rows, "full", label)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Project and cast `rows` to the table schema. Raise an error if a column is missing."""
        schema = parse_schema(self.schema)
        return rows.selectExpr(*schema.names).to(schema)

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label is committed."""
        return bool(self._finished_with(label))

    def live_loads(self) -> list[Load]:
        """Return the committed loads from the latest full load onward, oldest first."""
        active_loads = []
        for load in filter(self._is_finished, reversed(self._started_loads())):
            active_loads.append(load)
            if load.full:
                break
        return active_loads[::-1]

    def obsolete_folders(self) -> list[str]:
        """List superseded and abandoned load paths. A retention job may delete them once their readers finish."""
        active_loads = self.live_loads()
        older_loads = [
            load
            for load in self._started_loads()
            if active_loads and load.number < active_loads[-1].number
        ]
        return [load.path for load in older_loads if load not in active_loads]

    def read_load(self, label: str) -> DataFrame:
        """Read the load with this label, even if it has since been superseded."""
        return self.read_loads(self._finished_with(label)).drop(LOAD_COLUMN)

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Read the given loads, including a `load` column that sorts in write order."""
        return self.read_folders([load.path for load in loads])

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given load or partition directories, including the `load` column."""
        schema = f"{self.schema}, {LOAD_COLUMN} string"
        if not paths:
            return self.spark.sql(_build_empty_query(schema))
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(parse_schema(schema))
        )

    def publish(self) -> None:
        """Point `view` at the active loads. It is plain SQL over Parquet, so readers don't need this library."""
        if not self.view:
            return
        loads = self.live_loads()
        has_data = any(
            not name.startswith(("_", "."))
            for load in loads
            for name in list_names(self.spark, load.path)
        )
        load_filter = f"{LOAD_COLUMN} IN ({_format_sql_literals(load.path.rpartition('=')[2] for load in loads)})"
        _define_view(self, self.view, self.schema, load_filter if has_data else None)

    def next_folder(self, load_type: str, label: str | None) -> str:
        """Return the output path for the next load."""
        load_number = 1 + max(
            (load.number for load in self._started_loads()), default=0
        )
        dir_name = (
            f"{LOAD_COLUMN}={load_number:08d}.{load_type}.{label or 'unlabelled'}"
        )
        if not _LOAD_FOLDER_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        return f"{self.path}/{dir_name}"

    def write_load(self, rows: DataFrame, load_path: str) -> None:
        """Write and commit a load at a path returned by `next_folder`."""
        rows = self.conform(rows)
        if not self.arranged and (column := self.partition_by or self.cluster_by):
            # Rebalancing produces few files per value while splitting skewed values across tasks.
            rows = rows.hint("rebalance", column)
        with (
            _unsorted_writer(rows) if self.arranged else nullcontext(rows.write)
        ) as writer:
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(load_path, mode="append", partitionBy=self.partition_by)

    def last_load(self) -> Load | None:
        """Return the latest committed load, if any."""
        return next(filter(self._is_finished, reversed(self._started_loads())), None)

    def _write(self, rows: DataFrame, load_type: str, label: str | None) -> None:
        if not (label and self.has_load(label)):
            self.write_load(rows, self.next_folder(load_type, label))
        self.publish()

    def _finished_with(self, label: str) -> list[Load]:
        return [
            load
            for load in self._started_loads()
            if load.label == label and self._is_finished(load)
        ]

    def _is_finished(self, load: Load) -> bool:
        return exists(self.spark, f"{load.path}/_SUCCESS")

    def _started_loads(self) -> list[Load]:
        loads = []
        for dir_name in list_names(self.spark, self.path):
            if match := _LOAD_FOLDER_PATTERN.fullmatch(dir_name):
                is_full = match["kind"] == "full"
                loads.append(
                    Load(
                        int(match["number"]),
                        is_full,
                        match["label"],
                        f"{self.path}/{dir_name}",
                    )
                )
        return sorted(loads)


class KeyedTable:
    """A copy-on-write table with one row per key. Changes are merged on write, so reads are plain scans.

    An upsert writes new versions of the affected partitions, plus a manifest that locates the others.
    Unchanged rows are copied from the old files to the new ones, nearly all without a shuffle.

    `partition_by` is a low-cardinality key column with simple values, such as months, or `KEY_QUARTER`
    for the calendar quarter of the first key. By default, the table is partitioned by ranges of the
    first key, which must be an integer. Key comparison is null-safe.
    `view` names a view in the session catalog that is refreshed on every upsert.
    With `arranged`, changes are written by the tasks that produce them instead of being shuffled by
    partition first. This suits generated rows in a table with few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str = KEY_RANGE,
        view: str | None = None,
        arranged: bool = False,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.view = view
        self.arranged = arranged
        partition_ddl = {
            KEY_RANGE: f", {KEY_RANGE} bigint",
            KEY_QUARTER: f", {KEY_QUARTER} date",
        }.get(partition_by, "")
        self.storage = StoredTable(
            spark,
            path,
            f"{schema}, {DELETED} boolean{partition_ddl}",
            partition_by,
            arranged=True,
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._read(self._partitions())

    def matching(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read rows matching `lookup_df` on `keys`, pruning other partitions. `keys` must determine the partition."""
        candidates_df = self._read(self._touched_by(lookup_df, self._partitions()))
        return candidates_df.join(
            prepare_for_skew_join(lookup_df.select(*keys).distinct()),
            list(keys),
            "left_semi",
        )

    def upsert(self, changes_df: DataFrame, label: str) -> None:
        """Insert or replace one row per key, or delete the key where `deleted` is true.

        Callers may set `INSERTED` on keys known to be new to skip the lookup for an existing row.
        No rows change if an upsert with this label is already committed.
        """
        if not self.has_load(label):
            self._merge(changes_df, label)
        self.publish()

    def publish(self) -> None:
        """Point `view` at the current version of each partition. Queries on the view prune all other versions."""
        if not self.view:
            return
        partition_expr = f"coalesce(CAST({self.storage.partition_by} AS string), '{_NULL_PARTITION}')"
        versions = [
            f"{path.partition('/')[0]}/{name}"
            for name, path in self._partitions().items()
        ]
        predicate = f"NOT {DELETED} AND concat('{LOAD_COLUMN}=', {LOAD_COLUMN}, '/', {partition_expr}) IN ({_format_sql_literals(versions)})"
        _define_view(
            self.storage, self.view, self.schema, predicate if versions else None
        )

    def has_load(self, label: str) -> bool:
        """Return whether an upsert with this label is committed."""
        return self.storage.has_load(label)

    def last_label(self) -> str | None:
        """Return the label of the latest upsert, if any."""
        load = self.storage.last_load()
        return load.label if load else None

    def obsolete_folders(self) -> list[str]:
        """List superseded partition paths. A retention job may delete them once their readers finish."""
        active_paths = {
            f"{self.storage.path}/{path}" for path in self._partitions().values()
        }
        written_paths = (
            path
            for load in self.storage.live_loads()
            for path in self._partitions_of(load).values()
        )
        return sorted(
            {f"{self.storage.path}/{path}" for path in written_paths} - active_paths
        )

    def _merge(self, changes_df: DataFrame, label: str) -> None:
        changes_df = changes_df.withColumns(
            {
                flag: F.lit(False)
                for flag in {DELETED, INSERTED} - set(changes_df.columns)
            }
        )
        existing_partitions = self._partitions()
        if not existing_partitions:
            self._write(self._placed(changes_df), existing_partitions, label)
            return
        try:
            may_exist = F.expr(f"{INSERTED} IS NOT TRUE")
            counts = dict(
                changes_df.persist()
                .groupBy(self._partition_name())
                .agg(F.count_if(may_exist))
                .collect()
            )
            affected = {
                name: existing_partitions[name]
                for name in counts
                if name in existing_partitions
            }
            updates_df = self._storable(
                changes_df.where(may_exist & self._partition_name().isin(*affected))
            )
            unchanged_df = self._kept(
                affected,
                updates_df.select(*self.keys),
                sum(counts[name] for name in affected),
            )
            self._write(
                unchanged_df.unionByName(self._placed(changes_df)),
                existing_partitions,
                label,
            )
        finally:
            changes_df.unpersist()

    def _kept(
        self, partitions: dict[str, str], changed_keys_df: DataFrame, key_count: int
    ) -> DataFrame:
        """Anti-join the given partitions against the `key_count` keys in `changed_keys_df`."""
        existing_df = self._read(partitions).withColumn(DELETED, F.lit(False))
        if key_count <= MAX_BROADCAST_KEYS:
            return self._storable(
                join_null_safe(
                    existing_df, F.broadcast(changed_keys_df), self.keys, "left_anti"
                )
            )
        candidates_df, unmatched_df = split_by_bloom_match(
            existing_df, changed_keys_df, self.keys, key_count
        )
        false_positives_df = join_null_safe(
            candidates_df, changed_keys_df, self.keys, "left_anti"
        )
        return self._storable(unmatched_df).unionByName(
            self._placed(false_positives_df)
        )

    def _storable(self, rows: DataFrame) -> DataFrame:
        return self.storage.conform(
            rows.withColumn(self.storage.partition_by, self._partition())
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the storage schema and, unless `arranged` is set, rebalance by the partition column."""
        rows = self._storable(rows)
        return (
            rows if self.arranged else rows.hint("rebalance", self.storage.partition_by)
        )

    def _write(
        self, rows: DataFrame, existing_partitions: dict[str, str], label: str
    ) -> None:
        """Write the manifest and rows. Tombstones are included so that an emptied partition gets a new version."""
        path = self.storage.next_folder("add", label)
        write_file(
            self.storage.spark,
            f"{path}/{_EARLIER_PARTITIONS_FILE}",
            json.dumps(existing_partitions).encode(),
        )
        self.storage.write_load(rows, path)

    def _read(self, partitions: dict[str, str]) -> DataFrame:
        rows = self.storage.read_folders(
            [f"{self.storage.path}/{path}" for path in partitions.values()]
        )
        return rows.where(~F.col(DELETED)).drop(
            LOAD_COLUMN, DELETED, KEY_RANGE, KEY_QUARTER
        )

    def _partition(self) -> Column:
        partition_fn = {KEY_RANGE: key_range, KEY_QUARTER: quarter_of}.get(
            self.storage.partition_by
        )
        return (
            partition_fn(self.keys[0])
            if partition_fn
            else F.col(self.storage.partition_by)
        )

    def _partition_name(self) -> Column:
        return F.coalesce(self._partition().cast("string"), F.lit(_NULL_PARTITION))

    def _touched_by(
        self, rows: DataFrame, partitions: dict[str, str]
    ) -> dict[str, str]:
        names = (
            rows.agg(F.collect_set(self._partition_name())).first()[0]
            if partitions
            else []
        )
        return {name: partitions[name] for name in names if name in partitions}

    def _partitions(self) -> dict[str, str]:
        """Map each partition to the path of its current version, relative to the table root."""
        if not (load := self.storage.last_load()):
            return {}
        previous_partitions = json.loads(
            read_file(self.storage.spark, f"{load.path}/{_EARLIER_PARTITIONS_FILE}")
        )
        return previous_partitions | self._partitions_of(load)

    def _partitions_of(self, load: Load) -> dict[str, str]:
        dir_names = (
            name for name in list_names(self.storage.spark, load.path) if "=" in name
        )
        return {
            unquote(name.partition("=")[2]): f"{load.path.rpartition('/')[2]}/{name}"
            for name in dir_names
        }


def key_range(key: str) -> Column:
    """Return the range partition expression for an integer key column."""
    return F.expr(f"pmod(coalesce({key}, 0) DIV {IDS_PER_RANGE}, {RANGE_FOLDERS})")


@contextmanager
def _unsorted_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer whose tasks keep one file open per partition instead of sorting their rows.

    It uses a separate session because other writes fail if `OPEN_FILES_SETTING` changes while they run.
    """
    spark = rows.sparkSession
    view = f"unsorted_{uuid4().hex}"
    writer_session = spark.newSession()
    for name, value in ({OPEN_FILES_SETTING: _OPEN_FILES} | spark.conf.getAll).items():
        if writer_session.conf.isModifiable(name) or not name.startswith("spark."):
            writer_session.conf.set(name, value)
    rows.createGlobalTempView(view)
    try:
        view_df = writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        yield view_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    finally:
        spark.catalog.dropGlobalTempView(view)


def _define_view(
    table: StoredTable, view: str, schema: str, predicate: str | None
) -> None:
    """Create or replace a filtered view over the table's files. Without a predicate, it is empty and reads no files."""
    query = _build_empty_query(schema)
    if predicate:
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in _parse_column_types(schema)
        )
        query = f"SELECT {columns} FROM parquet.`{table.path.replace('`', '``')}` WHERE {predicate}"
    table.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {view.rpartition('.')[0] or 'default'}"
    )
    table.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def _format_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(
        "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'" for value in values
    )


def _parse_column_types(schema: str) -> list[tuple[str, str]]:
    return [
        (field.name, field.dataType.simpleString()) for field in parse_schema(schema)
    ]


def _build_empty_query(schema: str) -> str:
    return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in _parse_column_types(schema))} WHERE false"
