"""Current and point-in-time access to the source tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.functions.dates import timestamp_ntz_lit
from backsight.sources.schemas import SCHEMAS, check_schema, parse_schema

CATALOG_PREFIX = "catalog:"


class Tables(Protocol):
    """Source tables by name: a `Warehouse`, or a plain dict of DataFrames."""

    def __getitem__(self, table_name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Warehouse:
    """The source tables in one location, validated against their declared schemas on first access.

    `location` is a directory with one `<table>.parquet` file or directory per table, or
    `catalog:<database>` for tables in the session catalog.
    """

    spark: SparkSession
    location: str
    seen_at: datetime | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name not in self._opened:
            self._opened[table_name] = self._open(table_name)
        df = self._opened[table_name]
        if self.seen_at and "loaded_at" in df.columns:
            return df.where(F.col("loaded_at") <= timestamp_ntz_lit(self.seen_at))
        if self.seen_at and "created_date" in df.columns:
            return df.where(F.col("created_date") <= self.seen_at.date())
        return df

    def as_of(self, cutoff: datetime) -> Warehouse:
        """Return a snapshot that excludes rows loaded after `cutoff` and opportunities created after that date."""
        return replace(self, seen_at=cutoff)

    def replay(
        self, run_times: Sequence[datetime]
    ) -> Iterator[tuple[Warehouse, datetime]]:
        """Yield a (snapshot, run time) pair per run. The last run represents the present, so no cutoff is added."""
        *earlier_run_times, latest_run_time = run_times
        for run_at in earlier_run_times:
            yield self.as_of(run_at), run_at
        yield self, latest_run_time

    def _open(self, table_name: str) -> DataFrame:
        return open_table(
            self.spark,
            get_table_location(self.location, table_name),
            table_name,
            SCHEMAS[table_name],
        )


def get_table_location(location: str, table_name: str) -> str:
    """Return a table's location within a directory or `catalog:<database>`."""
    return (
        f"{location}.{table_name}"
        if location.startswith(CATALOG_PREFIX)
        else f"{location}/{table_name}.parquet"
    )


def open_table(
    spark: SparkSession, location: str, table_name: str, schema: str
) -> DataFrame:
    """Read the declared columns from a Parquet path or `catalog:<name>`. Raise an error if a column is missing."""
    declared_schema = parse_schema(schema)
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
        check_schema(table_name, df.schema, schema)
    else:
        check_schema(table_name, spark.read.parquet(location).schema, schema)
        df = spark.read.schema(declared_schema).parquet(location)
    return df.to(declared_schema)


def validate_tables(tables: Tables, table_names: Iterable[str]) -> None:
    """Validate the schemas of the given tables up front, so that a job fails before its first write.

    Opening a table mostly waits on file listing, so the tables are opened concurrently.
    """
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(lambda name: check_schema(name, tables[name].schema), table_names)
        )
