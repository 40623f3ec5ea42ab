"""Deduplication, upserts and change detection for table refreshes. This module performs no I/O."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backsight.functions.columns import is_distinct_from
from backsight.functions.dates import timestamp_ntz_lit
from backsight.operators.joins import join_null_safe

DELETED, INSERTED = "deleted", "_inserted"


def with_updated_at(df: DataFrame, run_at: datetime) -> DataFrame:
    """Set `updated_at` to the run timestamp."""
    return df.withColumn("updated_at", timestamp_ntz_lit(run_at))


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest version for each key, ranked by `order` descending."""
    return _with_version_rank(versions, keys, order).where("_age = 1").drop("_age")


def superseded(
    versions: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the older versions that `get_latest_versions` drops."""
    return _with_version_rank(versions, keys, order).where("_age > 1").drop("_age")


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`. Keys containing null match only if `nulls_match`."""
    if nulls_match:
        return join_null_safe(left, right.select(*keys), keys, "left_anti")
    return left.join(right.select(*keys), list(keys), "left_anti").selectExpr(
        *left.columns
    )


def select_new_or_current(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    current_month: date,
    nulls_match: bool = False,
) -> DataFrame:
    """Select the rows to append to a versioned monthly table: new keys and all current-month rows."""
    return anti_join(
        incoming,
        existing.where(F.col("month_start") != current_month),
        keys,
        nulls_match,
    )


def upsert_rows(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Upsert `incoming` into `existing`, replacing matched rows and keeping unmatched ones."""
    return anti_join(existing, incoming, keys, nulls_match).unionByName(incoming)


def compute_changes(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the changes that turn `existing` into `incoming`, using null-safe comparisons throughout.

    Returns the incoming rows that are new or differ in `compare_cols` (by default, all non-key
    columns), plus the keys found only in `existing`, with `deleted` set to true.
    """
    values = F.struct(
        *(compare_cols or [column for column in incoming.columns if column not in keys])
    )
    joined = join_null_safe(
        incoming.withColumn("_fresh", F.lit(True)),
        existing.select(*keys, values.alias("_stored")),
        keys,
        "full",
    )
    is_deleted = F.col("_fresh").isNull()
    return (
        joined.where(is_deleted | is_distinct_from(values, "_stored"))
        .withColumn(DELETED, is_deleted)
        .drop("_fresh", "_stored")
    )


def _with_version_rank(
    versions: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Rank each key's versions, latest first. A key has at most one version per run."""
    return versions.withColumn(
        "_age",
        F.row_number().over(Window.partitionBy(*keys).orderBy(*map(F.desc, order))),
    )
