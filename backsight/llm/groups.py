"""Helpers for joining group-level values onto rows when keys are heavily skewed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backsight.operators.partitioning import get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000


def row_key() -> Column:
    """Return a non-null document key that tolerates null or duplicate IDs. It sorts by ID, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def broadcast_if_small(df: DataFrame, counted_as: Column | None = None) -> DataFrame:
    """Add a broadcast hint if a staged DataFrame has at most `MAX_BROADCAST_ROWS` rows, else leave it to a shuffle.

    Rows are assumed to hold a few numbers. For wider rows, pass `counted_as` to weight each as several rows.
    """
    row_count = (
        df.count() if counted_as is None else df.agg(F.sum(counted_as)).first()[0] or 0
    )
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def with_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    """Add `_salt`, with as many buckets as there are shuffle partitions. It increases with `xxhash64(salt_by)`."""
    upper_bits = F.shiftright(F.xxhash64(salt_by), 32) + (1 << 31)
    return df.withColumn(
        "_salt", F.shiftright(upper_bits * get_shuffle_partitions(df), 32).cast("int")
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    **aggs: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add per-`key` aggregates to each row, keeping the `_salt` column. `key` must not be null.

    Each aggregate is a (function, value) pair whose function can also merge its own partial results,
    such as sum or min. Each task sees at most one salt bucket of a group, or one row per bucket.
    """
    salted = with_salt(df, salt_by)
    partials = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    key_window = Window.partitionBy(key)
    merged = partials.withColumns(
        {
            name: agg_fn(F.col(name)).over(key_window)
            for name, (agg_fn, _) in aggs.items()
        }
    )
    return salted.join(merged, [key, "_salt"])


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Compute `df.join(lookup, key, how)`, salting to spread hot keys across tasks. `lookup` must be unique by key."""
    salted = with_salt(df, salt_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")
