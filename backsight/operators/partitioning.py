"""Repartitioning helpers for use before an explode or a high fan-out join.

Adaptive query execution coalesces partitions based on input size, which would leave such steps
with too few tasks. An explicit partition count prevents this.
"""

from pyspark.sql import DataFrame

from backsight.functions.columns import ColumnOrName


def repartition_by_keys(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Hash-partition by `keys`, using the greater of the shuffle partition count and `at_least`."""
    return df.repartition(max(get_shuffle_partitions(df), at_least), *keys)


def repartition_sorted(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort globally like `orderBy`, but keep the full number of shuffle partitions."""
    return df.repartitionByRange(
        get_shuffle_partitions(df), *order
    ).sortWithinPartitions(*order)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
