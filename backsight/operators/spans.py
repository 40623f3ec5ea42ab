"""Flatten and compare spans: half-open intervals of calendar positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backsight.functions.columns import is_distinct_from
from backsight.operators.joins import union_all
from backsight.operators.partitioning import repartition_by_keys


def flatten_spans(spans: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Flatten each key's spans into non-overlapping spans, taking the maximum of each value column.

    A span covers the positions `start <= n < stop`. Uncovered positions produce no row.
    The result is equivalent to a GROUP BY on key and position, but needs only one row per change.

    Each key's distinct, non-empty spans are collected into one row. Positions are bounded by the
    calendar, so that row stays small as long as few of a key's spans have a value at any one position.
    """
    collected = (
        spans.where("start < stop")
        .groupBy(key)
        .agg(F.collect_set(F.struct("start", "stop", *value_cols)).alias("spans"))
        .withColumn("edges", F.sort_array(F.array_union("spans.start", "spans.stop")))
    )
    segments = F.transform(
        "edges",
        lambda boundary, index: F.struct(
            boundary.alias("start"),
            F.get("edges", index + 1).alias("stop"),
            F.filter(
                "spans",
                lambda span: (span["start"] <= boundary) & (boundary < span["stop"]),
            ).alias("covering"),
        ),
    )
    return (
        collected.select(key, F.inline(segments))
        .where(F.size("covering") > 0)
        .select(
            key,
            "start",
            "stop",
            *(F.array_max(f"covering.{column}").alias(column) for column in value_cols),
        )
    )


def diff_spans(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the spans where two tables of non-overlapping spans differ.

    The `before` and `after` structs hold each side's `columns`, and are null where that side has no span.
    """
    sides = {"before": before, "after": after}
    dfs = [
        spans.select(key, "start", "stop", F.struct(*columns).alias(side))
        for side, spans in sides.items()
    ]
    return flatten_spans(
        repartition_by_keys(union_all(dfs), key), key, list(sides)
    ).where(is_distinct_from(*sides))
