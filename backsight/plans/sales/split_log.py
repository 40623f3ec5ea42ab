"""Skew handling that splits the change log into hot keys and all other opportunities.

Aggregating the log by day and then partitioning by opportunity takes two shuffles. Only hot keys
need the first. All other changes can be partitioned by opportunity directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backsight.functions.columns import is_true
from backsight.operators.ordered import DEFAULT_SLICE_ROWS, SLICE_ROWS_SETTING
from backsight.plans.sales.fields import TRACKED_FIELDS, TrackedField
from backsight.sources.scratch import stage

# Only the largest hot keys are isolated. Any key beyond this limit has at most 1 / MAX_FLOODS of all changes.
MAX_FLOODS = 10_000

# An opportunity is a hot key if its change count exceeds this fraction of the slice size.
_HOT_KEY_SHARE = 0.1


@dataclass(frozen=True)
class SkewSplitLog:
    """A change log split by opportunity into hot key rows (`floods`) and all other rows (`ordinary`).

    The split affects only how work is distributed, not the result. The aggregation that counts changes
    also produces `flags`: the tracked fields' missing-history flags for each opportunity in the log.
    """

    ordinary: DataFrame
    floods: DataFrame
    flags: DataFrame

    @classmethod
    def of(cls, change_log: DataFrame) -> SkewSplitLog:
        """Split the log by eagerly counting changes per opportunity and staging the hot key rows."""
        change_counts = change_log.groupBy("opportunity_id").agg(
            F.count("*").alias("changes"), *missing_history_aggregates(TRACKED_FIELDS)
        )
        change_counts = stage(change_counts, "change-counts")
        slice_rows = int(
            change_log.sparkSession.conf.get(
                SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)
            )
        )
        hot_key_counts = change_counts.where(
            F.col("changes") > int(_HOT_KEY_SHARE * slice_rows)
        )
        hot_keys = [
            row.opportunity_id
            for row in hot_key_counts.orderBy(F.desc("changes"))
            .limit(MAX_FLOODS)
            .collect()
        ]

        key = F.col("opportunity_id")
        is_hot_key = is_true(key.isin(hot_keys)) | (
            key.isNull() & F.lit(None in hot_keys)
        )
        hot_key_changes = (
            stage(change_log.where(is_hot_key), "floods")
            if hot_keys
            else change_log.limit(0)
        )
        return cls(
            change_log.where(~is_hot_key),
            hot_key_changes,
            change_counts.drop("changes"),
        )


def missing_history_aggregates(fields: Sequence[TrackedField]) -> list[Column]:
    """Return one aggregate expression per field that is true when the group has no log rows for that field."""
    return [
        F.bool_and(~is_true(field.is_changed)).alias(field.no_history_flag)
        for field in fields
    ]
