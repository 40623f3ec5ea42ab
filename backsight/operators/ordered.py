"""Window functions that stay parallel under data skew.

A Spark window sorts each group in a single task, so `OrderedGroups` detects skewed groups first.
Non-skewed groups use a plain window. Skewed groups are split into consecutive slices that are processed
in parallel, and values that cross a slice boundary are derived from a few rows per slice. Boundaries
are estimated, but they only affect how work is distributed: results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from backsight.operators.joins import join_null_safe
from backsight.sources.scratch import stage

SLICE_ROWS_SETTING = "spark.backsight.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Maximum number of slice boundaries. Bounds every broadcast in this module at the cost of larger slices.
MAX_CUTS = 65_536

SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered within each group by `order`, ascending.

    `order` must be unique within a group. Null keys form a group like any other. Rows of skewed
    groups, if any, are held in `crowded` with a `SLICE_COLUMN`; all other rows are in `ordinary`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    crowded: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        stand_in: DataFrame | None = None,
    ) -> OrderedGroups:
        """Detect the skewed groups in `df` and split them into slices.

        This scans the key columns eagerly. If `df` is expensive to compute, stage it first, or
        pass a cheaper `stand_in` with roughly the same values in the `keys` and `order` columns.
        """
        slicing = _find_slice_boundaries(
            df if stand_in is None else stand_in, keys, order
        )
        if slicing is None:
            return cls(keys, order, df)
        boundaries, max_boundaries = slicing
        non_skewed = join_null_safe(
            df, F.broadcast(boundaries.select(*keys)), keys, "left_anti"
        )
        skewed = _assign_slices(
            join_null_safe(df, F.broadcast(boundaries), keys), order, max_boundaries
        )
        return cls(keys, order, non_skewed, stage(skewed, "crowded-groups"))

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded.drop(SLICE_COLUMN))
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`. Subsequent operations see only the remaining rows."""
        return self._update(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def shift(self, **shifts: tuple[str, int]) -> OrderedGroups:
        """Add a lead column for each `name=(column, offset)`, or a lag column if `offset` is negative."""
        group_window = self._window()
        slice_window = self._window(SLICE_COLUMN)
        max_offset = max(abs(offset) for _, offset in shifts.values())

        def transform_groups(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: F.lead(*spec).over(group_window)
                    for name, spec in shifts.items()
                }
            )

        def lead_struct(name: str, window: WindowSpec) -> Column:
            # Wrap the value in a struct to distinguish a null value from a missing row.
            column, offset = shifts[name]
            return F.lead(F.struct(F.col(column).alias("value")), offset).over(window)

        def transform_slices(df: DataFrame) -> DataFrame:
            near_boundary = (
                F.lag(SLICE_COLUMN, max_offset).over(slice_window).isNull()
                | F.lead(SLICE_COLUMN, max_offset).over(slice_window).isNull()
            )
            df = df.withColumns(
                {
                    "_near_cut": near_boundary,
                    **{name: lead_struct(name, slice_window) for name in shifts},
                }
            )
            df = stage(df, "shifted-slices")
            # A neighbour across a boundary is also near that boundary, so only boundary rows are needed here.
            boundary_rows = df.where("_near_cut").withColumns(
                {
                    name: F.coalesce(name, lead_struct(name, group_window))
                    for name in shifts
                }
            )
            df = df.where("NOT _near_cut").unionByName(boundary_rows).drop("_near_cut")
            return df.withColumns({name: F.col(name)["value"] for name in shifts})

        return self._update(transform_groups, transform_slices)

    def number(self, name: str, per: Sequence[str] = ()) -> OrderedGroups:
        """Add a 1-based row number within each group, further partitioned by the `per` columns."""
        return self.running_sum(name, F.lit(1), per)

    def running_sum(
        self, name: str, value: Column, per: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add the inclusive running sum of a non-null `value` within each group, further partitioned by `per`."""
        return self._running(
            name,
            F.sum,
            value,
            per,
            lambda current, preceding: current + F.zeroifnull(preceding),
        )

    def running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the inclusive running maximum of `value` within each group, ignoring nulls."""
        return self._running(name, F.max, value, (), F.greatest)

    def overall(self, name: str, aggregate: Column) -> OrderedGroups:
        """Add an aggregate over the whole group to each of its rows."""

        def transform_slices(df: DataFrame) -> DataFrame:
            per_group = df.groupBy(*self.keys).agg(aggregate.alias(name))
            return join_null_safe(df, F.broadcast(per_group), self.keys)

        return self._update(
            lambda df: df.withColumn(
                name, aggregate.over(Window.partitionBy(*self.keys))
            ),
            transform_slices,
        )

    def _running(
        self,
        name: str,
        fold: Callable[[Column], Column],
        value: Column,
        per: Sequence[str],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        def running_agg(*extra_keys: str) -> Column:
            return fold(value).over(
                self._window(*extra_keys).rowsBetween(Window.unboundedPreceding, 0)
            )

        def transform_slices(df: DataFrame) -> DataFrame:
            keys = [*self.keys, *per]
            preceding_slices = (
                Window.partitionBy(*keys)
                .orderBy(SLICE_COLUMN)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            prefix_aggs = (
                df.groupBy(*keys, SLICE_COLUMN)
                .agg(fold(value).alias("_earlier"))
                .withColumn("_earlier", fold(F.col("_earlier")).over(preceding_slices))
            )
            df = join_null_safe(
                df,
                prefix_aggs if per else F.broadcast(prefix_aggs),
                [*keys, SLICE_COLUMN],
            )
            return df.withColumn(
                name, combine(running_agg(*per, SLICE_COLUMN), F.col("_earlier"))
            ).drop("_earlier")

        return self._update(
            lambda df: df.withColumn(name, running_agg(*per)), transform_slices
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _update(
        self,
        transform_groups: Callable[[DataFrame], DataFrame],
        transform_slices: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        skewed = None if self.crowded is None else transform_slices(self.crowded)
        return replace(self, ordinary=transform_groups(self.ordinary), crowded=skewed)


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return the sorted slice boundaries (`_cuts`) per group and their approximate maximum count per group.

    Only groups large enough to fill two slices are included. Returns None if there are none.
    """
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    positions = df.select(*keys, F.struct(*order).alias("_position"))

    sample_counts = (
        positions.sample(samples_per_slice / rows_per_slice, seed=0)
        .groupBy(*keys)
        .count()
    )
    total, largest = (
        sample_counts.where(F.col("count") >= 2 * samples_per_slice)
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if total is None:
        return None

    # Aim well below MAX_CUTS. Reaching the limit would only make some slices larger.
    scale_factor = max(1.0, 2 * total / samples_per_slice / MAX_CUTS)
    group_window = Window.partitionBy(*keys)
    boundaries = (
        positions.sample(samples_per_slice / rows_per_slice / scale_factor, seed=0)
        .withColumn("_rank", F.row_number().over(group_window.orderBy("_position")))
        .withColumn("_probes", F.count("*").over(group_window))
        .where(
            (F.col("_probes") >= 2 * samples_per_slice)
            & (F.col("_rank") % samples_per_slice == 0)
        )
        .limit(MAX_CUTS)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )
    return (
        stage(boundaries, "cuts"),
        int(largest / samples_per_slice / scale_factor) + 1,
    )


def _assign_slices(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Set each row's slice to the number of boundaries at or before it.

    Uses a binary search with one projection per step.
    """
    df = df.withColumn(SLICE_COLUMN, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length() + 1)):
        candidate = F.col(SLICE_COLUMN) + (1 << bit)
        boundary_reached = F.try_element_at("_cuts", candidate) <= F.struct(*order)
        df = df.withColumn(
            SLICE_COLUMN,
            F.when(boundary_reached, candidate).otherwise(F.col(SLICE_COLUMN)),
        )
    return df.drop("_cuts")
