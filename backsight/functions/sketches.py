"""Approximate distinct counts using HyperLogLog sketches, which can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%. Small sets are stored sparsely and are nearly exact.
REGISTER_BITS = 14


def distinct_sketch(id_col: str) -> Column:
    """Aggregate the IDs into a HyperLogLog sketch."""
    return F.hll_sketch_agg(id_col, REGISTER_BITS)


def estimate_distinct(sketch_col: str) -> Column:
    """Merge the sketches in a group and estimate the number of distinct IDs."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
