"""Union and join helpers, including null-safe and skew-aware joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. Bounds the broadcast at the cost of more false positives.
MAX_FILTER_WORDS = 1 << 20

_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how.startswith(("full", "right", "outer")):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate to be joined back to rows that have a hot key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    and an aggregate on the join key does not. An extra shuffle makes the split possible.
    """
    return aggregated.hint("rebalance")


def matching(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large stored table to `batch` on `keys`.

    The batch's key ranges are collected first and pushed down as filters. The scan can then skip whole
    partitions and pages, and rows outside the ranges are never shuffled.
    """
    key_ranges = batch.agg(*(F.array(F.min(key), F.max(key)) for key in keys)).first()
    for key, (min_value, max_value) in zip(keys, key_ranges):
        df = df.where(F.col(key).between(min_value, max_value))
    return df.join(
        prepare_for_skew_join(batch.select(*keys).distinct()), list(keys), "left_semi"
    )


def split_by_bloom_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `keys` may occur in `lookup` and definite non-matches.

    Uses a Bloom filter sized for `num_keys` keys. It has no false negatives, even for null keys, but
    allows false positives, so an exact join must follow. Both sides must have the same key types.
    """
    num_words = min(num_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(
        f"shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {num_words}"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_match).select(*df.columns), probed.where(
        ~might_match
    ).select(*df.columns)


def not_in(df: DataFrame, key: str, excluded: DataFrame) -> DataFrame:
    """Return the rows for which SQL's `key NOT IN (SELECT key FROM excluded)` is true.

    Any null in `excluded` rejects every row, and a null key is kept only if `excluded` is empty.
    Spark's built-in NOT IN broadcasts all of `excluded`; this shuffles it, so it can be any size.
    """
    has_no_nulls = excluded.agg(F.bool_and(F.col(key).isNotNull())).scalar()
    passes_null_check = has_no_nulls.isNull() | (has_no_nulls & F.col(key).isNotNull())
    return (
        df.join(excluded.select(key).distinct(), key, "left_anti")
        .where(passes_null_check)
        .select(*df.columns)
    )
