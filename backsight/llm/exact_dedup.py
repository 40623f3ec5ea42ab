"""Exact deduplication with a two-pass Bloom prefilter, using only DataFrame functions.

The first pass inserts each text's hash into a blocked Bloom filter and keeps the bits that were
set more than once. The second probes those bits for every row. Rows that don't match are
guaranteed unique and skip the shuffle; only duplicate candidates are shuffled and compared.

Texts are duplicates if they are identical after removing ASCII whitespace, with null treated as empty.
The row with the most code points is kept, with ties broken by the smallest `doc_id`, nulls last.
Fully identical rows are treated like any other duplicates, so exactly one of them is kept.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backsight.llm.groups import with_group_totals
from backsight.sources.scratch import stage

WHITESPACE = " \t\n\v\f\r"
BITS_PER_TEXT = 4
MAX_BROADCAST_WORDS = 1 << 22


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the text with ASCII whitespace removed."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITESPACE,
        F.coalesce(text, F.lit("")),
    )
    return F.sha2(normalized, 256)


def find_duplicate_groups(
    docs: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row. Other columns are ignored."""
    text = F.col("text")
    digests = stage(
        docs.select(
            "doc_id",
            _text_length(text).alias("size"),
            text_digest(text).alias("digest"),
        ),
        "digests",
    )
    unique, candidates = split_by_bloom_filter(digests, digests, broadcast_words)

    sort_key = _dedup_sort_key(F.col("size"), F.col("doc_id"))
    with_totals = with_group_totals(
        candidates,
        "digest",
        "doc_id",
        best=(F.min, sort_key),
        group_size=(F.sum, F.lit(1)),
    )
    is_first_in_bucket = (
        F.row_number().over(Window.partitionBy("digest", "_salt").orderBy(sort_key))
        == 1
    )
    is_kept = is_first_in_bucket & (sort_key == F.col("best"))
    return (
        unique.select("doc_id", "doc_id", F.lit(1).cast("long"), F.lit(True), "digest")
        .union(
            with_totals.select("doc_id", "best.doc_id", "group_size", is_kept, "digest")
        )
        .toDF("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_duplicates(
    docs: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Deduplicate documents, preserving all columns. Texts the Bloom filter proves unique are never shuffled."""
    hashed = docs.select(
        F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest")
    )
    unique, candidates = split_by_bloom_filter(
        hashed, stage(hashed.select("digest"), "digests"), broadcast_words
    )
    best_row = F.min_by(
        "row", _dedup_sort_key(_text_length(F.col("row.text")), F.col("row.doc_id"))
    )
    return unique.select("row.*").union(
        candidates.groupBy("digest").agg(best_row.alias("row")).select("row.*")
    )


def split_by_bloom_filter(
    df: DataFrame, digests: DataFrame, broadcast_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `digest` is guaranteed unique in `digests` and duplicate candidates.

    The filter is built with one 64-bit word per row. Its repeated bits are then folded into at most
    `broadcast_words` words to bound the broadcast size. Too few words increase false positives but
    never affect correctness; allow one word for every eight texts that have duplicates.
    """
    word_index = _word(max(1, digests.count()))
    mask = _bloom_mask()
    filter_words = digests.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("seen"),
        F.bit_xor(mask).alias("odd"),
        F.sum(F.bit_count(mask)).alias("hits"),
    )
    # If one hit per odd-parity bit and two per even-parity bit account for all hits, only the latter are repeated.
    even_parity_bits = F.col("seen").bitwiseXOR(F.col("odd"))
    hits_match_parity = F.col("hits") == F.bit_count("odd") + 2 * F.bit_count(
        even_parity_bits
    )
    repeated_bits = (
        filter_words.withColumn(
            "bits", F.when(hits_match_parity, even_parity_bits).otherwise(F.col("seen"))
        )
        .where(F.col("bits") != 0)
        .groupBy((F.col("word") % broadcast_words).alias("slot"))
        .agg(F.bit_or("bits").alias("bits"))
    )
    probed = df.join(
        F.broadcast(repeated_bits),
        word_index % broadcast_words == F.col("slot"),
        "left",
    )
    is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed.where(~is_candidate).select(*df.columns), probed.where(
        is_candidate
    ).select(*df.columns)


def _digest_slice_to_long(start: int, length: int) -> Column:
    return F.conv(F.substring("digest", start, length), 16, 10).cast("long")


def _word(num_words: int) -> Column:
    return _digest_slice_to_long(1, 15) % num_words


def _bloom_mask() -> Column:
    positions = [
        (_digest_slice_to_long(17 + 2 * i, 2) % 64).cast("int")
        for i in range(BITS_PER_TEXT)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _text_length(text: Column) -> Column:
    return F.coalesce(F.length(text), F.lit(0))


def _dedup_sort_key(text_length: Column, doc_id: Column) -> Column:
    return F.struct(
        (-text_length).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
    )
