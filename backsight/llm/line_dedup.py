"""Line-level deduplication: remove repeated runs of lines from a corpus by winnowing over line hashes.

A window is the shortest run starting or ending at a given line that meets the removal threshold. The minimum
line hash in each window is its fingerprint, so any two copies of such a run share one (Schleimer et al., 2003).
Positions with a shared fingerprint are selected with a join and expanded to their surrounding windows.
Matching windows overlap, so together they cover the entire repeated run.

Matches are found by grouping windows rather than comparing positions pairwise, so the cost per copy stays
constant even for a passage that appears in a third of all documents.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from backsight.llm.groups import broadcast_if_small, row_key, with_group_totals
from backsight.llm.tasks import map_texts
from backsight.sources.scratch import stage

# Each entry holds a fingerprint, its surrounding lines, and the relative bounds of the windows that selected it.
_POSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "fingerprint": pa.int64(),
            "hashes": pa.list_(pa.int64()),
            "numbers": pa.list_(pa.int32()),
            "windows": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
        }
    )
)


def remove_duplicate_line_runs(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200
) -> DataFrame:
    """Remove repeated runs of at least `min_lines` lines or `min_bytes` bytes from `text`, keeping the first.

    Occurrences are ordered by `doc_id` (nulls last), then by starting line within the document.
    Rows that share an id are ordered by a hash of their text, and identical rows count as one document.
    Lines are split on line feeds, stripped of surrounding ASCII whitespace and compared by 64-bit hash.
    Blank lines are ignored when matching and are removed only if they fall inside a removed window.

    Returns all rows and columns, with `lines_deleted` added or replaced. Null texts stay null.
    """

    def winnow(texts: pa.StringArray) -> pa.Array:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [
                list(_fingerprint_positions(text, min_lines, min_bytes))
                for text in encoded_texts
            ],
            _POSITIONS_TYPE,
        )

    winnow_udf = map_texts(
        docs.sparkSession, winnow, from_arrow_type(_POSITIONS_TYPE).simpleString()
    )
    fingerprinted = docs.select(
        row_key().alias("key"), F.inline_outer(winnow_udf("text"))
    )
    positions = stage(fingerprinted.where(F.isnotnull("fingerprint")), "fingerprints")
    shared_fingerprints = stage(
        positions.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint"),
        "shared",
    )
    deletions = _find_duplicate_lines(
        _expand_to_windows(
            positions.join(
                broadcast_if_small(shared_fingerprints), "fingerprint", "semi"
            )
        )
    )

    rows = docs.drop("lines_deleted")
    with_deletions = rows.select(
        F.struct("*").alias("row"), row_key().alias("key")
    ).join(deletions, "key", "left")
    columns = {name: F.col("row")[name] for name in rows.columns}
    columns["text"] = _remove_lines(columns["text"], F.col("deleted"))
    columns["lines_deleted"] = F.coalesce(F.array_size("deleted"), F.lit(0)).cast(
        "long"
    )
    return with_deletions.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _fingerprint_positions(
    text: bytes, min_lines: int, min_bytes: int
) -> Iterator[tuple]:
    lines = {
        line_number: stripped
        for line_number, line in enumerate(text.split(b"\n"))
        if (stripped := line.strip())
    }
    line_numbers = list(lines)
    line_sizes = list(map(len, lines.values()))
    hashes = [xxh3_64_intdigest(line) - (1 << 63) for line in lines.values()]
    num_lines = len(line_sizes)
    windows_by_position = defaultdict(list)
    backward_windows = (
        (num_lines - stop, num_lines - start)
        for start, stop in _iter_windows(line_sizes[::-1], min_lines, min_bytes)
    )
    for window in sorted(
        {*_iter_windows(line_sizes, min_lines, min_bytes), *backward_windows}
    ):
        windows_by_position[min(range(*window), key=hashes.__getitem__)].append(window)
    for position, windows in windows_by_position.items():
        span_start, span_stop = windows[0][0], max(stop for _, stop in windows)
        relative_windows = [
            (start - span_start, stop - span_start) for start, stop in windows
        ]
        yield hashes[position], hashes[span_start:span_stop], line_numbers[
            span_start:span_stop
        ], relative_windows


def _iter_windows(
    line_sizes: list[int], min_lines: int, min_bytes: int
) -> Iterator[tuple[int, int]]:
    stop = window_bytes = 0
    for start in range(len(line_sizes)):
        while stop - start < min_lines and window_bytes < min_bytes:
            if stop == len(line_sizes):
                return
            window_bytes += line_sizes[stop]
            stop += 1
        yield start, stop
        window_bytes -= line_sizes[start]


def _expand_to_windows(positions: DataFrame) -> DataFrame:
    """Explode each position into one row per window, with its content hash and first and last line numbers."""
    start, stop = F.col("start"), F.col("stop")
    return positions.select("*", F.inline("windows")).select(
        "key",
        F.xxhash64(F.slice("hashes", start + 1, stop - start)).alias("content"),
        F.col("numbers")[start].alias("first"),
        F.col("numbers")[stop - 1].alias("last"),
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return, per document, the line numbers covered by windows that duplicate an earlier window."""
    position = F.struct("key", "first")
    with_earliest = with_group_totals(
        windows, "content", position, earliest=(F.min, position)
    )
    duplicates = with_earliest.where(position > F.col("earliest"))
    line_numbers = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("first", "last")))
    )
    deletions = stage(
        duplicates.groupBy("key").agg(line_numbers.alias("deleted")), "deleted-lines"
    )
    return broadcast_if_small(deletions, counted_as=1 + F.size("deleted") / 16)


def _remove_lines(text: Column, deleted_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), deleted_lines
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Wrap the lines in a single-element array so the text is split once instead of once per line.
    return F.when(deleted_lines.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    )
