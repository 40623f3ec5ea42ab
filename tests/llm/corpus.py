"""Small test corpora. All texts, names and numbers are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_dir

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "\n\n\n",
    "12345 !!!",
    "x",
    "It's we'LL don't  'll\n\n  two  spaces \u00a0 \u2003em \u3000 \x1c\x85 end  ",
    "ΟΔΟΣ İstanbul ß e\u0301 <\u0338 \u0301 日本語のテキスト 𝒳𐐀 🙂🙂 \x00 nul \ufffd",
    "<|endoftext|> and <|startoftext|>",
    "a" * 3000,
    "word " * 3000,
]
# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "rank",
    "salt",
    "_salt",
    "count",
    "digest",
    "node",
    "features",
    "prediction",
    "cell",
    "a.b",
)


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate space-separated random words from the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the `documents` schema from (doc_id, text) or (doc_id, text, lang) tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test for name collisions."""
    return with_colliding_columns(
        spark.createDataFrame(documents_table(rows)).repartition(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in `COLLIDING_COLUMNS`, with its name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def preserves_colliding_columns(table: pa.Table) -> bool:
    """Return whether the columns added by `with_colliding_columns` are unchanged."""
    return all(set(table[name].to_pylist()) == {name} for name in COLLIDING_COLUMNS)


def write_documents(directory: Path, rows: Iterable[tuple]) -> str:
    """Write the rows to `documents.parquet` in the directory and return the directory path."""
    pq.write_table(documents_table(rows), directory / "documents.parquet")
    return str(directory)


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def build_edge_case_rows(scale: str = "sf0.001") -> list[tuple]:
    """Return (doc_id, text) rows for the sample documents, the edge-case texts and one very long text."""
    edge_cases = [*EDGE_CASE_TEXTS, generate_text(Random(0), 200_000)]
    return [
        *read_sample_rows("documents", "doc_id", "text", scale=scale),
        *enumerate(edge_cases, -len(edge_cases)),
    ]
