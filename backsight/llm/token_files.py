"""Token ids stored as Arrow IPC stream files of fixed-length sequences that training jobs can memory-map.

Documents are concatenated in `doc_id` order and packed into sequences. Each task writes one shard,
and only the last sequence of a shard is padded. Each shard row contains:

- `input_ids` and `attention_mask`: fixed-size lists; the mask is false on padding;
- `doc_ids` and `doc_ends`: the documents that end in the sequence, and their exclusive end offsets.

Each task attempt writes to a unique file. The `manifest` Parquet table, committed by Spark, lists only
files from successful attempts, so a lost executor can't leave a partial shard in the dataset.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from backsight.llm.tasks import prepare_tasks, text_slices
from backsight.llm.tokenizing import ID_TYPE, Vocabulary, document_encoder
from backsight.operators.partitioning import repartition_by_keys

_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the shards and manifest to `output_dir`.

    `output_dir` must be a new directory accessible to all executors. Null text is treated as empty and
    produces only `end_id`. Rows are not deduplicated; ties on `doc_id` are broken by a hash of the text,
    and null ids sort last. Other columns are ignored. Empty input produces an empty manifest. Token ids
    are stored as uint16 if the vocabulary fits, otherwise as uint32.
    """
    spark = docs_df.sparkSession
    prepare_tasks(spark)
    vocabulary = Vocabulary.send(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_dtype = np.dtype(np.uint16 if max_token_id < 1 << 16 else np.uint32)
    location = _to_absolute_path(output_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid4().hex}.arrows"
        file_system, root = _resolve_arrow_filesystem(location)
        file_system.create_dir(root)
        with file_system.open_output_stream(f"{root}/{file_name}") as sink:
            writer = _ShardWriter(sink, id_dtype, sequence_length, sequences_per_batch)
            for batch in chain([first_batch], batches):
                row_offset = 0
                for texts in text_slices(batch["text"]):
                    token_ids, offsets = document_encoder(vocabulary).encode(
                        texts, end_id
                    )
                    writer.add(
                        batch["doc_id"].slice(row_offset, len(texts)),
                        token_ids,
                        offsets[1:],
                    )
                    row_offset += len(texts)
            summary = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, "file": file_name, **summary}], _MANIFEST_SCHEMA
        )

    sort_keys = [F.col("doc_id").asc_nulls_last(), "tie"]
    keyed_df = docs_df.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(
        write_shard, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{location}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard, with its global token offset (`start`) and sequence offset (`first_sequence`)."""
    shards_df = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{_to_absolute_path(path)}/manifest"
    )
    window = Window.orderBy("shard")
    count_cols = {"start": "n_tokens", "first_sequence": "n_sequences"}
    return shards_df.withColumns(
        {name: F.sum(col).over(window) - F.col(col) for name, col in count_cols.items()}
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    prepare_tasks(spark)
    location = _to_absolute_path(path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_arrow_filesystem(location)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_stream(f"{root}/{shard['file']}") as source:
                yield from _read_document_batches(
                    pa.ipc.open_stream(source), shard["start"]
                )

    # Use a fixed partition count: AQE would underestimate the work from the manifest's small size.
    shards_df = repartition_by_keys(read_manifest(spark, path).select("file", "start"))
    return shards_df.mapInArrow(read_shards, from_arrow_schema(_DOCUMENT_SCHEMA))


class MappedShard:
    """Memory-mapped random access to the sequences of a shard on a mounted disk, using its manifest `batch_offsets`."""

    def __init__(self, path: str, batch_offsets: Sequence[int]):
        with pa.memory_map(path) as source:
            self._content = source.read_buffer()
        self._schema = pa.ipc.read_schema(self._content)
        self._offsets = batch_offsets
        self._batch_sequences = len(self._batch(0))

    def __len__(self) -> int:
        return (len(self._offsets) - 1) * self._batch_sequences + len(self._batch(-1))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views of the mapped file."""
        batch_index, row = divmod(range(len(self))[index], self._batch_sequences)
        batch = self._batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def _batch(self, batch_index: int) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(
            self._content.slice(self._offsets[batch_index]), self._schema
        )


class _ShardWriter:
    """Packs a stream of documents into batches of sequences, buffering less than one batch between calls."""

    def __init__(
        self,
        sink: pa.NativeFile,
        id_dtype: np.dtype,
        length: int,
        sequences_per_batch: int,
    ):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._sink, self._stream = sink, pa.ipc.new_stream(sink, self._schema)
        self._length = length
        self._batch_ids = length * sequences_per_batch
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self._summary = {"n_tokens": 0, "n_sequences": 0, "batch_offsets": []}

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, end_offsets + len(self._ids)])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        while len(self._ids) >= self._batch_ids:
            self._write(self._batch_ids)

    def finish(self) -> dict:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()
        return self._summary

    def _write(self, n_tokens: int) -> None:
        padding = (0, -n_tokens % self._length)
        n_sequences = -(-n_tokens // self._length)
        doc_offsets = np.searchsorted(
            self._ends, np.arange(n_sequences + 1) * self._length, "right"
        ).astype(np.int32)
        n_docs = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(
                np.pad(self._ids[:n_tokens], padding), self._length
            ),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(n_tokens, bool), padding), self._length
            ),
            pa.ListArray.from_arrays(doc_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                doc_offsets,
                ((self._ends[:n_docs] - 1) % self._length + 1).astype(np.int32),
            ),
        ]
        batch = pa.record_batch(columns, schema=self._schema)
        self._stream.write_batch(batch)
        self._summary["batch_offsets"].append(
            self._sink.tell() - pa.ipc.get_record_batch_size(batch)
        )
        self._summary["n_tokens"] += n_tokens
        self._summary["n_sequences"] += n_sequences
        self._ids, self._doc_ids, self._ends = (
            self._ids[n_tokens:],
            self._doc_ids[n_docs:],
            self._ends[n_docs:] - n_tokens,
        )


def _read_document_batches(
    stream: pa.ipc.RecordBatchStreamReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    length = stream.schema.field("input_ids").type.list_size
    pending_ids = np.empty(0, ID_TYPE)
    for batch in stream:
        ends = (
            pc.list_parent_indices(batch["doc_ends"]).to_numpy() * length
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.concatenate([[0], ends + len(pending_ids)])
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        token_ids = np.concatenate(
            [pending_ids, unpadded_ids.to_numpy()], dtype=ID_TYPE
        )
        doc_bytes = [
            token_ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]
        columns = [
            batch["doc_ids"].flatten(),
            token_offset + offsets[:-1],
            np.diff(offsets),
            doc_bytes,
        ]
        yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)
        pending_ids = token_ids[offsets[-1] :]
        token_offset = token_offset + offsets[-1]


def _to_absolute_path(path: str) -> str:
    """Return an absolute location that resolves identically in Spark, in Arrow and on every executor."""
    return path if ":/" in path else f"file://{os.path.abspath(path)}"


def _resolve_arrow_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path. Unlike Spark, Arrow needs a percent-encoded URI and `s3:` for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))
