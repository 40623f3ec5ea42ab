"""Text tokenization with a cache, so each distinct word is encoded only once per Python worker.

Typical tokenizers pre-tokenize text into words and never merge across word boundaries. Texts are
therefore split at guaranteed boundaries, and only cache misses are sent to the tokenizer.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from backsight.llm.tasks import (
    lengths_to_offsets,
    held_while_used,
    concat_ranges,
    utf8_view,
)

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 56 << 20
_ENTRY_BYTES = 24
# Covers every kind of split point, to check whether a tokenizer supports word-by-word encoding.
_PROBE_TEXT = "It's a  test,\n\n of CUTS: x1 (a_b)\tdon't é,   end.\nNew York 3 <a> "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A vocabulary file broadcast to the executors. Equality is based on the content hash."""

    digest: str
    content: Broadcast

    @classmethod
    def send(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a file from the driver's local filesystem and broadcast it."""
        content = Path(path).read_bytes()
        return cls(sha256(content).hexdigest(), spark.sparkContext.broadcast(content))

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self.digest == other.digest


class WordCache:
    """Encodes texts word by word with `encode_words`, caching up to `limit` bytes of results.

    Words are identified by a 128-bit hash: one half is the lookup key in a sorted array, the other a checksum.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        limit: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._limit = limit
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        content, text_offsets = utf8_view(texts)
        word_offsets = _word_bounds(content, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        entries = self._entries_of(words.dictionary.to_numpy(zero_copy_only=False))
        starts, stops = (
            np.asarray(self._bounds)[entries + shift][words.indices.to_numpy()]
            for shift in (0, 1)
        )
        token_ids = np.asarray(self._ids, ID_TYPE)[
            concat_ranges(starts, stops - starts)
        ]
        return (
            token_ids,
            lengths_to_offsets(stops - starts)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _forget(self) -> None:
        """Reset the cache to one empty sentinel entry at the maximum key, so every lookup stays in bounds."""
        self._keys, self._entries = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._checks, self._bounds, self._ids = (
            array("Q", [0]),
            array("i", [0, 0]),
            array("I"),
        )

    def _entries_of(self, words: np.ndarray) -> np.ndarray:
        if (
            _ENTRY_BYTES * len(self._keys) + ID_TYPE.itemsize * len(self._ids)
            > self._limit
        ):
            self._forget()
        keys, checksums = (
            np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.uint64)
            .reshape(-1, 2)
            .T
        )
        order = np.argsort(keys)
        positions = np.empty(len(keys), np.intp)
        positions[order] = np.searchsorted(self._keys, keys[order])
        entries = self._entries[positions]
        misses = order[
            (
                (self._keys[positions] != keys)
                | (np.asarray(self._checks)[entries] != checksums)
            )[order]
        ]
        entries[misses] = len(self._checks) + np.arange(len(misses))
        for token_ids in self._encode_words([word.decode() for word in words[misses]]):
            self._ids.extend(token_ids)
            self._bounds.append(len(self._ids))
        self._checks.frombytes(checksums[misses].tobytes())
        self._keys = np.insert(self._keys, positions[misses], keys[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        return entries


def _word_bounds(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, where other ASCII follows an ASCII letter, and before a word's leading space."""
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    # In UTF-8, whitespace starts with a control byte, a space, C2, E1, E2 or E3.
    is_non_whitespace = (
        (content > 0x20) & (content != 0xC2) & (content - np.uint8(0xE1) > 2)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_boundary[:-2] |= (content[:-1] == 0x20) & is_non_whitespace[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


class DocumentEncoder:
    """Wraps a tokenizer from the `tokenizers` library. Special-token strings in the input are encoded as plain text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = WordCache(self._encode_each)
        self._splits_words = self._words.encode(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == next(self._encode_each([_PROBE_TEXT]))

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets that delimit each text."""
        if self._splits_words:
            token_ids, offsets = self._words.encode(texts)
        else:
            encoded_texts = pa.array(
                list(self._encode_each(texts.to_pylist())), pa.list_(pa.uint32())
            )
            token_ids = encoded_texts.values.to_numpy()
            offsets = encoded_texts.offsets.to_numpy()
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_each(
        self, texts: list[str], batch_size: int = 256
    ) -> Iterable[list[int]]:
        for i in range(0, len(texts), batch_size):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[i : i + batch_size], add_special_tokens=False
            ):
                yield encoding.ids


@held_while_used
def document_encoder(vocabulary: Vocabulary) -> DocumentEncoder:
    """Return this worker's encoder for a vocabulary. Its word cache is reused across tasks."""
    return DocumentEncoder(vocabulary.content.value.decode())
