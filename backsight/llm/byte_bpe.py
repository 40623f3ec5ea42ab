"""Byte-level BPE encoding and decoding of documents using a rank file, without a shuffle.

Null text is treated as an empty string, and null token IDs as an empty list. Special token names are
encoded as ordinary text. All rows and columns are preserved; output columns replace any of the same name.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backsight.llm.tasks import held_while_used, map_texts, prepare_tasks
from backsight.llm.tokenizing import Vocabulary, WordCache
from backsight.llm.transducer import StreamDecoder, Transducer, parse_ranks, token_table

# Pre-tokenizes text into contractions, words, numbers, other symbols and whitespace. Tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DECODE_CHUNK_SIZE = 2048


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode `text` into a `token_ids` column."""
    vocabulary = Vocabulary.send(docs.sparkSession, ranks_path)
    encode_udf = map_texts(
        docs.sparkSession,
        lambda texts: _load_codec(vocabulary).encode(texts),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode_documents(encoded_docs: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column."""
    prepare_tasks(encoded_docs.sparkSession)
    vocabulary = Vocabulary.send(encoded_docs.sparkSession, ranks_path)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return _load_codec(vocabulary).decode(token_ids)

    return encoded_docs.withColumn(
        "decoded", decode(F.col("token_ids").cast("array<int>"))
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add `round_trip`, a struct of `token_ids` and `decoded`, using a single Python UDF."""
    vocabulary = Vocabulary.send(docs.sparkSession, ranks_path)

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        token_ids = _load_codec(vocabulary).encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, _load_codec(vocabulary).decode(token_ids)],
            ["token_ids", "decoded"],
        )

    round_trip_udf = map_texts(
        docs.sparkSession, encode_and_decode, "token_ids array<int>, decoded string"
    )
    return docs.withColumn("round_trip", round_trip_udf("text"))


class Codec:
    """Encodes and decodes batches of rows. The transducer runs once per distinct word."""

    def __init__(self, rank_file: bytes):
        ranks = parse_ranks(rank_file)
        self._transducer = Transducer(ranks)
        self._tokens = token_table(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        token_ids, offsets = self._words.encode(texts)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_ids.view(np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs into text."""
        return pa.array(
            [
                "".join(self._stream(row.values)) if row.is_valid else ""
                for row in token_ids
            ],
            pa.string(),
        )

    def _encode_word(self, word: str) -> list[int]:
        return [
            token
            for piece in self._split(word)
            for token in self._transducer.encode(piece.encode())
        ]

    def _stream(self, token_ids: pa.Array) -> Iterator[str]:
        decoder = StreamDecoder(self._tokens)
        for start in range(0, len(token_ids), _DECODE_CHUNK_SIZE):
            yield decoder.feed(token_ids.slice(start, _DECODE_CHUNK_SIZE))
        yield decoder.finish()


@held_while_used
def _load_codec(vocabulary: Vocabulary) -> Codec:
    return Codec(vocabulary.content.value)
