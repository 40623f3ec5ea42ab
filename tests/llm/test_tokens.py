"""Tests comparing per-word tokenization and token files with full-text reference tokenization."""

from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from backsight.llm import queries
from backsight.llm.tasks import SLICE_BYTES, SLICE_ROWS, text_slices
from backsight.llm.token_files import (
    MappedShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from backsight.llm.tokenizing import DocumentEncoder, WordCache, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_edge_case_rows,
    documents,
    write_documents,
)
from tests.support import collect_sorted_rows, spark_settings

EDGE_CASE_TEXT_STRATEGY = (
    st.text("abstl'ESé1 .,<\n\t\u00a0\u2003\u3000\u0085\u0301\u0338Σ日🙂\x1c\x7f")
    | st.text()
)


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = load_reference_tokenizer(name)
    encoder = DocumentEncoder(tokenizer.to_str())

    @settings(max_examples=400, deadline=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            [*get_token_ids(tokenizer, text), 7] for text in texts
        ]

    assert_matches_reference()


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported():
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert encode_texts(DocumentEncoder(tokenizer.to_str()), ["one, two."]) == [
        [*get_token_ids(tokenizer, "one, two."), 7]
    ]


def test_word_cache_resets_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: [cache_misses.append(word) or [len(word)] for word in words],
        limit=1,
    )
    for _ in range(2):
        assert cache.encode(pa.array(["a bb bb"]))[0].tolist() == [1, 3, 3]
    assert sorted(cache_misses[:2]) == sorted(cache_misses[2:]) == [" bb", "a"]


def test_text_slices_respect_limits_and_cover_all_rows():
    texts = [None] * 5000 + ["x" * (SLICE_BYTES + 1)] + ["y" * 100_000] * 30
    batches = [batch.to_pylist() for batch in text_slices(pa.array(texts, pa.string()))]
    assert sum(batches, []) == [text or "" for text in texts]
    assert all(
        len(batch) == 1
        or len(batch) <= SLICE_ROWS
        and sum(map(len, batch)) <= SLICE_BYTES
        for batch in batches
    )


@pytest.mark.parametrize("filled", [True, False])
def test_query_round_trips_all_documents_in_order(spark, tmp_path, filled):
    rows = build_edge_case_rows() if filled else []
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    expected, offset = [], 0
    for doc_id, text in sorted(rows):
        token_ids = np.array([*get_token_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), crc32(token_ids)))
        offset += len(token_ids)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_rows(
                queries.stored_token_ids(spark, write_documents(tmp_path, rows))
            )
            == expected
        )


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_shard_reads_are_zero_copy_and_ignore_orphaned_files(spark, tmp_path, end_id):
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, "same"), (50, "same"), (None, "last")]
    output_dir = tmp_path / "token files"
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        vocabulary_path("byte_bpe_50k.json"),
        end_id,
        16,
        4,
    )
    (output_dir / "shard-000000-abandoned.arrows").write_bytes(b"half a file")
    expected = [[*get_token_ids(tokenizer, text), end_id] for _, text in rows]

    unpadded_ids = []
    for entry in read_manifest(spark, str(output_dir)).orderBy("shard").collect():
        shard = MappedShard(str(Path(output_dir, entry.file)), entry.batch_offsets)
        assert (len(shard), entry.start) == (entry.n_sequences, len(unpadded_ids))
        for token_ids, mask in shard:
            assert (
                len(token_ids) == len(mask) == 16
                and not token_ids.flags.owndata
                and not token_ids.flags.writeable
            )
            unpadded_ids += token_ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert unpadded_ids == sum(expected, [])
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
