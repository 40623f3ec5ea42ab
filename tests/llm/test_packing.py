"""Test histogram-based sequence packing against a sequential reference implementation."""

from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backsight.llm import queries
from backsight.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_packing,
)
from backsight.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    build_edge_case_rows,
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
    write_documents,
)
from tests.llm.test_tokens import get_token_ids, load_reference_tokenizer


def pack_sequentially(lengths, capacity):
    """Pack pieces one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if candidate_pieces := [
            length for length in large_lengths if seq_lengths[-1] + length <= capacity
        ]:
            seq_lengths[-1] += candidate_pieces[-1]
            large_lengths.remove(candidate_pieces[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]:
            seq_lengths[seq_lengths.index(max(candidate_bins))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def get_sequence_lengths(placements):
    """Check that (sequence_id, offset, length) placements are contiguous and return the sorted sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return sorted(sum(pieces[-1]) for pieces in sequences.values())


@settings(max_examples=500, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_sequential_packing(histogram):
    plan = plan_packing(histogram, 30)
    slots = [
        (step, *divmod(i, step.per_sequence), i)
        for step in plan
        for i in range(step.pieces)
    ]
    ranks = sorted((step.length, step.first_rank + i) for step, _, _, i in slots)
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    placements = [
        (s.first_sequence + seq_idx, s.first_offset + slot_idx * s.length, s.length)
        for s, seq_idx, slot_idx, _ in slots
    ]
    assert get_sequence_lengths(placements) == pack_sequentially(
        list(Counter(histogram).elements()), 30
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    counts = np.random.default_rng(0).integers(1, 10**9, 4096)
    assert len(plan_packing(dict(enumerate(counts.tolist(), 1)), 4096)) < 4096 * 12


@pytest.mark.parametrize("filled", [True, False])
def test_query_packs_all_pieces(spark, tmp_path, filled):
    rows = build_edge_case_rows() + [(900, "copy " * 700)] * 40 if filled else []
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*get_token_ids(tokenizer, text), 1], "<u4")
        chunks = {
            start: token_ids[start : start + 4096]
            for start in range(0, len(token_ids), 4096)
        }
        expected += [
            (doc_id, start // 4096, start, len(chunk), crc32(chunk))
            for start, chunk in chunks.items()
        ]
    result_df = queries.packed_pieces(spark, write_documents(tmp_path, rows))
    expected_fields = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    assert result_df.schema.simpleString() == f"struct<{expected_fields}>"
    pieces = result_df.collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    seq_lengths = get_sequence_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert seq_lengths == pack_sequentially([piece.length for piece in pieces], 4096)


def test_assemble_sequences_concatenates_token_ids(spark):
    texts = {1: "one two three", 2: "four", None: "five six", 4: None}
    pieces_df = chunk_documents(
        documents(spark, texts.items()),
        vocabulary_path("word_bpe_49k.json"),
        1,
        capacity=5,
    )
    packed_df = pack_pieces(with_colliding_columns(pieces_df), 5)
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    assert preserves_colliding_columns(packed_df.toArrow())
    sequences = assemble_sequences(packed_df).collect()
    assert sorted(sequence.lengths for sequence in sequences) == [[3, 2], [4, 1]]
    for sequence in sequences:
        expected = [
            token
            for doc_id in sequence.doc_ids
            for token in (*get_token_ids(tokenizer, texts[doc_id]), 1)
        ]
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (None,), (6,), (5,)], "length long"), 5
        )
