"""Test the BPE transducer against tiktoken and the streaming decoder against Python's UTF-8 decoder."""

from codecs import getincrementaldecoder
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from backsight.llm import queries
from backsight.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    decode_documents,
    encode_documents,
)
from backsight.llm.tokenizing import vocabulary_path
from backsight.llm.transducer import StreamDecoder, Transducer, parse_ranks, token_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_edge_case_rows,
    documents,
    preserves_colliding_columns,
    write_documents,
)
from tests.llm.test_tokens import EDGE_CASE_TEXT_STRATEGY
from tests.support import collect_sorted_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf1\xf4\xff"


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def rank_file():
    return Path(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def test_codec_matches_tiktoken_and_round_trips(rank_file):
    codec = Codec(rank_file.read_bytes())
    reference_encoder = build_tiktoken_encoder(parse_ranks(rank_file.read_bytes()))

    @settings(max_examples=500, deadline=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
    def check_round_trip(texts):
        token_ids = codec.encode(pa.array(texts, pa.string()))
        assert token_ids.to_pylist() == list(map(reference_encoder, texts))
        assert codec.decode(token_ids).to_pylist() == texts

    check_round_trip()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", min_size=1, max_size=40)),
)
def test_arbitrary_ranks_match_tiktoken_with_frequent_cache_eviction(merges, texts):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(merges, 256)
    }
    transducer = Transducer(ranks, max_transitions=7)
    assert [transducer.encode(text.encode()) for text in texts] == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


def test_lookahead_is_bounded_for_long_words(rank_file):
    ranks = parse_ranks(rank_file.read_bytes())
    transducer = Transducer(ranks)
    for word in ("a" * 50_000, "thereinandtion" * 4000, "=" * 50_000):
        assert transducer.encode(word.encode()) == build_tiktoken_encoder(ranks)(word)
    assert transducer.lookahead <= 3 * max(map(len, ranks))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=4)))
def test_stream_decoder_matches_python_on_invalid_utf8(chunks):
    decoder = StreamDecoder(token_table(SINGLE_BYTES))
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == bytes(
        sum(chunks, [])
    ).decode(errors="replace")


def test_stream_decoder_emits_complete_characters_immediately():
    decoder = StreamDecoder(token_table(SINGLE_BYTES))
    reference_decoder = getincrementaldecoder("utf-8")()
    for byte in "aé日🙂z".encode():
        assert decoder.feed([byte]) == reference_decoder.decode(bytes([byte]))


@pytest.mark.parametrize("filled", [True, False])
def test_query_digests_match_reference(spark, tmp_path, rank_file, filled):
    rows = build_edge_case_rows() + [(900, "twice")] * 2 if filled else []
    encode = build_tiktoken_encoder(parse_ranks(rank_file.read_bytes()))
    expected = []
    for doc_id, text in rows:
        token_ids = encode(text or "")
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, token_ids)), text or "")
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_rows(
        queries.token_round_trips(spark, write_documents(tmp_path, rows))
    ) == sorted(expected)


def test_encoding_and_decoding_as_separate_steps(spark, rank_file):
    encoded_df = encode_documents(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]), str(rank_file)
    )
    result = decode_documents(encoded_df, str(rank_file)).toArrow()
    assert result["decoded"].to_pylist() == result["text"].fill_null(
        ""
    ).to_pylist() and preserves_colliding_columns(result)
    null_tokens_df = spark.createDataFrame([(None,)], "token_ids array<long>")
    assert decode_documents(null_tokens_df, str(rank_file)).first().decoded == ""
