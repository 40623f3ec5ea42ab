"""Tests for the corpus pipeline with injected edge cases. All injected text and PII is synthetic."""

from random import Random

import corpus_pipeline
from backsight.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    generate_text,
    write_documents,
)


def test_each_stage_applies_and_preserves_clean_documents(spark):
    rng = Random(0)
    clean_texts = {
        doc_id: "\n".join(generate_text(rng, 25) for _ in range(6))
        for doc_id in range(400)
    }
    shared_passage = generate_text(rng, 60)
    long_line = generate_text(rng, 300)
    unique_lines = [generate_text(rng, 25) for _ in range(3)]
    injected_texts = {
        500: f"{unique_lines[0]}\n{shared_passage}",
        501: f"{shared_passage}\n{unique_lines[1]}",
        502: clean_texts[7],
        503: long_line,
        504: f"kalo {long_line}",
        505: f"{unique_lines[2]} kalo.mine@suta.example kalo",
    }
    unlabelled_rows = [
        (600, "это совсем другой язык " * 9),
        (601, None),
        (602, "1234"),
        (None, None),
    ]
    docs_df = documents(
        spark,
        [
            *(
                (doc_id, text, "aa")
                for doc_id, text in (clean_texts | injected_texts).items()
            ),
            *unlabelled_rows,
        ],
    )

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, ""), name)
        result = docs_df.toArrow()
        assert docs_df.dtypes == input_dtypes and preserves_colliding_columns(result)
        stage_outputs.append(
            dict(zip(result["doc_id"].to_pylist(), result["text"].to_pylist()))
        )
    language_filtered, line_deduped, near_deduped, redacted = stage_outputs

    assert language_filtered == clean_texts | injected_texts
    assert line_deduped == {
        doc_id: text for doc_id, text in language_filtered.items() if doc_id != 502
    } | {501: unique_lines[1]}
    assert near_deduped == {
        doc_id: text for doc_id, text in line_deduped.items() if doc_id != 504
    }
    assert redacted == near_deduped | {505: f"{unique_lines[2]} <EMAIL> kalo"}
    assert result["n_chars"].to_pylist() == list(map(len, result["text"].to_pylist()))
    assert {
        piece.doc_id
        for piece in corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    } == set(redacted)


def test_handles_unlabelled_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "the same row"),
        (50, "the same row"),
        (None, "a row without an id"),
    ]
    pieces = (
        corpus_pipeline.run(spark, write_documents(tmp_path, rows))
        .where("piece = 0")
        .collect()
    )
    expected_ids = {
        doc_id for doc_id, text in rows if any(map(str.isalpha, text or ""))
    }
    assert (
        len(pieces) == len(expected_ids)
        and {piece.doc_id for piece in pieces} == expected_ids
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
