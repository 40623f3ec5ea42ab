"""Test Kneser-Ney models against the textbook recursion and check their accuracy on held-out documents."""

from collections import Counter
from math import log2
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from backsight.llm import queries
from backsight.llm.language_id import (
    DISCOUNT,
    character_grams,
    identify_languages,
    train_language_models,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    write_documents,
)

SYLLABLES = {"aa": "ka lo mi ne su ta", "bb": "sch ein ung ber ü tz"}


def generate_language_samples(texts_per_language):
    rng = Random(1)
    return [
        (n, generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        documents(
            spark,
            [*generate_language_samples(400), (1, None, "cc"), (2, "no label", None)],
        )
    )


def extract_ngrams(text):
    padded = f"   {text} "
    return [padded[start : start + 4] for start in range(len(text) + 1)]


def reference_entropy(training_texts, text):
    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        context_counts = {
            other: count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        }
        backoff_prob = probability(ngram[1:])
        total = sum(context_counts.values())
        return (
            (
                max(context_counts.get(ngram, 0) - DISCOUNT, 0)
                + DISCOUNT * len(context_counts) * backoff_prob
            )
            / total
            if context_counts
            else backoff_prob
        )

    return np.mean([-log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_interpolated_kneser_ney(models):
    training_texts = [
        text for _, text, language in generate_language_samples(400) if language == "aa"
    ]
    (prediction,) = models.predict(pa.array(["Kalo,  MINE suxta 42 tata!"])).to_pylist()
    assert prediction["lang_pred"] == "aa"
    assert prediction["cross_entropy"] == pytest.approx(
        reference_entropy(training_texts, "kalo mine suxta tata"), rel=1e-5
    )


def test_probabilities_sum_to_one_with_and_without_pruning(spark, models):
    pruned = train_language_models(
        documents(spark, generate_language_samples(30)), max_ngrams=60
    )
    assert all(
        0 < sum(len(level.shares.hashes) for level in levels) <= 60
        for levels in pruned.levels.values()
    )
    for context in character_grams(["kalo xyz"])[0] >> np.uint64(16) << np.uint64(16):
        for model_set in (models, pruned):
            totals = model_set.probabilities(
                context + np.arange(1 << 16, dtype=np.uint64)
            ).sum(1)
            np.testing.assert_allclose(totals, 1, rtol=1e-5)


def test_rejects_only_unknown_languages(models):
    rng = Random(2)
    known = [
        generate_text(rng, num_words, syllables)
        for syllables in SYLLABLES.values()
        for num_words in range(1, 200)
    ]
    unknown = [
        generate_text(rng, 30, "wy qua zo ph ick"),
        "это совсем другой язык " * 3,
    ]
    assert (
        models.predict(pa.array(known + unknown)).field("rejected").to_pylist()
        == [False] * len(known) + [True] * 2
    )


def test_edge_case_rows_get_valid_predictions(spark, models):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "kalo"),
        (None, "kalo"),
        (99, generate_text(Random(3), 300_000, SYLLABLES["bb"])),
    ]
    result = identify_languages(
        documents(spark, rows).withColumnRenamed("source", "score"), models
    ).toArrow()
    assert result.num_rows == len(rows) and preserves_colliding_columns(result)
    for row in result.to_pylist():
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_empty_models_reject_only_texts_without_letters(spark):
    empty_models = train_language_models(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_models).isEmpty()
    predictions = empty_models.predict(pa.array(["some text", "123"])).to_pylist()
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_query_is_accurate_without_label_leakage(spark, tmp_path):
    sample = read_sample_rows("documents", "doc_id", "text", "lang")
    held_out = {
        doc_id: lang
        for doc_id, _, lang in sample
        if crc32(str(doc_id).encode()) % 4 == 2
    }
    relabelled = [
        (doc_id, text, "leaked" if doc_id in held_out else lang)
        for doc_id, text, lang in sample
    ]
    result = queries.document_languages(
        spark, write_documents(tmp_path, relabelled)
    ).collect()
    assert len(result) == len(sample) and {
        row.doc_id for row in result if row.held_out
    } == set(held_out)
    assert (
        np.mean(
            [row.lang_pred == held_out[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in result]) < 0.02
