"""Test PII patterns against reference regexes, and the neural tagger against brute force and held-out spans.

All addresses, card numbers and phone numbers are synthetic.
"""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backsight.llm import pii, queries
from backsight.llm.tagger import (
    CORE,
    Span,
    Weights,
    decode_best_path,
    initial_weights,
    loss_and_gradients,
    train_tagger,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_edge_case_rows,
    documents,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    write_documents,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD_NUMBER = "4111111111111111"


def find_reference_spans(text):
    def is_valid_match(kind, matched_text):
        digits = [int(digit) for digit in matched_text if digit in "0123456789"]
        luhn_valid = (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        return {
            "email": True,
            "card": 14 <= len(digits) <= 19 and luhn_valid,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_pii_tagger(
        pii.label_by_patterns(
            documents(spark, read_sample_rows("documents", "doc_id", "text"))
        )
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.-+ (1é", "a@b.c", "1.2.", "256", "0255", "+49 30 1234", CARD_NUMBER]
        )
    ).map("".join)
)
def test_patterns_match_reference_regexes(text):
    assert pii.pattern_spans(text) == find_reference_spans(text)


def test_patterns_take_linear_time_on_long_runs():
    assert pii.pattern_spans("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(*(weight.astype(float) for weight in initial_weights(5, rng)))
    symbols = rng.integers(130, size=(9, 3))
    tags = rng.integers(5, size=(9, 3))
    for name, gradient in (
        loss_and_gradients(weights, symbols, tags)[1]._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_weights = (
            weights._replace(**{name: getattr(weights, name) + sign * step})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            loss_and_gradients(perturbed, symbols, tags)[0]
            for perturbed in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("seed", range(40))
def test_pruned_decoding_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (6, 3)) + [seed % 5, 0, 0]
    transitions = rng.normal(0, 1.5, (3, 3))

    def score_path(path):
        return scores[range(6), path].sum() + sum(
            transitions[tag_pair] for tag_pair in pairwise([0, *path, 0])
        )

    windowed_scores = scores.reshape(2, 3, 3).transpose(1, 2, 0)
    assert tuple(decode_best_path(windowed_scores, transitions)) == max(
        product(range(3), repeat=6), key=score_path
    )


def test_tagger_detects_held_out_spans_without_patterns(tagger):
    texts = [
        text for (text,) in read_sample_rows("documents", "text", scale="sf0.1")[-2500:]
    ]
    predictions = [
        spans
        for start in range(0, len(texts), 250)
        for spans in tagger.tag(texts[start : start + 250])
    ]
    hits = [
        span in spans
        for text, spans in zip(texts, predictions)
        for span in pii.pattern_spans(text)
    ]
    assert len(hits) > 100 and np.mean(hits) > 0.9
    assert (
        np.mean(
            [
                bool(spans)
                for text, spans in zip(texts, predictions)
                if not re.search("[0-9@]", text)
            ]
        )
        < 0.01
    )


def test_spans_are_independent_of_window_boundaries(tagger):
    filler = "on the thst and " * 40
    address = "qwert.17@mail3.example.com"
    starts = range(CORE - 30, CORE + 3)
    predictions = tagger.tag(
        [f"{filler[: start - 1]} {address} {filler}" for start in starts]
    )
    assert predictions == [[("email", start, start + len(address))] for start in starts]


def test_tagger_learns_entity_type_without_pattern():
    def generate_example(rng):
        prefix = f"{generate_text(rng, 6)} Dr. "
        name = generate_text(rng, 1).title()
        return (
            f"{prefix}{name} {generate_text(rng, 3)}. {generate_text(rng, 2).title()}",
            [Span("name", len(prefix), len(prefix) + len(name))],
        )

    examples = [generate_example(Random(seed)) for seed in range(400)]
    texts, labels = zip(*examples[300:])
    predictions = train_tagger(examples[:300], steps=150).tag(texts)
    assert (
        np.mean([actual == expected for actual, expected in zip(predictions, labels)])
        > 0.95
    )


def test_redacts_pii_missed_by_patterns_and_preserves_other_text(spark, tagger):
    cases = {
        "the ann.12@mail1.example.com and 🙂 10.20.30.40 on": "the <EMAIL> and 🙂 <IP> on",
        "on the (415) 555-2671 of the": "on the <PHONE> of the",
        "on the bosbt.42[at]mail8.example.com of the": "on the <EMAIL> of the",
        f"on {CARD_NUMBER} but not 4111111111111112, version 3.": "on <CARD> but not 4111111111111112, version 3.",
        "1.2.3.4@example.com": "<EMAIL>",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = [*enumerate(cases), (None, None)]
    result = pii.redact_pii(documents(spark, rows), tagger).toArrow().sort_by("doc_id")
    assert result["text"].to_pylist() == [
        *cases.values(),
        None,
    ] and preserves_colliding_columns(result)


@pytest.mark.parametrize("filled", [True, False])
def test_query_preserves_all_pattern_spans(spark, tmp_path, filled):
    rows = (
        build_edge_case_rows()
        + [(900, f"é🙂 {CARD_NUMBER} +44 20 7946 0958 1.2.3.4@example.com")] * 2
        if filled
        else []
    )
    result = queries.personal_data(spark, write_documents(tmp_path, rows)).collect()
    texts = dict(rows)
    assert len(result) == len(rows)
    for row in result:
        spans = find_reference_spans(texts[row.doc_id] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_spans_are_independent_of_batching(tagger):
    texts = [
        f"{'on the ' * repeats}(415) 555-2671 of the"
        for repeats in (1, 30_000, 2, 30_000, 70_000, 3)
    ]
    batch_spans = tagger.tag(texts)
    assert batch_spans == [tagger.tag([text])[0] for text in texts] and all(batch_spans)
    assert tagger.tag([]) == []
