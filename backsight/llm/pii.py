"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict regexes produce the base spans. A BiLSTM-CRF tagger also scans the full text and adds spans the
regexes miss, such as obfuscated addresses, local phone numbers, and numbers that run into each other.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from backsight.llm.tagger import Span, Tagger, train_tagger
from backsight.llm.tasks import map_texts, utf8_view

PII_KINDS = ("email", "ip", "card", "phone")
# When a match fails, the second alternative consumes the run of characters where no later match could start.
# This keeps the search linear in the text length.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# (pattern, replacement) pairs that generate alternative formats to augment the tagger's training data.
_AUGMENTATION_RULES = {
    "email": [("@", "[at]"), ("@", " (at) "), ("@", " @ "), (r"\.?[0-9]+", "")],
    "ip": [(r"\.", "[.]")],
    "card": [(r"([0-9]{4})\B", r"\1."), (r"([0-9]{4})\B", r"\1 ")],
    "phone": [(r"^\+[0-9]+ ", ""), (r"^\+[0-9]+ \(([0-9]+)\) ", r"\1-")],
}
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FINDINGS_TYPE = pa.struct({"base_spans": _SPANS_TYPE, "spans": _SPANS_TYPE})
_EXCERPT, _LEAD = 112, 48


def pattern_spans(text: str, validate: bool = True) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, sorted by start. If `validate` is set, drop invalid ones."""
    return _sort_spans(
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match.lastindex and (not validate or _is_valid(kind, match[0]))
    )


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Return `text` with weak labels in `spans` for training on unlabelled data. Matches are checked for format only."""

    def find_candidate_spans(text: str) -> list[Span]:
        return [
            span
            for span in pattern_spans(text, False)
            if _matches_format(span.kind, text[span.start : span.end])
        ]

    def label_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [find_candidate_spans(text) for text in _prefilter_texts(texts)],
            _SPANS_TYPE,
        )

    label_udf = map_texts(
        docs.sparkSession, label_batch, from_arrow_type(_SPANS_TYPE).simpleString()
    )
    return docs.select("text", label_udf("text").alias("spans"))


def train_pii_tagger(
    labelled_df: DataFrame, examples_per_kind: int = 400, seed: int = 0
) -> Tagger | None:
    """Train a tagger on `text` and its `spans` (kind, start, end). Return None if there are no spans.

    Training runs on the driver, using a hash-based stratified sample of all rows. It takes at most
    `examples_per_kind` short excerpts per stratum: each PII kind, unlabelled digits, and plain text.
    """
    text, spans = F.col("text"), F.col("spans")
    sample_hash = F.xxhash64(text, F.lit(seed))
    sampled_span = F.get(
        spans,
        F.pmod(sample_hash, F.greatest(F.array_size(spans), F.lit(1))).cast("int"),
    )
    first_digit_pos = F.regexp_instr(text, F.lit("[0-9]")) - 1
    anchor = (
        F.when(
            sampled_span["kind"].isNotNull(),
            _sample_anchor(sampled_span["kind"], sampled_span["start"]),
        )
        .when(first_digit_pos >= 0, _sample_anchor(F.lit("(digits)"), first_digit_pos))
        .otherwise(
            _sample_anchor(F.lit("(plain)"), F.pmod(sample_hash, F.length(text) + 1))
        )
    )
    anchored_df = labelled_df.where(text != "").select(
        "text", "spans", sample_hash.alias("draw"), anchor.alias("anchor")
    )
    offset = F.col("anchor.first")
    excerpts_df = anchored_df.select(
        "anchor.*",
        "draw",
        F.substring(text, offset + 1, _EXCERPT).alias("text"),
        F.filter(
            spans,
            lambda span: (span["end"] > offset) & (span["start"] < offset + _EXCERPT),
        ).alias("spans"),
    )
    # Keep the lowest hash per bucket, so excerpts are aggregated map-side and there are no hot keys.
    buckets = excerpts_df.groupBy(
        "stratum", F.pmod(F.hash("draw"), F.lit(examples_per_kind)).alias("place")
    )
    sample = buckets.agg(
        F.min_by(F.struct("first", "text", "spans"), "draw").alias("excerpt")
    ).collect()

    examples = list(
        dict.fromkeys(
            _to_training_example(row.excerpt)
            for row in sorted(sample, key=lambda row: row[:2])
        )
    )
    if not any(spans for _, spans in examples):
        return None
    rng = Random(seed)
    return train_tagger(
        examples
        + [_augment_example(*example, rng) for example in examples if example[1]],
        seed=seed,
    )


def find_pii(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add or replace `pii`, a struct of regex matches (`base_spans`) and all detections (`spans`).

    Offsets are in code points. Spans are sorted by start, then in `PII_KINDS` order. Tagger spans are kept
    only if they overlap no base span and pass validation for their kind. Null and empty texts have no spans.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            list(_detect_spans(texts, broadcast_tagger.value)), _FINDINGS_TYPE
        )

    return docs.withColumn(
        "pii",
        map_texts(
            docs.sparkSession,
            detect_batch,
            from_arrow_type(_FINDINGS_TYPE).simpleString(),
        )("text"),
    )


def redact_pii(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder such as `<EMAIL>`. Nulls are preserved.

    Overlapping spans are merged and take the kind of the first span.
    """
    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), _redact_text(docs.sparkSession, tagger))
    )


def _redact_text(spark: SparkSession, tagger: Tagger | None) -> Column:
    broadcast_tagger = spark.sparkContext.broadcast(tagger)

    def iter_redacted_parts(text: str, spans: list[Span]) -> Iterator[str]:
        cursor = 0
        for kind, start, end in spans:
            if start >= cursor:
                yield f"{text[cursor:start]}<{kind.upper()}>"
            cursor = max(cursor, end)
        yield text[cursor:]

    def redact_batch(texts: pa.StringArray) -> pa.Array:
        detections = zip(
            texts.to_pylist(), _detect_spans(texts, broadcast_tagger.value)
        )
        return pa.array(
            [
                "".join(iter_redacted_parts(text, spans))
                for text, (_, spans) in detections
            ],
            pa.string(),
        )

    return map_texts(spark, redact_batch, "string")("text")


def _detect_spans(
    texts: pa.StringArray, tagger: Tagger | None
) -> Iterator[tuple[list[Span], list[Span]]]:
    strings = texts.to_pylist()
    predictions = tagger.tag(strings) if tagger else [[] for _ in strings]
    for text, base_spans, predicted_spans in zip(
        strings, map(pattern_spans, _prefilter_texts(texts)), predictions
    ):
        covered = np.zeros(len(text) if predicted_spans else 0, bool)
        for _, start, end in base_spans:
            covered[start:end] = True
        new_spans = [
            span for span in predicted_spans if not covered[span.start : span.end].any()
        ]
        yield base_spans, _sort_spans(
            base_spans
            + [
                span
                for span in new_spans
                if _is_valid(span.kind, text[span.start : span.end])
            ]
        )


def _prefilter_texts(texts: pa.StringArray) -> Iterator[str]:
    """Replace texts that contain neither a digit nor `@` with an empty string, since no pattern can match them."""
    data, offsets = utf8_view(texts)
    hit_positions = np.flatnonzero(
        (data - np.uint8(ord("0")) < 10) | (data == ord("@"))
    )
    return (
        text.as_py() if count else ""
        for text, count in zip(texts, np.diff(np.searchsorted(hit_positions, offsets)))
    )


def _matches_format(kind: str, value: str) -> bool:
    digit_groups = re.findall("[0-9]+", value)
    n_digits = sum(map(len, digit_groups))
    if kind == "email":
        return bool(re.search(r"@|\Wat\W", value)) and "." in value
    return {
        "ip": len(digit_groups) == 4,
        "card": 14 <= n_digits <= 19,
        "phone": 10 <= n_digits <= 15,
    }.get(kind, True)


def _is_valid(kind: str, value: str) -> bool:
    if not _matches_format(kind, value):
        return False
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255
            for octet in re.findall("[0-9]+", value)
        )
    if kind == "card":
        digits = list(map(int, reversed(re.findall("[0-9]", value))))
        return (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        ) % 10 == 0
    return True


def _sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, (*PII_KINDS, span.kind).index(span.kind))
    )


def _sample_anchor(stratum: Column, position: Column) -> Column:
    return F.struct(
        stratum.alias("stratum"),
        F.greatest(position - _LEAD, F.lit(0)).cast("int").alias("first"),
    )


def _to_training_example(row: Row) -> tuple[str, tuple[Span, ...]]:
    offset, length = row.first, len(row.text)
    shifted = (
        Span(span.kind, max(span.start - offset, 0), min(span.end - offset, length))
        for span in row.spans or ()
    )
    return row.text, tuple(
        span for span in shifted if span.kind and span.start < span.end
    )


def _augment_example(
    text: str, spans: Sequence[Span], rng: Random
) -> tuple[str, list[Span]]:
    augmented_text = ""
    augmented_spans = []
    cursor = 0
    for kind, start, end in _sort_spans(spans):
        if start >= cursor:
            augmented_text += text[cursor:start]
            original, cursor = text[start:end], end
            variant = (
                re.sub(*rng.choice(_AUGMENTATION_RULES.get(kind, [("", "")])), original)
                or original
            )
            augmented_spans.append(
                Span(kind, len(augmented_text), len(augmented_text) + len(variant))
            )
            augmented_text += variant
    return augmented_text + text[cursor:], augmented_spans
