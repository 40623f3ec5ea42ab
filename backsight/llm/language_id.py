"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character 4-grams of all labelled texts and derives the smoothed probabilities. Each
model is broadcast as sorted arrays of hashes. A text is assigned the language with the lowest
cross-entropy per character, and is rejected if that exceeds a threshold calibrated on held-out texts.

Input is normalized to lowercase letters and marks, with each run of other characters collapsed to one space.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backsight.llm.tasks import (
    lengths_to_offsets,
    code_points,
    map_texts,
    mix64,
    prepare_tasks,
    release_memory,
    text_slices,
)
from backsight.sources.scratch import stage

UNDETERMINED = "und"
# Each n-gram is packed into a 64-bit integer, with its last symbol in the lowest bits.
ORDER, _SYMBOL_BITS = 4, 16
DISCOUNT = 0.75
CALIBRATION_FOLDS = 10
# Languages with fewer held-out texts can't be calibrated reliably, so rejection is disabled for them.
MIN_CALIBRATION_TEXTS = 20
MIN_REJECTION_THRESHOLD = 0.3
_SHORT_TEXT_LENGTH = 100
_MAX_BUFFERED_COUNTS = 250_000
_SPACE = ord(" ")
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols long, rejected boolean"


@dataclass(frozen=True)
class HashArray:
    """A lookup table from 64-bit keys to floats, using binary search over the sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a lookup table from distinct keys and their values."""
        hashes = mix64(keys)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up values by key hash, returning `default` for missing keys."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class Level:
    """One order of a language model: discounted n-gram probabilities and per-context backoff weights."""

    shares: HashArray
    leftovers: HashArray

    @classmethod
    def of(cls, ngrams: np.ndarray, probs: np.ndarray) -> "Level":
        """Build a level from discounted probabilities. The mass of pruned n-grams goes to the next lower order."""
        contexts, context_indices = np.unique(
            ngrams >> np.uint64(_SYMBOL_BITS), return_inverse=True
        )
        backoff_weights = np.maximum(1 - np.bincount(context_indices, probs), 1e-15)
        return cls(HashArray.of(ngrams, probs), HashArray.of(contexts, backoff_weights))


@dataclass(frozen=True)
class LanguageModels:
    """Per-language levels (from order 1 up) and baseline cross-entropies, plus the rejection threshold."""

    levels: dict[str, list[Level]]
    usual_entropy: dict[str, float] = field(default_factory=dict)
    rejected_excess: float = np.inf

    def probabilities(self, ngrams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, for each language."""
        if order == 0:
            return np.full((len(self.levels), len(ngrams)), 0.5**_SYMBOL_BITS)
        suffixes, suffix_indices = np.unique(
            ngrams & np.uint64(_ngram_mask(order - 1)), return_inverse=True
        )
        probs = self.probabilities(suffixes, order - 1)[:, suffix_indices]
        ngram_hashes = mix64(ngrams)
        context_hashes = mix64(ngrams >> np.uint64(_SYMBOL_BITS))
        for row, levels in zip(probs, self.levels.values()):
            row *= levels[order - 1].leftovers.get(context_hashes, 1.0)
            row += levels[order - 1].shares.get(ngram_hashes, 0.0)
        return probs

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        """Predict each text's language, returning the columns that `identify_languages` adds."""
        strings = texts.to_pylist()
        ngrams, lengths = character_grams(strings)
        has_letters = np.array([any(map(str.isalpha, text)) for text in strings])
        languages = list(self.levels) or [UNDETERMINED]
        entropies = np.zeros((len(languages), len(strings)))
        if len(ngrams):
            encoded = pa.array(ngrams).dictionary_encode()
            is_nonempty = lengths > 0
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            starts = lengths_to_offsets(lengths)[:-1][is_nonempty]
            for row, surprisals in zip(
                entropies, -np.log2(self.probabilities(encoded.dictionary.to_numpy()))
            ):
                row[is_nonempty] = (
                    np.add.reduceat(surprisals.take(ngram_indices), starts)
                    / lengths[is_nonempty]
                )

        has_prediction = has_letters & bool(self.levels)
        best_indices = entropies.argmin(0)
        min_entropy = entropies.min(0)
        # Characters are highly correlated, so scale the evidence by the square root of the text length.
        confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(0)
        baseline = np.array(
            [self.usual_entropy.get(language, np.inf) for language in languages]
        )[best_indices]
        columns = {
            "lang_pred": pa.array(
                np.where(
                    has_prediction,
                    np.array(languages, object)[best_indices],
                    UNDETERMINED,
                ),
                pa.string(),
            ),
            "score": pa.array(np.where(has_prediction, confidence, 0.0)),
            "cross_entropy": pa.array(min_entropy, mask=~has_prediction),
            "n_symbols": pa.array(lengths),
            "rejected": pa.array(
                ~has_letters
                | (
                    _excess_entropy(min_entropy, baseline, lengths)
                    > self.rejected_excess
                )
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def train_language_models(
    labelled_docs: DataFrame,
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 500_000,
) -> LanguageModels:
    """Train on all rows with non-null `text` and `lang`. If there are none, the result has no languages.

    A tenth of the texts is first held out to calibrate the rejection threshold, targeting
    `false_rejection_rate` on texts in known languages. Duplicate texts always land in the same split.
    `max_ngrams` caps the n-grams collected and broadcast per language: all are counted, but above the
    cap the rarest are pruned and back off to lower orders.
    """
    prepare_tasks(labelled_docs.sparkSession)
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    examples = labelled_docs.select(
        F.col("lang").cast("string"), is_held_out.alias("held_out"), "text"
    ).dropna()
    counts = examples.mapInArrow(
        _count_ngrams, "lang string, held_out boolean, gram long, count long"
    )
    final_flags = F.when(F.col("held_out"), F.array(F.lit(True))).otherwise(
        F.array(F.lit(True), F.lit(False))
    )
    probs = _prune_ngrams(
        _kneser_ney(counts.withColumn("final", F.explode(final_flags))), max_ngrams
    ).toArrow()
    calibration_models, final_models = (
        _build_models(probs.filter(pc.field("final") == is_final))
        for is_final in (False, True)
    )
    return replace(
        final_models,
        **_calibrate(
            examples.where("held_out"), calibration_models, false_rejection_rate
        ),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1), `cross_entropy` (bits), `n_symbols` and `rejected`, using only `text`.

    Texts that are null or have no letters are labelled `und`, scored 0 and rejected. If `models` has no
    languages, all other texts are also `und`, but not rejected. Ties are broken by language name.
    Existing columns with the same names are replaced.
    """
    predictions = docs.select(
        F.struct("*").alias("row"),
        predict_language(docs.sparkSession, models).alias("language"),
    )
    prediction_cols = predictions.schema["language"].dataType.names
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop(*prediction_cols).columns
    ]
    return predictions.select(*passthrough_cols, "language.*")


def predict_language(
    spark: SparkSession, models: LanguageModels, text: Column | str = "text"
) -> Column:
    """Return the language prediction for `text` as a struct column."""
    broadcast_models = spark.sparkContext.broadcast(models)
    return map_texts(
        spark, lambda texts: broadcast_models.value.predict(texts), _PREDICTION_SCHEMA
    )(text)


def character_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of each text, and the number of symbols per text."""
    pad_length = ORDER - 1
    symbols = _symbol_table().take(
        code_points("".join(f"{' ' * pad_length}{text} " for text in texts))
    )
    starts = lengths_to_offsets([len(text) + ORDER for text in texts])[:-1]
    count_mask = symbols != _SPACE
    count_mask[1:] |= count_mask[:-1].copy()
    keep_mask = count_mask.copy()
    keep_mask[(starts[:, None] + np.arange(pad_length)).ravel()] = True
    # Once reversed, any four consecutive 16-bit symbols form their packed n-gram as a little-endian integer.
    reversed_symbols = symbols[keep_mask][::-1].astype("<u2")
    ngrams = np.ndarray(
        len(reversed_symbols) - pad_length,
        "<u8",
        reversed_symbols,
        strides=reversed_symbols.strides,
    )[::-1]
    return ngrams[count_mask[keep_mask][pad_length:]], np.add.reduceat(
        count_mask, starts, dtype=np.int64
    )


@cache
def _symbol_table() -> np.ndarray:
    """Build the lookup table from code point to symbol. Letters beyond 16 bits share the surrogate range."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower if lower < 1 << _SYMBOL_BITS else 0xD800 + lower % 0x800
            )
    return table


def _ngram_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, flushing early only if there are too many distinct keys."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["lang", "held_out", "gram"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer: list[pa.Table] = []
    for counts in chain.from_iterable(map(_count_batch_ngrams, batches)):
        buffer.append(counts)
        if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_COUNTS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()
    release_memory()


def _count_batch_ngrams(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    indexed = pa.table(
        {
            "lang": batch["lang"],
            "held_out": batch["held_out"],
            "row": np.arange(len(batch)),
        }
    )
    for group in (
        indexed.group_by(["lang", "held_out"], use_threads=False)
        .aggregate([("row", "list")])
        .to_pylist()
    ):
        for texts in text_slices(batch["text"].take(group["row_list"])):
            ngrams, counts = pc.value_counts(
                character_grams(texts.to_pylist())[0].view(np.int64)
            ).flatten()
            labels = {
                name: pa.repeat(group[name], len(ngrams))
                for name in ("lang", "held_out")
            }
            yield pa.table({**labels, "gram": ngrams, "count": counts})


def _kneser_ney(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability given its context. Lower orders use continuation counts."""
    highest_order = stage(
        counts.groupBy("final", "lang", "gram").agg(F.sum("count").alias("count")),
        "character-grams",
    )
    levels = [
        highest_order.withColumns({"frequency": F.col("count"), "order": F.lit(ORDER)})
    ]
    for order in range(ORDER - 1, 0, -1):
        suffixes = levels[-1].groupBy(
            "final", "lang", F.col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
        )
        level = suffixes.agg(
            F.count("*").alias("count"), F.sum("frequency").alias("frequency")
        )
        levels.append(level.withColumn("order", F.lit(order)))
    # Window partitions are bounded: each context has at most one row per symbol.
    context_window = Window.partitionBy(
        "final", "lang", "order", F.shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    discounted_prob = (F.col("count") - DISCOUNT) / F.sum("count").over(context_window)
    return stage(
        reduce(DataFrame.unionByName, levels).withColumn("share", discounted_prob),
        "character-shares",
    )


def _prune_ngrams(probs: DataFrame, max_ngrams: int) -> DataFrame:
    """Keep each model's most frequent n-grams, in whole frequency buckets. A model has at most 256 buckets."""
    bucketed = probs.withColumn("band", F.floor(4 * F.log2("frequency")))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("final", "lang").orderBy(F.desc("band"))
    )
    buckets = (
        bucketed.groupBy("final", "lang", "band")
        .count()
        .withColumn("so_far", cumulative_count)
    )
    top_ngrams = bucketed.join(
        F.broadcast(buckets.where(F.col("so_far") <= max_ngrams)),
        ["final", "lang", "band"],
        "semi",
    )
    return top_ngrams.select("final", "lang", "order", "gram", "share")


def _build_models(probs: pa.Table) -> LanguageModels:
    def build_level(language: str, order: int) -> Level:
        rows = probs.filter(
            (pc.field("lang") == language) & (pc.field("order") == order)
        ).sort_by("gram")
        return Level.of(
            rows["gram"].to_numpy().view(np.uint64), rows["share"].to_numpy()
        )

    languages = sorted(probs["lang"].unique().to_pylist())
    return LanguageModels(
        {
            name: [build_level(name, order) for order in range(1, ORDER + 1)]
            for name in languages
        }
    )


def _excess_entropy(
    entropy: np.ndarray, baseline: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the relative excess cross-entropy over the baseline, scaled down for short texts, which vary more."""
    return (entropy / baseline - 1) * np.sqrt(lengths / (lengths + _SHORT_TEXT_LENGTH))


def _calibrate(
    held_out: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> dict:
    """Compute per-language median cross-entropy and the rejection threshold from a histogram of all held-out texts."""
    entropy_bin = F.ceil(F.col("cross_entropy") * 100) / 100
    length_bin = F.pow(2, F.ceil(F.log2("n_symbols")))
    scored = identify_languages(held_out.select("text"), models)
    histogram = (
        scored.groupBy(
            "lang_pred", entropy_bin.alias("entropy"), length_bin.alias("symbols")
        )
        .count()
        .toArrow()
    )
    histogram = histogram.drop_null().to_pandas()

    def weighted_quantile(values: np.ndarray, counts: np.ndarray, q: float) -> float:
        return float(
            np.quantile(
                np.asarray(values), q, weights=np.asarray(counts), method="inverted_cdf"
            )
        )

    baselines = {
        language: weighted_quantile(group["entropy"], group["count"], 0.5)
        for language, group in histogram.groupby("lang_pred")
        if group["count"].sum() >= MIN_CALIBRATION_TEXTS
    }
    if not baselines:
        return {}
    histogram = histogram[histogram["lang_pred"].isin(baselines)]
    excess = _excess_entropy(
        histogram["entropy"],
        histogram["lang_pred"].map(baselines),
        histogram["symbols"],
    )
    threshold = max(
        MIN_REJECTION_THRESHOLD,
        weighted_quantile(excess, histogram["count"], 1 - false_rejection_rate),
    )
    return {"usual_entropy": baselines, "rejected_excess": threshold}
