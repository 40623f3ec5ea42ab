"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees when no rule matches.

The model uses only features of the URL string: lengths, depths, digit ratio, entropy, query parameters
and target-encoded suffixes. Features and scores are computed without Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backsight.sources.scratch import stage

# Suffixes are hashed into this many buckets to bound the size of the broadcast table.
SUFFIX_HASH_BUCKETS = 1 << 18
# Suffix statistics are computed out-of-fold, so a URL's own label doesn't leak into its features.
_NUM_FOLDS = 5
_PRIOR_URLS = 4


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and suffix statistics. If training saw fewer than two classes, every URL scores `constant`."""

    suffixes: DataFrame
    trees: GBTClassificationModel | None
    constant: float = 0.0


def extract_host(url: Column) -> Column:
    """Extract the host after the first `://`, up to `/`, `?` or `#`, with A-Z lowercased. Empty without `://`."""
    return F.translate(
        _extract_url_part(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Ties are broken by rule order."""

    def match_rule(rule: Rule) -> Column:
        matches = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def label_by_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each `url` with a rule-based `blocked` label, which is null when no rule matches."""
    url = F.col("url")
    return pages_df.select(
        url,
        (
            longest_matching_rule(extract_host(url), extract_path(url), rules)[
                "verdict"
            ]
            == "block"
        ).alias("blocked"),
    )


def train_url_model(
    labels_df: DataFrame,
    max_examples: int = 100_000,
    trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train a model on the rows with a non-null `url` and boolean `blocked` label.

    Suffix statistics use all such rows. The trees are fitted on a hash-based sample of at most `max_examples`.
    """
    url, blocked = F.col("url"), F.col("blocked")
    valid_df = labels_df.select(url, blocked).dropna()

    def count_per_fold(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("fold") == fold))
                for fold in range(_NUM_FOLDS)
            )
        )

    buckets_df = valid_df.select(
        blocked,
        _fold_id(url).alias("fold"),
        F.explode(F.array(*_suffix_buckets(url))).alias("cell"),
    )
    counts_df = buckets_df.groupBy("cell").agg(
        count_per_fold(F.lit(True)).alias("seen"),
        count_per_fold(blocked).alias("blocks"),
    )
    suffix_stats_df = stage(counts_df, "url-suffixes")

    sample_df = valid_df.orderBy(F.xxhash64(url), url, blocked).limit(max_examples)
    train_df = _with_features(sample_df, suffix_stats_df).select(
        "features", blocked.cast("double").alias("label")
    )
    train_df = stage(train_df, "url-examples")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel(suffix_stats_df, None, min_label or 0.0)
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.25, minInstancesPerNode=3, seed=0
    )
    return UrlModel(suffix_stats_df, classifier.fit(train_df))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict` and the model's `block_score`.

    A null URL is treated as an empty string. Existing columns with these names are replaced.
    """
    url = F.col("url")
    df = pages_df.select(
        F.struct("*").alias("row"), F.coalesce(url, F.lit("")).alias("url")
    )
    score = F.lit(model.constant)
    if model.trees:
        df = model.trees.transform(_with_features(df, model.suffixes))
        score = vector_to_array("probability")[1]
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "verdict": F.coalesce(
            rule["verdict"], F.when(score >= threshold, "block").otherwise("allow")
        ),
        "block_score": score,
    }
    columns = {
        name: F.col("row")[name] for name in pages_df.drop(*new_columns).columns
    } | new_columns
    parsed_df = df.withColumns({"host": extract_host(url), "path": extract_path(url)})
    return parsed_df.select(*(column.alias(name) for name, column in columns.items()))


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the features derived from the URL string alone, keyed by name."""
    host, path, query = (
        extract_host(url),
        extract_path(url),
        _extract_url_part(url, r"^[^?#]*\?([^#]*)"),
    )

    def digit_ratio(text: Column) -> Column:
        return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(
            F.length(text), F.lit(1)
        )

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "parameter_values": F.regexp_count(query, F.lit("=[^&]+")),
    }


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, counting characters by run length in the sorted string."""
    sorted_chars = F.array_join(
        F.sort_array(F.regexp_extract_all(text, F.lit("(?s)."), 0)), ""
    )
    counts = F.transform(
        F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1*+"), 0),
        lambda run: F.length(run),
    )
    length = F.greatest(F.length(text), F.lit(1))
    return (
        F.log2(length)
        - F.aggregate(
            counts, F.lit(0.0), lambda acc, count: acc + count * F.log2(count)
        )
        / length
    )


def _fold_id(url: Column) -> Column:
    return F.pmod(F.hash(url), F.lit(_NUM_FOLDS))


def _suffix_buckets(url: Column) -> list[Column]:
    """Return hash buckets for the last 1, 2 and 3 host labels, the TLD plus top directory, and the file extension."""
    host, path = extract_host(url), extract_path(url)
    domains = [F.substring_index(host, ".", -n_labels) for n_labels in (1, 2, 3)]
    suffixes = [
        *domains,
        F.concat(domains[0], _extract_url_part(path, "^(/[^/]*)/")),
        _extract_url_part(path, r"\.([^./]*+)$"),
    ]
    return [
        F.pmod(F.xxhash64(F.lit(i), suffix), F.lit(SUFFIX_HASH_BUCKETS))
        for i, suffix in enumerate(suffixes)
    ]


def _with_features(df: DataFrame, suffix_stats_df: DataFrame) -> DataFrame:
    url = F.col("url")

    def count_out_of_fold(col_name: str) -> Column:
        return (
            sum(F.col(col_name)[fold] for fold in range(_NUM_FOLDS))
            - F.col(col_name)[_fold_id(url)]
        )

    n_urls, n_blocked = (
        F.coalesce(count_out_of_fold(col_name), F.lit(0))
        for col_name in ("seen", "blocks")
    )
    block_rate = (n_blocked + _PRIOR_URLS / 2) / (n_urls + _PRIOR_URLS)
    df = df.withColumn(
        "features",
        F.array(
            *(feature.cast("double") for feature in lexical_features(url).values())
        ),
    )
    for bucket in _suffix_buckets(url):
        joined_df = df.join(
            F.broadcast(suffix_stats_df), bucket == F.col("cell"), "left"
        )
        df = joined_df.withColumn(
            "features", F.concat("features", F.array(block_rate))
        ).drop(*suffix_stats_df.columns)
    return df.withColumn("features", array_to_vector("features"))
