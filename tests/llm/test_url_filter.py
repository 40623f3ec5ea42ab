"""Tests for URL rules on known examples and the tree-based classifier on held-out URLs. All URLs are synthetic."""

from collections import Counter
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from backsight.llm import queries
from backsight.llm.url_filter import classify_urls, lexical_features, train_url_model
from tests.llm.corpus import (
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)

# (url, host, path, matched rule, verdict). The verdict is None if no rule matches.
URL_CASES = [
    (
        "https://WWW.Example.COM/en/A?x=/#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.example.com/en/#top",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("x?y://net/es/a\nb://c", "net", "/es/a\nb://c", "net/es/", "block"),
    (
        "://a.net/fr/" + "é" * 100_000,
        "a.net",
        "/fr/" + "é" * 100_000,
        "net/fr/",
        "block",
    ),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://ÉX.com:80/", "Éx.com:80", "/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


@pytest.mark.parametrize("cases", [URL_CASES * 2, URL_CASES[1:2] + URL_CASES[-1:], []])
def test_query_applies_longest_matching_rule(spark, tmp_path, cases):
    urls = pa.array([case[0] for case in cases], pa.string())
    pq.write_table(
        pa.table({"page_id": np.arange(len(cases)), "url": urls}),
        tmp_path / "pages.parquet",
    )
    result = sorted(queries.url_verdicts(spark, str(tmp_path)).collect())
    assert [row[1:4] for row in result] == [case[1:4] for case in cases]
    for row, (*_, verdict) in zip(result, cases):
        assert row.verdict == (
            verdict or ("block" if row.block_score >= 0.5 else "allow")
        )


def test_lexical_features_match_expected_values(spark):
    url = "http://a-1.b.org/x/22/🙂🙂.html?p=1&q&r=#z=9"
    features = lexical_features(F.lit(url))
    actual = (
        spark.range(1)
        .select(*(column.alias(name) for name, column in features.items()))
        .first()
        .asDict()
    )
    entropy = -sum(
        count / len(url) * log2(count / len(url)) for count in Counter(url).values()
    )
    expected = {
        "length": len(url),
        "host_depth": 3,
        "path_depth": 3,
        "parameters": 3,
        "parameter_values": 1,
    }
    expected |= {"digit_ratio": 5 / len(url), "entropy": entropy, "host_hyphens": 1}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_model_classifies_held_out_urls_by_lexical_features_and_tld(spark):
    rng = Random(0)

    def generate_example():
        domain, page = generate_text(rng, 2).split()
        return rng.choice(
            [
                (f"https://{domain}.org/{page}", False),
                (f"https://{domain}.net/{page}/{rng.randint(1, 99)}?page=2", False),
                (f"https://{domain}.biz/{page}", True),
                (
                    f"https://{rng.getrandbits(48):x}.org/{page}?a=1&b={rng.getrandbits(30)}&c=3",
                    True,
                ),
            ]
        )

    schema = "url string, blocked boolean"
    train_df = spark.createDataFrame(
        [*(generate_example() for _ in range(900)), (None, True), ("x", None)], schema
    )
    model = train_url_model(with_colliding_columns(train_df), max_examples=500, trees=5)
    predictions = classify_urls(
        with_colliding_columns(
            spark.createDataFrame([generate_example() for _ in range(300)], schema)
        ),
        model,
    ).toArrow()
    assert (
        np.mean(
            [
                (row["verdict"] == "block") == row["blocked"]
                for row in predictions.to_pylist()
            ]
        )
        > 0.98
    )
    assert preserves_colliding_columns(predictions)
