"""Test ProbMinHash and near-duplicate clustering against exact pairwise probability Jaccard similarity."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from backsight.llm import probminhash, queries
from backsight.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    build_edge_case_rows,
    documents,
    preserves_colliding_columns,
    generate_text,
    write_documents,
)
from tests.support import collect_sorted_rows


def weighted_shingles(text, width=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    )


def probability_jaccard(x, y):
    if not (shared_keys := x.keys() & y.keys()):
        return 0.0
    weights = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    shared_weights = Counter((x[key], y[key]) for key in shared_keys)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weights.items())
        for (a, b), n in shared_weights.items()
    )


def brute_force_clusters(rows):
    shingles = {doc_id: weighted_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if (
            clusters[left] is not clusters[right]
            and probability_jaccard(shingles[left], shingles[right]) > 0.8 - 1e-9
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


@settings(max_examples=200, deadline=None)
@given(
    *[st.lists(st.sampled_from(["a", "B", "b", "é", "\n"]), max_size=30).map(" ".join)]
    * 2
)
@example("", "\n \n")
def test_exact_similarity_matches_reference(left, right):
    (actual,) = probminhash.compute_similarities(pa.array([left]), pa.array([right]), 2)
    assert actual == pytest.approx(
        probability_jaccard(weighted_shingles(left, 2), weighted_shingles(right, 2))
    )


@pytest.mark.parametrize("vocabulary", [2, 10, 300, 20_000])
def test_signatures_estimate_weighted_similarity(vocabulary):
    rng = Random(vocabulary)
    words = [f"w{i}" for i in range(vocabulary)]
    texts = [
        " ".join(
            rng.choices(words, [rng.random() ** 2 for _ in words], k=5 * vocabulary)
        )
        for _ in "ab"
    ]
    left, right = probminhash.compute_signatures(
        probminhash.build_shingles(pa.array(texts), 1), 8192
    )
    expected = probability_jaccard(*(weighted_shingles(text, 1) for text in texts))
    assert np.mean(left == right) == pytest.approx(expected, abs=0.025)
    assert (
        probminhash.compute_signatures(
            probminhash.build_shingles(pa.array(texts[1:]), 1), 8192
        )[0]
        == right
    ).all()


@pytest.mark.parametrize("filled", [True, False])
def test_query_matches_brute_force(spark, tmp_path, filled):
    rows = build_edge_case_rows() if filled else []
    assert collect_sorted_rows(
        queries.near_duplicates(spark, write_documents(tmp_path, rows))
    ) == brute_force_clusters(rows)


def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng = Random(0)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(150)
    ]
    overlapping_texts = [
        f"{passage} {generate_text(rng, rng.randint(5, 90))}" for _ in range(80)
    ]
    texts = [
        *chain,
        *variants,
        *overlapping_texts,
        *(
            apply_random_edits(rng, text, 1)
            for text in variants[:20] + overlapping_texts[:20]
        ),
        *chain[:1] * 9,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_sorted_rows(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_nodes=16)
        )
    ) == brute_force_clusters(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    rng = Random(1)
    text_a, text_b, text_c = (generate_text(rng, 200) for _ in range(3))
    rows = [
        (None, text_a),
        (5, apply_random_edits(rng, text_a, 1)),
        (7, text_a.upper()),
        (8, text_b),
        (8, text_b),
        (8, text_c),
    ]
    rows += [(9, None), (10, " ")]
    deduplicated = drop_near_duplicates(documents(spark, rows)).toArrow()
    assert sorted(deduplicated["doc_id"].to_pylist()) == [
        5,
        8,
        8,
        9,
    ] and preserves_colliding_columns(deduplicated)


def test_config_rejects_lsh_bands_with_low_recall():
    with pytest.raises(ValueError, match="miss links"):
        SimilarityConfig(threshold=0.4)
