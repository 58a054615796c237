"""Test embedding deduplication with spherical-cap filters against brute-force comparison."""

from collections import Counter
from functools import reduce

import numpy as np
import pytest

from kerbline.llm.embedding_dedup import embedding_components
from kerbline.llm.product_code import ProductCode, design_code, normalize_vectors
from tests.llm.support import to_multiset, links_and_components, table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    unit_vectors = normalize_vectors(vectors)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    results = links_and_components(
        range(len(unit_vectors)), lambda *pair: is_similar[pair]
    )
    return Counter(
        (row, *result, result[1] == row) for row, result in enumerate(results)
    )


def test_decode_returns_exactly_the_filters_above_threshold():
    code = ProductCode(18, 3, 9, seed=0, height=0.45, leeway=0.02)
    unit_vectors = normalize_vectors(
        np.random.default_rng(0).standard_normal((200, 18))
    )
    scores = reduce(
        lambda acc, block: (acc[:, :, None] + block[:, None, :]).reshape(
            len(unit_vectors), -1
        ),
        code.block_heights(unit_vectors),
    )
    thresholds = np.minimum(
        code.height, scores.max(axis=1, keepdims=True) - code.leeway
    )
    assert sorted(zip(*code.decode(unit_vectors))) == sorted(
        zip(*np.nonzero(scores >= thresholds))
    )


@pytest.mark.parametrize(
    ("dimension", "count"), [(3, 10**4), (64, 10**4), (64, 10**8), (384, 10**6)]
)
def test_designed_codes_meet_target_recall_on_anisotropic_vectors(dimension, count):
    rng = np.random.default_rng(5)
    scales = np.arange(1, dimension + 1) ** -0.5
    base_vectors = normalize_vectors(rng.standard_normal((600, dimension)) * scales)
    code = design_code(dimension, count, threshold=0.9, recall=0.97, seed=0)
    collisions = {*zip(*code.decode(base_vectors))} & {
        *zip(*code.decode(make_vectors_at_cosine(base_vectors, 0.9, rng)))
    }
    assert len({row for row, _ in collisions}) >= 0.94 * len(base_vectors)


@pytest.mark.parametrize("tile_vectors", [1024, 40])
def test_duplicate_clusters_match_brute_force(spark, as_if_large, tile_vectors):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((300, 64)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 150, axis=0), 0.998, rng
    )
    near_duplicates = 3 * make_vectors_at_cosine(base_vectors[1:40], 0.995, rng)
    vectors = np.vstack([base_vectors, cluster, cluster[:20], near_duplicates]).astype(
        np.float32
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert to_multiset(
        embedding_components(embeddings_df, tile_vectors=tile_vectors)
    ) == brute_force_dedup(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((1000, 64)))
    neighbours = [
        make_vectors_at_cosine(base_vectors[:500], 0.9001, rng),
        make_vectors_at_cosine(base_vectors[500:], 0.8999, rng),
    ]
    vectors = np.vstack([base_vectors, *neighbours]).astype(np.float32)
    components_df = embedding_components(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    matched_ids = {
        vec_id
        for (vec_id,) in to_multiset(components_df.where("n_links > 0"), "vec_id")
    }
    expected_ids = {row[0] for row in brute_force_dedup(vectors) if row[1]}
    assert matched_ids <= expected_ids
    assert len(matched_ids) >= 0.94 * len(expected_ids) == 940


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[(20, [1.0, 0.0]), (20, [1.0, 0.0]), (21, [3e38, 1e37]), (None, [1e-40, 0.0])],
        *[(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (None, [0.0, 1.0])],
        *[(30, [2.0]), (31, [5.0]), (32, [-1.0])],
    ]
    assert to_multiset(
        embedding_components(table(spark, rows, VECTOR_SCHEMA))
    ) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, 32]),
            *[
                (20, 3, 20, True),
                (20, 3, 20, True),
                (21, 3, 20, False),
                (None, 3, 20, False),
            ],
            *[(None, 0, None, False), (30, 1, 30, True), (31, 1, 30, False)],
        ]
    )


def test_handles_empty_input(spark):
    assert embedding_components(table(spark, [], VECTOR_SCHEMA)).isEmpty()
