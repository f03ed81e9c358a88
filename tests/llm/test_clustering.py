"""Test Orchard's nearest-centroid search and k-means against pure-Python reference implementations."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nichemap.llm.clustering import MAX_CLUSTERS, fit_centroids
from nichemap.llm.grid import QuantizationGrid
from nichemap.llm.orchard import OrchardIndex
from tests.llm.corpora import by_id, embeddings, make_invalid_vectors

# Keep the coordinate range small so that ties and duplicate centroids are common.
POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=12
)


def nearest(point, centroids) -> tuple[int, int]:
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), n)
        for n, centroid in enumerate(centroids)
    )


def reference_k_means(
    points: dict[int, list[int]], clusters: int, passes: int
) -> list[list[int]]:
    centroids = [
        points[n]
        for n in sorted(points, key=lambda n: hashlib.sha256(b"1:%d" % n).digest())[
            :clusters
        ]
    ]
    for _ in range(passes):
        members = [[] for _ in centroids]
        for point in points.values():
            members[nearest(point, centroids)[1]].append(point)
        centroids = [
            [sum(axis) // len(group) for axis in zip(*group)] or old
            for group, old in zip(members, centroids)
        ]
    return centroids


@settings(deadline=None, max_examples=300)
@given(
    POINTS,
    POINTS,
    st.sampled_from([1, 2**27, 2**60]),
    st.sampled_from([1, 2**27, 2**60]),
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    centroids, points, centroid_scale, point_scale
):
    centroids, points = (
        np.array(centroids) * centroid_scale,
        np.array(points) * point_scale,
    )
    result = OrchardIndex(centroids).nearest(points)
    expected = [nearest(point, centroids.tolist()) for point in points.tolist()]
    assert list(zip(result.distances.tolist(), result.clusters.tolist())) == expected


@pytest.mark.parametrize("reach", [255, 256, 257, 300])
def test_distances_are_exact_around_float32_precision_limit(reach):
    rng = np.random.default_rng(reach)
    centroids = rng.integers(0, 2, (9, 64)) - reach
    points = reach - rng.integers(0, 2, (50, 64))
    result = OrchardIndex(centroids).nearest(points)
    expected = [nearest(point, centroids.tolist()) for point in points.tolist()]
    assert list(zip(result.distances.tolist(), result.clusters.tolist())) == expected


def test_search_stops_only_when_strictly_beyond_twice_the_distance():
    result = OrchardIndex(np.array([[4], [0], [-5], [9]])).nearest(np.array([[2], [1]]))
    assert (result.clusters.tolist(), result.measured.tolist()) == ([0, 1], [2, 1])


def test_search_computes_few_distances_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (512, 3))
    result = OrchardIndex(centroids).nearest(
        centroids + rng.integers(-5, 5, centroids.shape)
    )
    assert result.clusters.tolist() == list(range(512)) and result.measured.mean() < 25


@pytest.mark.parametrize("reach", [1, 2**45])
def test_clusters_match_reference_k_means(spark, reach):
    samples = (
        np.random.default_rng(1).normal(size=(300, 3)).astype(np.float32) * reach
    ).tolist()
    vectors = samples + [samples[0]] * 2_500
    df = embeddings(
        spark, vectors + make_invalid_vectors(3) + [[1e30, 0.0, 0.0]]
    ).coalesce(1 if reach == 1 else 3)
    points = {
        n: [math.floor(4 * x) for x in vector] for n, vector in enumerate(vectors)
    }
    expected = reference_k_means(points, clusters=20, passes=3)

    centroids = fit_centroids(df, QuantizationGrid(3, scale=4), clusters=20)
    assert centroids.points.tolist() == expected
    assignments = {n: nearest(point, expected) for n, point in points.items()}
    for n, row in by_id(centroids.assign(df), "vec_id").items():
        distance, cluster = assignments.get(n, (2**63, None))
        assert (row["cluster"], row["distance"]) == (
            cluster,
            distance if distance < 2**63 else None,
        )
    for cluster, row in by_id(
        centroids.describe(centroids.assign(df)), "cluster"
    ).items():
        distances = [distance for distance, n in assignments.values() if n == cluster]
        inertia = sum(distances) if sum(distances) < 2**63 else None
        assert (row["centroid"], row["size"], row["inertia"]) == (
            expected[cluster],
            len(distances),
            inertia,
        )


def test_handles_small_input_null_and_duplicate_ids_and_column_collisions(spark):
    extra_columns = {
        name: ["mine"] * 3
        for name in ("CLUSTER", "draw", "vector", "new_distance", "a.b")
    }
    df = embeddings(spark, [[5.0], [1.0], [1.0]], [None, 7, 7], **extra_columns)
    centroids = fit_centroids(df, QuantizationGrid(1, scale=1))
    assert centroids.points.tolist() == [[1], [1], [5]]
    assigned_df = centroids.assign(df).drop("vec_id", "embedding")
    assert sorted(assigned_df.collect()) == [
        (*["mine"] * 4, cluster, 0) for cluster in (0, 0, 2)
    ]

    empty_centroids = fit_centroids(df.limit(0), QuantizationGrid(1, scale=1))
    assert {
        (row.cluster, row.distance) for row in empty_centroids.assign(df).collect()
    } == {(None, None)}
    with pytest.raises(ValueError, match="centroids"):
        fit_centroids(df, QuantizationGrid(1, scale=1), MAX_CLUSTERS + 1)
