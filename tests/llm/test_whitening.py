"""Tests for whitening, using an in-memory singular value decomposition (SVD) as the reference."""

import math

import numpy as np
import pytest

from nichemap.llm.whitening import whiten
from tests.llm.corpora import by_id, embeddings, make_invalid_vectors


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_numpy_svd(spark, count_copies):
    rng = np.random.default_rng(0)
    random_vectors = (
        (rng.normal(size=(400, 6)) @ rng.normal(0, 0.2, (6, 6)) + 0.1)
        .astype(np.float32)
        .tolist()
    )
    near_duplicates = [[0.25 + n / 2**20] * 6 for n in range(200)]
    vectors = (
        random_vectors + near_duplicates + [[-0.5] * 6, [0.5] * 6, [-200.0] + [0.0] * 5]
    )
    result = whiten(
        embeddings(spark, vectors + make_invalid_vectors(6)), 4, count_copies
    )
    rows = by_id(result.rows, "vec_id")

    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    fit_points = points if count_copies else np.unique(points, axis=0)
    _, singular_values, axes = np.linalg.svd(fit_points - fit_points.mean(axis=0))
    expected = (
        (points - fit_points.mean(axis=0))
        @ axes[:4].T
        / singular_values[:4]
        * math.sqrt(len(fit_points))
    )
    actual = np.array([rows[n]["whitened"] for n in range(len(points))])
    np.testing.assert_allclose(
        actual, expected * np.sign(actual[0] * expected[0]), atol=1e-8
    )
    assert result.transform.explained == pytest.approx(
        singular_values[:4] ** 2 / (singular_values**2).sum()
    )
    assert (
        result.transform.centre.n == len(fit_points)
        and 0 < result.identity_error < 1e-9
    )

    deviations = (
        np.square(len(fit_points) * points - fit_points.sum(axis=0))
        .sum(axis=1)
        .tolist()
    )
    assert [rows[n]["deviation"] for n in sorted(rows)] == deviations + [None] * len(
        make_invalid_vectors(6)
    )
    assert all(rows[n]["whitened"] is None for n in range(len(points), len(rows)))


def test_projects_new_rows_with_fitted_transform(spark):
    fitted = whiten(
        embeddings(spark, [[-4.0, 0.0], [4.0, 0.0], [0.0, -2.0], [0.0, 2.0]]), scale=1
    )
    vectors = [[-4.0, 0.0], [8.5, -2.0], *make_invalid_vectors(2)]
    new_df = embeddings(spark, vectors, deviation=["mine"] * len(vectors))
    rows = by_id(fitted.project(new_df), "vec_id")
    assert rows[0] == by_id(fitted.rows, "vec_id")[0]
    assert (
        rows[1]["whitened"] == pytest.approx([math.sqrt(8), -math.sqrt(2)])
        and rows[1]["deviation"] == 32**2 + 8**2
    )
    assert all(
        rows[n]["whitened"] is None and rows[n]["deviation"] is None
        for n in range(2, len(vectors))
    )
    assert fitted.project(new_df.limit(0)).collect() == []


def test_preserves_precision_for_large_coordinates(spark):
    df = spark.createDataFrame(
        [([2.0**52 + x],) for x in (0, 1, 3)], "embedding array<double>"
    )
    rows = sorted(whiten(df, scale=1).rows.collect())
    assert [row.deviation for row in rows] == [16, 1, 25]
    assert [row.whitened[0] for row in rows] == pytest.approx(
        np.array([-4, -1, 5]) / math.sqrt(14)
    )

    overflow_df = whiten(
        embeddings(spark, [[-(2.0**32)], [0.0], [2.0**32]]), scale=1
    ).rows
    assert [row.deviation for row in sorted(overflow_df.collect())] == [None, 0, None]


@pytest.mark.parametrize(
    "vectors, whitened",
    [
        ([], []),
        ([None], [None]),
        ([[1.0, 2.0]] * 2, [[], []]),
        ([[0.0, 0.0, 7.0], [3.0, 4.0, 7.0], [3.0, 4.0, 7.0]], [[-1], [1], [1]]),
    ],
)
def test_component_count_is_capped_at_data_rank(spark, vectors, whitened):
    extra_columns = {
        name: np.full(len(vectors), "mine")
        for name in ("point", "count", "_piece", "a.b", "WHITENED")
    }
    result = whiten(
        embeddings(spark, vectors, [None] * len(vectors), **extra_columns), components=4
    )
    rows = sorted(result.rows.collect())
    assert [row.whitened for row in rows] == [
        values and pytest.approx(values) for values in whitened
    ]
    assert result.rows.columns == [
        "vec_id",
        "embedding",
        *list(extra_columns)[:-1],
        "whitened",
        "deviation",
    ]
    assert (
        all(row[2:6] == ("mine",) * 4 for row in rows) and result.identity_error < 1e-9
    )
