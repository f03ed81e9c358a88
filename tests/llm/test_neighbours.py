"""Test Hilbert curve ordering, and compare nearest-neighbour search against brute force."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from nichemap.llm import neighbours
from nichemap.llm.hilbert import hilbert_keys
from nichemap.llm.neighbours import (
    SearchSettings,
    measure_recall,
    find_nearest_neighbours,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import embeddings


@pytest.mark.parametrize("axes, side", [(2, 256), (3, 16), (5, 4)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(axes, side):
    cells = np.array(list(itertools.product(range(side), repeat=axes)), np.uint8)
    positions = np.array([int.from_bytes(key.tobytes()) for key in hilbert_keys(cells)])
    assert sorted(positions) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[positions.argsort()].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_and_exact_scores(spark, monkeypatch, caplog, no_coalescing, clustered):
    monkeypatch.setattr(neighbours, "MAX_BLOCK", 100 if clustered else 4096)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6000, 32)) * rng.uniform(0.8, 1.2, (6000, 1))
    if clustered:
        vectors += 4 * rng.standard_normal((60, 32))[rng.integers(60, size=6000)]
        vectors[rng.random(6000) < 1 / 3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": vectors.tolist()})
    ).repartition(3)
    queries_df = df.where("vec_id % 15 = 0")
    with caplog.at_level("INFO", neighbours.log.name):
        neighbours_df = find_nearest_neighbours(df, queries_df, k=10)

    results, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(neighbours_df.collect()):
        results[query_id].append((-score, vec_id))
        assert rank == len(results[query_id]) and vec_id != query_id
        assert score == np.cumsum(vectors[query_id] * vectors[vec_id])[-1]
    for query_id in range(0, 6000, 15):
        assert len(results[query_id]) == 10 and results[query_id] == sorted(
            results[query_id]
        )
        expected_ids = [
            n
            for n in np.argsort(
                -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
            )[:11]
            if n != query_id
        ]
        hits += len(
            set(expected_ids[:10]) & {vec_id for _, vec_id in results[query_id]}
        )
    assert hits / 4000 > 0.92
    assert measure_recall(neighbours_df, df, queries_df, k=10) == pytest.approx(
        hits / 4000
    )
    assert (
        caplog.records[-1].args[0] < 60
    ) == clustered, "only clustered vectors allow a narrow window"


def test_sequential_curve_search_matches_batched_search(spark):
    df = embeddings(
        spark, np.random.default_rng(1).standard_normal((1500, 16)).tolist()
    )
    batched, sequential = (
        find_nearest_neighbours(
            df, df.where("vec_id < 50"), 5, SearchSettings(3, 0.6, bytes_at_once=size)
        ).collect()
        for size in (2**30, 1)
    )
    assert sorted(batched) == sorted(sequential) and len(batched) == 250


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [2.0]),
        (2, [0.0, 2.0, 9.0]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
        (None, [5.0, 5.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    df = spark.createDataFrame(
        [(*row, "mine") for row in rows],
        "vec_id long, embedding array<float>, score string",
    )
    neighbours_df = find_nearest_neighbours(df, df.where("vec_id = 0 OR vec_id >= 10"))
    assert_same_rows(
        neighbours_df.collect(), [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    )

    empty_result_df = find_nearest_neighbours(df.limit(0), df)
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (
        neighbours_df.dtypes,
        [],
    )
    single_row_df = df.where("vec_id = 0")
    assert find_nearest_neighbours(single_row_df, single_row_df).collect() == []
