"""Test that a source mix meets its word targets and follows its schedules, using synthetic texts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from nichemap.llm.curriculum import (
    mix_sources,
    assign_schedules_round_robin,
    count_words_by_phase,
    build_training_texts,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents
from tests.llm.plain import reference_targets

SCHEDULES = {
    "web": [4.0, 0.0],
    "books": [0.0, 0.0, 9.0, 3.0],
    "rare": [2.0],
    None: [1.0, 0.0, 0.0, 1.0],
}


def integrate_schedule(schedule: list[float], end_time: float) -> float:
    times = np.linspace(0, end_time, 2_001)
    return np.trapezoid(
        np.interp(times, np.linspace(0, 1, len(schedule)), schedule), times
    )


def make_schedules_df(spark, schedules):
    return spark.createDataFrame(
        list(schedules), "source string, schedule array<double>"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = (
        ["web"] * 900
        + ["books"] * 300
        + ["rare"] * 12
        + [None] * 90
        + ["unlisted"] * 20
    )
    return documents(
        spark, ["word\t" * rng.randint(0, 30) for _ in sources], source=sources
    )


@pytest.fixture(scope="module")
def mix(spark, corpus):
    return mix_sources(corpus, make_schedules_df(spark, SCHEDULES.items()))


def test_samples_are_positioned_at_their_scheduled_midpoints(corpus, mix):
    docs = {row.doc_id: (row.source, len(row.text.split())) for row in corpus.collect()}
    sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
    weights = {
        source: integrate_schedule(schedule, 1)
        for source, schedule in SCHEDULES.items()
    }
    targets = reference_targets(sizes, weights, sizes.total())
    assert (
        targets["rare"] == 3 * sizes["rare"]
        and sizes["books"] < targets["books"]
        and targets["web"] < sizes["web"]
    )

    rows = mix.collect()
    assert {row.doc_id: (row.source, row.size) for row in rows} == docs
    assert all(
        row.target == pytest.approx(targets.get(row.source, 0), rel=1e-5)
        for row in rows
    )
    assert all(
        row[-4:] == (None, 0, None, None)
        for row in rows
        if not row.size or row.source == "unlisted"
    )

    samples = sorted((row for row in rows if row.words), key=lambda row: row.step)
    assert [row.step for row in samples] == list(range(len(samples)))
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    cumulative_words = Counter()
    samples_by_source = defaultdict(list)
    for row in samples:
        scheduled_words = (
            integrate_schedule(SCHEDULES[row.source], row.position)
            / weights[row.source]
            * round(row.target)
        )
        assert scheduled_words == pytest.approx(
            cumulative_words[row.source] + row.words / 2, abs=0.05
        )
        cumulative_words[row.source] += row.words
        samples_by_source[row.source].append(row)
    for source, source_samples in samples_by_source.items():
        assert cumulative_words[source] == pytest.approx(targets[source], abs=0.51)
        assert all(row.words == row.size for row in source_samples[:-1])
        order = sorted(
            {
                (row.place, row.doc_id)
                for row in rows
                if row.source == source and row.size
            }
        )
        assert [(row.place, row.doc_id) for row in source_samples] == (3 * order)[
            : len(source_samples)
        ]


def test_source_proportions_change_across_training_phases(mix):
    words = {
        (row.source, row.phase): row.words
        for row in count_words_by_phase(mix, 3).collect()
    }
    assert ("books", 0) not in words and (None, 1) not in words
    assert [
        words["web", phase] / words["web", 2] for phase in range(3)
    ] == pytest.approx([5, 3, 1], rel=0.03)


def test_mix_depends_on_seed_but_not_on_spark_config_or_partitioning(
    spark, corpus, mix
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reordered_df = session.createDataFrame(corpus.toArrow()[::-1]).repartition(5)
    assert_same_rows(
        mix_sources(
            reordered_df, make_schedules_df(session, SCHEDULES.items())
        ).collect(),
        mix.collect(),
    )
    assert (
        not mix_sources(corpus, make_schedules_df(spark, SCHEDULES.items()), seed=2)
        .exceptAll(mix)
        .isEmpty()
    )


def test_handles_edge_case_rows_invalid_schedules_and_oversized_budget(spark):
    texts = ["a b", "a b", "a b", "word " * 500_000, None, " \n", "unused"]
    extra_columns = {
        name: ["mine"] * 7 for name in ("size", "origin", "draw", "id", "a.b")
    }
    docs = documents(
        spark, texts, [1, 1, None, 2, 3, 4, 5], source=[*"xxxxxyz"], **extra_columns
    )
    schedules = [
        ("x", [1.0]),
        ("x", [2.0, None]),
        ("y", [1.0]),
        ("z", [-1.0, float("nan")]),
        ("z", []),
        ("z", None),
    ]
    mix = mix_sources(docs, make_schedules_df(spark, schedules), budget=9, max_epochs=2)
    word_counts = (
        mix.groupBy("doc_id", "source", "place")
        .sum("words")
        .drop("source", "place")
        .collect()
    )
    assert_same_rows(
        word_counts, [(1, 4), (1, 4), (None, 2), (2, 1_000_000), (3, 0), (4, 0), (5, 0)]
    )
    assert (
        mix_sources(docs.limit(0), make_schedules_df(spark, schedules)).collect() == []
    )


def test_training_texts_contain_sampled_words_in_step_order(corpus, mix):
    texts = {row.doc_id: row.text for row in corpus.collect()}
    samples = sorted(
        (row for row in mix.collect() if row.words), key=lambda row: row.step
    )
    rows = build_training_texts(mix, corpus).collect()
    assert [row[:5] for row in rows] == [
        (s.step, s.doc_id, s.source, s.epoch, s.words) for s in samples
    ]
    assert any(sample.words < sample.size for sample in samples)
    for row, sample in zip(rows, samples):
        assert row.text == (
            texts[sample.doc_id]
            if sample.words == sample.size
            else "\t".join(["word"] * sample.words)
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_samples_join_to_correct_text_with_null_and_duplicate_ids(spark):
    texts = ["a b"] * 40 + ["c d", "e f", "g h", None, ""]
    extra_columns = {
        name: ["mine"] * 45 for name in ("document", "digest", "step", "words")
    }
    docs = documents(
        spark, texts, [1] * 41 + [None, None, 2, 3], source=["x"] * 45, **extra_columns
    )
    mix = mix_sources(docs, make_schedules_df(spark, [("x", [1.0])]), budget=2)
    expected = 2 * ([(1, "a b")] * 40 + [(1, "c d"), (None, "e f"), (None, "g h")])
    assert_same_rows(
        build_training_texts(mix, docs).select("doc_id", "text").collect(), expected
    )
    assert build_training_texts(mix.limit(0), docs.limit(0)).collect() == []
    with pytest.raises(Exception, match="has changed"):
        build_training_texts(mix, docs.where("text != 'c d'")).collect()


def test_truncated_text_preserves_original_whitespace(spark):
    docs = documents(spark, [" \n😀\t\tone\u00a0word " + "la " * 399_998], source=["x"])
    (row,) = build_training_texts(
        mix_sources(docs, make_schedules_df(spark, [("x", [1.0])]), budget=0.5), docs
    ).collect()
    assert row.text == " \n😀\t\tone\u00a0word" + " la" * 199_998


def test_schedules_are_assigned_to_sources_round_robin(spark):
    docs = documents(spark, [""] * 6, source=pa.array([None, "😀", "￿", "a", "B", "a"]))
    actual = dict(assign_schedules_round_robin(docs, [[1], [2, 0], [3]]).collect())
    assert actual == {"B": [1], "a": [2, 0], "￿": [3], "😀": [1], None: [2, 0]}
