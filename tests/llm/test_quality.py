"""Test document quality metrics against a pure-Python reference, and host rejection on synthetic hosts."""

import random

import numpy as np
import pytest

from nichemap.llm import shrinkage
from nichemap.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    with_quality_metrics,
)
from tests.llm.corpora import by_id, documents, make_texts_with_duplicates, words
from tests.llm.plain import compute_text_metrics


def test_quality_metrics_match_reference(spark):
    distinct = [f"w{number}" for number in range(50)]
    borderline = [
        distinct,
        distinct[1:],
        distinct[:45] + distinct[:15],
        distinct[:44] + distinct[:15],
    ]
    texts = [" ".join(text) for text in borderline] + make_texts_with_duplicates(5, 100)
    rows = by_id(
        with_quality_metrics(documents(spark, texts, n_words=["old"] * len(texts)))
    )
    assert [rows[doc_id]["base_failed"] for doc_id in range(4)] == [
        False,
        True,
        False,
        True,
    ]
    for doc_id, text in enumerate(texts):
        assert rows[doc_id] == {"doc_id": doc_id, "text": text} | compute_text_metrics(
            text or ""
        )


@pytest.fixture(scope="module")
def hosted(spark):
    """Return documents by host. Each host's first document passes; "farm" fails often, "newcomer" only twice."""
    rng = random.Random(0)
    hosts = {f"site{number}": (36, 4) for number in range(20)} | {
        "farm": (10, 190),
        "newcomer": (1, 2),
        None: (1, 30),
    }
    rows = [
        (host, " ".join(words(rng, 60 if number < n_passing else 5)))
        for host, (n_passing, n_failing) in hosts.items()
        for number in range(n_passing + n_failing)
    ]
    extra_columns = {name: ["mine"] * len(rows) for name in ("kept", "host", "row")}
    return documents(
        spark,
        [text for _, text in rows],
        source=[host for host, _ in rows],
        **extra_columns,
    )


def test_rejects_only_hosts_with_enough_failures(hosted, no_broadcasts):
    rows = by_id(evaluate_quality(hosted)).values()
    assert {row["source"] for row in rows if row["host_rejected"]} == {"farm"}
    assert all(
        row["kept"] == (not row["base_failed"] and row["source"] != "farm")
        for row in rows
    )
    rates = {row["source"]: row["host_failure_rate"] for row in rows}
    assert 0.1 < rates["site0"] < rates["newcomer"] < 0.5 and 0.9 < rates["farm"] < 0.95
    assert rates[None] is None


def test_drop_low_quality_matches_evaluation_and_preserves_input_columns(hosted):
    kept_ids = {
        doc_id for doc_id, row in by_id(evaluate_quality(hosted)).items() if row["kept"]
    }
    assert by_id(drop_low_quality(hosted)) == {
        doc_id: row for doc_id, row in by_id(hosted).items() if doc_id in kept_ids
    }


def test_rejects_host_with_high_symbol_to_word_ratio(spark):
    # Synthetic 60-word texts followed by symbols. Six symbols is the most the ratio rule allows.
    rng = random.Random(0)
    symbols = {f"site{number}": [0] * 38 + [30] * 2 for number in range(10)} | {
        "junk": [7] * 40,
        "edge": [6] * 40,
    }
    texts = [
        " ".join(words(rng, 60)) + "#" * count
        for counts in symbols.values()
        for count in counts
    ]
    docs = documents(
        spark, texts, source=[host for host, counts in symbols.items() for _ in counts]
    )
    rows = by_id(evaluate_quality(docs))
    assert not any(row["base_failed"] for row in rows.values())
    assert {row["source"] for row in rows.values() if row["host_rejected"]} == {"junk"}
    assert all(row["kept"] == (row["source"] != "junk") for row in rows.values())
    assert by_id(drop_low_quality(docs)).keys() == {
        doc_id for doc_id, row in rows.items() if row["kept"]
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = " ".join(words(random.Random(0), 60))
    docs = documents(spark, [text, text, None, text], [1, 1, 1, None], source=["a"] * 4)
    assert sorted(row.kept for row in evaluate_quality(docs).collect()) == [
        False,
        True,
        True,
        True,
    ]
    assert drop_low_quality(docs).count() == 3
    assert (
        evaluate_quality(docs.limit(0)).collect()
        == drop_low_quality(docs.limit(0)).collect()
        == []
    )


def test_fitted_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    trials = rng.integers(1, 200, 4000)
    rates = rng.beta(4, 16, 4000)
    groups_df = spark.createDataFrame(
        zip(
            trials.tolist(),
            rng.binomial(trials, rates).tolist(),
            rates.tolist(),
            [0.2] * 4000,
        ),
        "trials long, failures long, truth double, prior_mean double",
    )
    assert shrinkage.estimate_pooled_rate(groups_df) == pytest.approx(0.2, abs=0.01)
    assert shrinkage.estimate_prior_strength(groups_df) == pytest.approx(20, rel=0.1)
    below_bound_df = shrinkage.with_posterior(groups_df).where(
        groups_df.truth < shrinkage.lower_bound(1.645)
    )
    assert 0.03 < below_bound_df.count() / 4000 < 0.09
