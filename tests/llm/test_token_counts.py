"""Ledger totals match a full recount, even with retried, interrupted or concurrent commits."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from nichemap.llm.token_counts import (
    TokenLedger,
    count_tokens,
    deltas_for_deletes,
    deltas_for_inserts,
    deltas_for_updates,
)
from nichemap.sources.versions import Version
from tests.comparing import assert_same_rows

COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens long"


def test_totals_match_full_recount_after_inserts_updates_and_deletes(
    spark, tmp_path, vocabulary, library
):
    def make_counts_df(*rows):
        docs = spark.createDataFrame(rows, "source string, lang string, text string")
        return count_tokens(docs.selectExpr("*", "'old' AS n_tokens"), [vocabulary])

    unchanged = [("web", "en", "same text")] * 2 + [
        (None, None, None),
        ("web", "de", "lang " * 50_000),
    ]
    draft = ("web", None, "a draft")
    final = ("web", "en", "the final version of it")
    deleted = ("spam", "en", "buy now")
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().collect() == []
    assert ledger.commit(
        deltas_for_inserts(make_counts_df(*unchanged, draft, deleted)), "first"
    )
    changes = deltas_for_updates(make_counts_df(draft), make_counts_df(final)).union(
        deltas_for_deletes(make_counts_df(deleted))
    )
    assert [ledger.commit(changes, batch_id) for batch_id in (2, 2, "first")] == [
        True,
        False,
        False,
    ]
    assert ledger.commit(deltas_for_inserts(make_counts_df()), "empty")

    doc_counts, token_counts = Counter(), Counter()
    for *key, text in [*unchanged, final]:
        doc_counts[tuple(key)] += 1
        token_counts[tuple(key)] += len(library.encode(text or ""))
    expected = [
        (*key, vocabulary.version, doc_counts[key], token_counts[key])
        for key in token_counts
    ]
    assert_same_rows(ledger.totals().collect(), expected)


def test_interrupted_commit_and_write_conflict_lose_no_data(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    original_publish = Version.publish_next
    batch = deltas_for_inserts(
        spark.createDataFrame(
            [("web", "en", "v1", 10), ("web", "en", "v2", None)], COUNTS_SCHEMA
        )
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def publish_after_concurrent_commit(version, content):
        monkeypatch.setattr(Version, "publish_next", original_publish)
        ledger.commit(batch, "rival")
        original_publish(version, content)

    monkeypatch.setattr(Version, "publish_next", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        ledger.commit(batch, "own")
    assert ledger.totals().collect() == []
    monkeypatch.setattr(Version, "publish_next", publish_after_concurrent_commit)
    assert ledger.commit(batch, "own")
    assert_same_rows(
        ledger.totals().collect(),
        [("web", "en", "v1", 2, 20), ("web", "en", "v2", 2, 0)],
    )


def test_concurrent_writers_commit_each_batch_exactly_once(spark, tmp_path):
    def commit_batch(batch_id):
        batch = deltas_for_inserts(
            spark.createDataFrame([("web", "en", "v1", 10**batch_id)], COUNTS_SCHEMA)
        )
        return TokenLedger(spark, str(tmp_path)).commit(batch, batch_id)

    batch_ids = [0, 0, 1, 2, 3, 3, 4, 5]
    with ThreadPoolExecutor(4) as pool:
        assert [
            batch_id
            for batch_id, committed in zip(batch_ids, pool.map(commit_batch, batch_ids))
            if committed
        ] == list(range(6))
    assert TokenLedger(spark, str(tmp_path)).totals().collect() == [
        ("web", "en", "v1", 6, 111_111)
    ]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_out_of_order_batch_ids_are_deduplicated_and_merged_into_one_range(
    spark, tmp_path
):
    ledger = TokenLedger(spark, str(tmp_path))
    batch = deltas_for_inserts(
        spark.createDataFrame([("web", "en", "v1", 10)], COUNTS_SCHEMA)
    )
    committed = [
        ledger.commit(batch, batch_id) for batch_id in (2, 0, "2", 1, 0, 1, "01")
    ]
    assert committed == [True, True, False, True, False, False, True]
    assert ledger.totals().collect() == [("web", "en", "v1", 4, 40)]
    assert Version.latest(spark, str(tmp_path)).content["runs"] == [[0, 2]]
