"""Tests for physical plan properties that only matter at scale and would otherwise regress unnoticed."""

import re

import pytest
from pyspark.sql import DataFrame

from nichemap.operators.partitioning import HotKeyCounts
from nichemap.plans import accounts, corpora, labelling, labels, members, posts


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator: str) -> list[str]:
    """Return the descriptions of all plan nodes with the given operator name."""
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {operator}\b", node)
    ]


def test_filters_do_not_repeat_text_cleaning(spark, data_dir, plan_of):
    assert not any(
        "regexp_replace" in node
        for node in steps(plan_of(posts.classify_posts(spark, data_dir)), "Filter")
    )


def test_ensemble_sends_each_text_to_python_once(spark, data_dir, plan_of):
    assert (
        len(
            steps(
                plan_of(posts.ensemble_label_posts(spark, data_dir)), "ArrowEvalPython"
            )
        )
        == 1
    )


def test_trial_run_applies_limit_before_scoring(spark, data_dir, plan_of):
    plan = plan_of(posts.trial_run_posts(spark, data_dir))
    assert plan.index("ArrowEvalPython") < plan.index("TakeOrderedAndProject")


@pytest.mark.usefixtures("no_broadcasts")
def test_trial_run_limits_both_sides_before_join(spark, odd_dir, plan_of):
    plan_tree = plan_of(posts.trial_run_posts(spark, odd_dir)).split("\n\n")[0]
    assert plan_tree[plan_tree.index("Join") :].count("Window (") == 2


@pytest.mark.usefixtures("no_broadcasts")
def test_ensemble_scores_posts_before_join(spark, odd_dir, plan_of):
    plan = plan_of(posts.ensemble_label_posts(spark, odd_dir))
    assert plan.index("Join") < plan.index("ArrowEvalPython")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("job", "most"),
    [(accounts.categorize_accounts_dry_run, 2), (members.join_members, 6)],
)
def test_hot_key_counting_does_not_recompute_joins(
    spark, odd_dir, monkeypatch, job, most
):
    dfs = []
    original = HotKeyCounts.heavy_hitters.func
    monkeypatch.setattr(
        HotKeyCounts.heavy_hitters,
        "func",
        lambda counts: dfs.append(counts.rows) or original(counts),
    )
    job(spark, odd_dir)
    assert 0 < len(dfs) <= most
    assert not any(
        "Join" in df._jdf.queryExecution().analyzed().toString() for df in dfs
    )


def test_caption_matching_uses_one_shuffle(spark, data_dir, plan_of):
    assert (
        len(steps(plan_of(corpora.multicolumn_corpus(spark, data_dir)), "Exchange"))
        == 1
    )


@pytest.mark.parametrize(
    "job", [corpora.sample_per_class, accounts.top_creators_per_category]
)
def test_ranking_windows_apply_group_limit_before_shuffle(
    spark, data_dir, plan_of, job
):
    plan = plan_of(job(spark, data_dir))
    assert (
        sum("Partial" in node for node in steps(plan, "WindowGroupLimit"))
        == len(steps(plan, "Window"))
        > 0
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "job",
    [
        accounts.fallback_accounts,
        labelling.labelling_prompt,
        labels.apply_overrides,
        labels.label_vocabulary,
        members.member_match_audit,
    ],
)
def test_relational_jobs_avoid_python_udfs_unbounded_broadcasts_and_single_partitions(
    spark, data_dir, plan_of, job
):
    plan = plan_of(job(spark, data_dir))
    assert not re.search("Python|NestedLoop|SinglePartition|Cartesian", plan)
    heavy_hitters_pattern = r"Input \[2\]: \[_\w*pieces_digest#\d+L, _\w*pieces#\d+\]"
    assert all(
        re.search(heavy_hitters_pattern, node)
        for node in steps(plan, "BroadcastExchange")
    )
