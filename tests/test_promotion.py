"""Tests for promoting a better model to replace the one used by the weekly job."""

from dataclasses import replace

import numpy as np
import pytest

from nichemap.models.saving import load_model, replace_model, save_model
from nichemap.plans.inputs import load_supplied_model
from nichemap.plans.promotion import PROMOTION_Z_THRESHOLD, promote_model
from nichemap.sources.versions import Version
from tests.tables import read_latest_report


@pytest.fixture
def folders(spark, data_dir, tmp_path) -> tuple[str, str]:
    """Return the directories of a poor model (with permuted labels) and a good model."""
    model = load_supplied_model(spark, data_dir)
    save_model(
        spark,
        replace(model, weights=model.weights[:, ::-1].copy()),
        str(tmp_path / "poor"),
    )
    save_model(spark, model, str(tmp_path / "good"))
    return str(tmp_path / "poor"), str(tmp_path / "good")


def test_promotion_requires_significant_improvement_and_is_idempotent(
    spark, data_dir, folders, tmp_path
):
    poor_dir, good_dir = folders
    assert not any(
        row.promoted
        for row in promote_model(spark, data_dir, good_dir, poor_dir).collect()
    )
    assert Version.latest(spark, good_dir).number == 1

    rows = promote_model(
        spark, data_dir, poor_dir, good_dir, str(tmp_path / "output")
    ).collect()
    gained, lost = np.sum([(row.gained, row.lost) for row in rows], axis=0)
    assert all(row.promoted for row in rows)
    assert (
        PROMOTION_Z_THRESHOLD
        < read_latest_report(tmp_path / "output")["lead_score"]
        == (gained - lost) / np.sqrt(gained + lost)
    )

    rerun_rows = promote_model(spark, data_dir, poor_dir, good_dir).collect()
    assert {
        (row.gained, row.lost, row.lead_score, row.promoted) for row in rerun_rows
    } == {(0, 0, 0, False)}
    assert Version.latest(spark, poor_dir).number == 2


def test_replacement_fails_when_baseline_is_stale_or_missing(
    spark, data_dir, folders, tmp_path
):
    poor_dir, good_dir = folders
    stale_version = Version.latest(spark, poor_dir)
    newer_model = load_supplied_model(spark, data_dir, "text_a")
    save_model(spark, newer_model, poor_dir)
    with pytest.raises(FileExistsError):
        replace_model(stale_version, good_dir)
    assert load_model(spark, poor_dir).settings == newer_model.settings
    with pytest.raises(FileNotFoundError):
        promote_model(spark, data_dir, str(tmp_path / "empty"), good_dir)
