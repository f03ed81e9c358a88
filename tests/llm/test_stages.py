"""Test that an interrupted job resumes from completed stages and never reuses stale or partial output."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from nichemap.llm.stages import StageFolder


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source.txt").write_text("first")
    return tmp_path / "source.txt"


def test_rerun_recomputes_only_the_failed_stage(spark, tmp_path, source):
    first_run = StageFolder(spark, str(tmp_path / "out"), [str(source)])
    first_run.table("one", lambda: spark.range(3))
    with pytest.raises((Py4JJavaError, PySparkException), match="stopped"):
        first_run.table(
            "two",
            lambda: spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped')) AS id"
            ),
        )

    second_run = StageFolder(spark, str(tmp_path / "out"), [str(source)])
    assert second_run.table("one", lambda: pytest.fail("computed twice")).count() == 3
    assert second_run.table("two", lambda: spark.range(0)).collect() == []


def test_rejects_stage_folder_with_changed_or_unknown_inputs(spark, tmp_path, source):
    StageFolder(spark, str(tmp_path / "out"), [str(source)])
    source.write_text("second")
    with pytest.raises(ValueError, match="other inputs"):
        StageFolder(spark, str(tmp_path / "out"), [str(source)])
    with pytest.raises(ValueError, match="unknown origin"):
        StageFolder(spark, str(tmp_path), [str(source)])
