"""Tests for the output files written by the corpus and prediction jobs."""

from collections import Counter

import pytest
from pyspark.sql.types import StructField, StructType

from nichemap.plans import corpora, evaluation, labelling
from nichemap.sources.csv_files import read_csv
from nichemap.sources.schemas import BIGINT, INT, TEXT, build_schema
from tests.comparing import assert_same_rows
from tests.tables import RUN_WEEK, read_latest_report, make_topic_weights, write_tables


def test_review_sheet_is_written_with_unique_row_ids_and_label_counts(
    spark, odd_dir, tmp_path
):
    sheet_df = labelling.export_review_sheet(spark, odd_dir, str(tmp_path))
    schema = StructType([StructField("row_id", BIGINT), *sheet_df.schema])
    rows = read_csv(spark, str(tmp_path / "review_sheet.csv"), schema).collect()
    assert len({row.row_id for row in rows}) == len(rows)
    assert_same_rows([row[1:] for row in rows], sheet_df.replace("", None).collect())

    counts_df = read_csv(
        spark,
        str(tmp_path / "labels.csv"),
        build_schema(clean_label=TEXT, row_count=BIGINT),
    )
    assert dict(counts_df.collect()) == Counter(row.clean_label for row in rows)

    rerun_df = labelling.export_review_sheet(spark, odd_dir, str(tmp_path))
    assert (
        rerun_df.count()
        == read_csv(spark, str(tmp_path / "review_sheet.csv"), schema).count()
        == len(rows)
    )
    archived_names = sorted(
        path.name.partition("-")[2] for path in (tmp_path / "_earlier").iterdir()
    )
    assert archived_names == ["labels.csv", "review_sheet.csv", "review_sheet.parquet"]


def test_label_ids_are_assigned_before_invalid_rows_are_dropped(spark, tmp_path):
    sheet = [
        ("bio", "1234567", "기타"),
        ("bio", "123456", "게임"),
        (" ", " " * 9, "푸드"),
        (None, "long enough", "푸드"),
    ]
    rows = [
        {
            "row_id": row_id,
            "intro_txt_cleaned": bio,
            "media_cn_cleaned": caption,
            "revised_label": label,
        }
        for row_id, (bio, caption, label) in enumerate(sheet)
    ]
    output_dir = tmp_path / "output"
    corpus_df = labelling.finalize_reviewed_corpus(
        spark, write_tables(tmp_path, reviewed_labels=rows), str(output_dir)
    )
    assert sorted(
        corpus_df.select("row_id", "revised_label", "label_id").collect()
    ) == [(0, "일상", 1), (3, "푸드", 2)]
    assert read_latest_report(output_dir) == {
        "rows": 2,
        "blank_rows": 1,
        "short_rows": 1,
    }

    schema = build_schema(
        revised_label=TEXT, row_count=BIGINT, dropped_rows=BIGINT, label_id=INT
    )
    label_rows = read_csv(spark, str(output_dir / "labels.csv"), schema).collect()
    assert sorted(label_rows) == [
        ("게임", 0, 1, 0),
        ("일상", 1, 0, 1),
        ("푸드", 1, 1, 2),
    ]


def test_keep_option_preserves_it_label(spark, tmp_path):
    # The chat reply is synthetic.
    tables = write_tables(
        tmp_path,
        weekly_posts=[{"media_id": "m", "media_cn": "new keyboard"} | RUN_WEEK],
        chat_replies=[
            {"call_id": 1, "task": "label", "media_id": "m", "reply": "IT@게임"}
        ],
    )
    assert (
        labelling.build_labelled_corpus(spark, tables).first().revised_label == "일상"
    )
    assert (
        labelling.build_labelled_corpus(spark, tables, keep=["IT"])
        .first()
        .revised_label
        == "IT"
    )


def test_generated_rows_are_counted(spark, odd_dir, tmp_path):
    origins = Counter(
        row.origin
        for row in corpora.build_balanced_corpus(
            spark, odd_dir, str(tmp_path)
        ).collect()
    )
    assert origins["generated"] > 0
    assert read_latest_report(tmp_path) == {"generated_rows": origins["generated"]}


def test_accuracy_excludes_unlabelled_rows(spark, tmp_path):
    labelled = [("topic3", 3), ("topic3", 4), ("topic3", None), ("topic3", 26)]
    rows = [
        {"row_id": n, "media_cn_cleaned": text, "label_id": label}
        for n, (text, label) in enumerate(labelled)
    ]
    tables = write_tables(
        tmp_path, spell_checked=rows, model_weights=make_topic_weights("text_b")
    )
    assert (
        evaluation.export_corpus_predictions(
            spark, tables, str(tmp_path / "output")
        ).count()
        == 4
    )
    assert read_latest_report(tmp_path / "output") == {"accuracy": pytest.approx(1 / 3)}
