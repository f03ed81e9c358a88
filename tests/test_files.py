"""Tests for Parquet and CSV I/O, including deliberately corrupted files."""

import csv
import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PythonException

from nichemap import cli
from nichemap.operators.partitioning import fits_broadcast
from nichemap.sources import storage
from nichemap.sources.csv_files import read_csv, write_csv, write_sheet
from nichemap.sources.manifest import Prefix, inspect_files, parse_layout
from nichemap.sources.parquet_files import append_once, scan_parquet
from nichemap.sources.schemas import (
    BIGINT,
    REVIEWED_LABELS,
    TEXT,
    TIME,
    WEEKLY_POSTS,
    MissingColumnsError,
    build_schema,
)
from nichemap.sources.tables import TableFolder, read_table
from nichemap.sources.task_files import TaskFolder
from nichemap.sources.weekly import WeekFolders, WeekTable
from tests.comparing import assert_same_rows
from tests.tables import EDGE_CASE_TEXTS, RUN_WEEK, make_arrow_table, make_df

PAIR_SCHEMA = build_schema(number=BIGINT, text=TEXT)


def write_file(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


@pytest.fixture(params=["tasks reach the files", "only Spark does"])
def any_storage(request, monkeypatch):
    if request.param == "only Spark does":
        monkeypatch.setattr(TaskFolder, "of", lambda *_: None)


def test_scan_finds_files_recursively_and_unions_by_name(spark, tmp_path):
    write_file(tmp_path / "a/deep/er/1.parquet", number=[1], text=["one"])
    write_file(tmp_path / "a/2.parquet", text=["two"], number=[2])
    write_file(tmp_path / "b/year=2025/3.parquet", number=[3])
    (tmp_path / "a/notes.txt").write_text("not a table")
    prefixes = [str(tmp_path / name) for name in ("b", "a", "a", "a/deep")]

    for schema in (PAIR_SCHEMA, None):
        scan = scan_parquet(spark, prefixes, schema)
        assert sorted(scan.rows.select("number", "text").collect()) == [
            (1, "one"),
            (2, "two"),
            (3, None),
        ]
        assert not scan.skipped


@pytest.mark.parametrize("schema", [PAIR_SCHEMA, None])
def test_bad_files_and_prefixes_are_skipped_and_reported(spark, tmp_path, schema):
    valid_bytes = write_file(
        tmp_path / "files/good 100% 한글.parquet", number=[1, 1], text=["a", "a"]
    ).read_bytes()
    for name, content in {
        "empty": b"",
        "plain text": b"just words",
        "half": valid_bytes[: len(valid_bytes) // 2],
    }.items():
        (tmp_path / f"files/{name}.parquet").write_bytes(content)
    (tmp_path / "bare").mkdir()

    scan = scan_parquet(
        spark, [str(tmp_path / name) for name in ("files", "bare", "absent")], schema
    )
    assert scan.rows.collect() == [(1, "a"), (1, "a")]
    skipped = sorted(path.rpartition("/")[2] for path, _ in scan.skipped)
    assert skipped == [
        "absent",
        "bare",
        "empty.parquet",
        "half.parquet",
        "plain text.parquet",
    ]


def test_scan_without_readable_files_returns_empty_df_with_schema(spark, tmp_path):
    (tmp_path / "bad.parquet").write_bytes(b"just words")
    scan = scan_parquet(spark, [str(tmp_path)], PAIR_SCHEMA)
    assert (scan.rows.schema, scan.rows.count(), len(scan.skipped)) == (
        PAIR_SCHEMA,
        0,
        1,
    )


@pytest.mark.usefixtures("any_storage")
def test_file_with_corrupt_row_group_is_not_partially_read(spark, tmp_path):
    write_file(tmp_path / "good.parquet", number=[1], text=["a"])
    corrupt_path = tmp_path / "damaged.parquet"
    pq.write_table(
        pa.table({"number": range(200), "text": ["b"] * 200}),
        corrupt_path,
        row_group_size=100,
    )
    offset = (
        pq.read_metadata(corrupt_path).row_group(1).column(0).dictionary_page_offset
    )
    content = corrupt_path.read_bytes()
    corrupt_path.write_bytes(content[:offset] + bytes(40) + content[offset + 40 :])

    scan = scan_parquet(spark, [str(tmp_path)], PAIR_SCHEMA)
    assert scan.rows.collect() == [(1, "a")]
    assert [path.rpartition("/")[2] for path, _ in scan.skipped] == ["damaged.parquet"]
    assert (
        scan_parquet(spark, [str(tmp_path)], build_schema(text=TEXT))
        .rows.where("text = 'b'")
        .count()
        == 200
    )


@pytest.mark.usefixtures("any_storage")
def test_scan_casts_mismatched_types_and_skips_unlistable_prefix(spark, tmp_path):
    write_file(tmp_path / "text.parquet", number=[1, 2], text=[" 007.0", ""])
    write_file(
        tmp_path / "long 100% 한글.parquet",
        number=[3, 4],
        text=[9007199254740993, None],
    )
    write_file(tmp_path / "narrow.parquet", text=[5])
    write_file(
        tmp_path / "float.parquet",
        number=["6", "7"],
        text=[12345678901.0, float("nan")],
    )
    scan = scan_parquet(
        spark, ["unknown://host/posts", str(tmp_path)], PAIR_SCHEMA, required=["text"]
    )
    expected = [
        (1, " 007.0"),
        (2, ""),
        (3, "9007199254740993"),
        (4, None),
        (None, "5"),
        (6, "12345678901"),
        (7, None),
    ]
    assert_same_rows(scan.rows.collect(), expected)
    ((path, reason),) = scan.skipped
    assert (
        path == "unknown://host/posts"
        and "cannot be listed" in reason
        and "unknown" in reason
    )


def test_manifest_records_row_count_and_schema_per_file(spark, tmp_path):
    write_file(tmp_path / "deep/er/numbers.parquet", text=[1, 2], unused=["a", "b"])
    write_file(tmp_path / "_hidden/texts.parquet", text=["a"])
    (tmp_path / "empty.parquet").touch()
    valid, invalid = (
        inspect_files(spark, [Prefix.of(spark, str(tmp_path))], PAIR_SCHEMA.names)
        .orderBy("path")
        .collect()
    )
    assert (valid.path, valid.rows, parse_layout(valid.layout)) == (
        "deep/er/numbers.parquet",
        2,
        build_schema(text=BIGINT),
    )
    assert (
        (invalid.path, invalid.bytes, invalid.layout) == ("empty.parquet", 0, None)
        and invalid.problem
        and not valid.problem
    )


def test_scan_converts_unsupported_types_and_splits_large_file(spark, tmp_path):
    timestamp = datetime(2025, 1, 2, 3, 4, 5, 6)
    columns = {
        "NUMBER": pa.array(range(900), pa.uint64()),
        "text": pa.nulls(900),
        "at": pa.array([timestamp] * 900, pa.timestamp("ns")),
    }
    pq.write_table(pa.table(columns), tmp_path / "pandas.parquet", row_group_size=100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    df = scan_parquet(
        session,
        [f"{tmp_path}/pandas.parquet"],
        build_schema(number=BIGINT, text=TEXT, at=TIME),
    ).rows
    assert sorted(df.collect()) == [(number, None, timestamp) for number in range(900)]
    assert df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_job_count_and_plan_do_not_grow_with_corrupt_or_mismatched_files(
    spark, tmp_path, caplog
):
    def write_and_scan(count):
        data_dir = tmp_path / str(count)
        for number in range(count):
            valid_bytes = write_file(
                data_dir / f"typed-{number}.parquet", number=[number], text=[number]
            ).read_bytes()
            (data_dir / f"bad-{number}.parquet").write_bytes(
                valid_bytes[:4] + bytes(40) + valid_bytes[44:]
            )
        spark.sparkContext.setJobGroup(str(data_dir), "scan")
        scan = scan_parquet(spark, [str(data_dir)], PAIR_SCHEMA)
        assert sorted(scan.rows.collect()) == [
            (number, str(number)) for number in range(count)
        ]
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(data_dir))
        assert len(scan.skipped) == len(dict(scan.skipped)) == count
        return len(job_ids), scan.rows

    (small_scan_jobs, _), (large_scan_jobs, df) = write_and_scan(2), write_and_scan(150)
    assert large_scan_jobs <= small_scan_jobs and "the 150 files" in caplog.text
    assert ".parquet" not in df._jdf.queryExecution().toString()
    assert not fits_broadcast(
        df
    ), "the size of a manifest says nothing about that of its files"


@pytest.mark.usefixtures("any_storage")
def test_retry_completes_append_interrupted_between_partitions(spark, tmp_path):
    df = spark.range(30, numPartitions=3).selectExpr("id", "id % 2 AS odd")
    output_dir = str(tmp_path / "100% 한글")

    def fail_on_second_partition(partition):
        os.mkdir(tmp_path / "only once")
        return partition

    def read_ids():
        return sorted(row.id for row in spark.read.parquet(output_dir).collect())

    with pytest.raises((PythonException, FileExistsError)):
        append_once(df, output_dir, "first", ["odd"], fail_on_second_partition)
    for _ in range(2):
        assert not append_once(df, output_dir, "first", ["odd"])
        assert read_ids() == list(range(30))
    for _ in range(2):
        append_once(df, output_dir, "second", ["odd"])
        assert len(read_ids()) == 60
    assert (
        append_once(df.limit(0), output_dir, "third", ["odd"]) and len(read_ids()) == 60
    )


def test_reads_only_partitions_of_requested_iso_week(spark, odd_dir, tmp_path):
    posts = read_table(spark, odd_dir, "weekly_posts")
    folders = WeekFolders(spark, str(tmp_path), WEEKLY_POSTS)
    table = WeekTable(posts)
    folders.append(posts, "all")
    assert_same_rows(folders.read_all().collect(), posts.collect())
    assert (
        folders.weeks("main")
        == table.weeks("main")
        == [(2024, 52), (2025, 1), (2025, 10)]
    )

    (tmp_path / "main/year=2025/week=10/bad.parquet").write_bytes(b"just words")
    scan = folders.read(date(2024, 12, 30))
    assert not scan.skipped
    assert all("/year=2025/week=1/" in path for path in scan.rows.inputFiles())
    assert_same_rows(scan.rows.collect(), table.read((2025, 1)).rows.collect())
    assert folders.read((2025, 1), "main", ["media_cn"]).rows.columns == [
        "media_cn",
        "feed",
        "iso_year",
        "iso_week",
    ]

    empty_scan = folders.read((2030, 1), "main")
    assert (
        empty_scan.rows.dtypes,
        empty_scan.rows.count(),
        *dict(empty_scan.skipped).values(),
    ) == (posts.dtypes, 0, "missing")


def test_audit_reports_corrupt_files_and_schema_mismatches_per_week(spark, tmp_path):
    root = tmp_path / "posts"
    posts = make_arrow_table("weekly_posts", [RUN_WEEK] * 3)
    columns = dict(zip(posts.column_names, posts.columns))
    write_file(root / "main/year=2025/week=1/whole.parquet", **columns)
    write_file(
        root / "main/year=2025/week=1/deep/numbers.parquet",
        **columns | {"acnt_id": [1, 2, 3]},
    )
    write_file(root / "other/year=2024/week=52/narrow.parquet", ACNT_ID=["1", "2"])
    write_file(root / "main/stray.parquet", **columns)
    (root / "other/year=2024/week=52/bad.parquet").write_bytes(b"just words")

    cli.main(["audit-files", "posts", str(root), "--save", str(tmp_path / "audit")])
    audit = spark.read.parquet(str(tmp_path / "audit"))
    expected = [
        ("main", 2025, 1, 2, 0, 6, 3, 0),
        ("other", 2024, 52, 2, 1, 2, 0, 2),
        (None, None, None, 1, 0, 3, 0, 0),
    ]
    assert_same_rows(audit.drop("bytes").collect(), expected)
    assert sum(row.bytes for row in audit.collect()) == sum(
        path.stat().st_size for path in root.rglob("*.parquet")
    )
    assert (
        WeekFolders(spark, str(tmp_path / "absent"), WEEKLY_POSTS).audit().collect()
        == []
    )


def test_reading_week_without_caption_column_raises(spark, tmp_path):
    write_file(
        tmp_path / "main/year=2025/week=1/posts.parquet",
        acnt_id=["1"],
        caption=["renamed"],
    )
    with pytest.raises(MissingColumnsError, match="columns media_cn$"):
        WeekFolders(spark, str(tmp_path), WEEKLY_POSTS).read((2025, 1))


def test_error_message_names_missing_column(spark, tmp_path):
    write_file(
        tmp_path / "members.parquet", uid=[1], USER_ID=["a"], add1_connected=["y"]
    )
    with pytest.raises(MissingColumnsError, match="columns add1$"):
        TableFolder(spark, str(tmp_path)).check("members")


def test_edge_case_text_round_trips_through_csv(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "# not a comment",
        "\\",
        '\\"',
        "a\x00b",
        "x" * 2_000_000,
    ]
    posted_at = datetime(1970, 1, 1, 0, 0, 0, 1)
    rows = [
        {"acnt_id": text, "media_id": "007.0", "media_cn": text, "reg_dt": posted_at}
        | RUN_WEEK
        for text in texts
    ]
    write_csv(make_df(spark, "weekly_posts", rows), str(tmp_path / "posts"))

    expected = [
        row | {"acnt_id": row["acnt_id"] or None, "media_cn": row["media_cn"] or None}
        for row in rows
    ]
    actual_df = read_csv(spark, str(tmp_path / "posts"), WEEKLY_POSTS)
    assert_same_rows(
        actual_df.collect(), make_df(spark, "weekly_posts", expected).collect()
    )


def test_sheet_is_readable_by_standard_csv_reader(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [(text,) for text in EDGE_CASE_TEXTS * 2], "text string"
    )
    write_sheet(texts_df, str(tmp_path / "sheet"))
    rows = []
    for path in (tmp_path / "sheet").glob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    assert sorted(row["text"] for row in rows) == sorted(
        text or "" for text in EDGE_CASE_TEXTS * 2
    )
    assert len({row[""] for row in rows}) == len(rows)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_reads_csv_written_by_pandas_on_windows(spark, tmp_path, encoding):
    lines = [
        ",label_list,revised_label",
        '3,"[\'푸드\', ""it\'s""]",푸드',
        "4,[],",
        "5,,NA",
        "",
    ]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode(encoding))
    schema = build_schema(
        **{
            name: REVIEWED_LABELS[name].dataType
            for name in ("row_id", "label_list", "revised_label")
        }
    )
    rows = read_csv(spark, str(tmp_path / "sheet.csv"), schema).collect()
    assert rows == [(3, ["푸드", "it's"], "푸드"), (4, [], None), (5, None, "NA")]


def test_csv_columns_are_resolved_by_name_and_headers_must_match(spark, tmp_path):
    (tmp_path / "one.csv").write_text("text,extra,number\n1,2,3\n")
    assert read_csv(spark, str(tmp_path), PAIR_SCHEMA).collect() == [(3, "1")]
    with pytest.raises(MissingColumnsError, match="acnt_id"):
        read_csv(spark, str(tmp_path), WEEKLY_POSTS)

    (tmp_path / "two.csv").write_text("number,extra,text\n1,2,3\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), PAIR_SCHEMA).collect()


def test_existing_files_are_never_overwritten(spark, tmp_path):
    storage.create_file_atomically(spark, str(tmp_path / "note"), b"first")
    with pytest.raises(FileExistsError):
        storage.create_file_atomically(spark, str(tmp_path / "note"), b"second")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))
    assert storage.read_bytes(spark, str(tmp_path / "note")) == b"first"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3, numPartitions=1), "numbers")
    assert spark.conf.get("spark.checkpoint.dir") in materialized_df.inputFiles()[0]
