"""File operations for any storage Spark can access, and helpers for the shared scratch directory."""

import os
import tempfile
from collections.abc import Iterator
from contextlib import closing, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Hadoop option for a conditional write that succeeds only if the file does not exist.
_CREATE_IF_ABSENT = "fs.option.create.conditional.overwrite"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to an absolute, percent-encoded URI the same way Spark does."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def walk_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of all non-hidden files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if _is_hidden(name):
            continue
        if status.isDirectory():
            yield from (
                f"{name}/{path}" for path in walk_files(spark, f"{folder}/{name}")
            )
        else:
            yield name


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory without overwriting an existing target."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        if fs.exists(target_path):
            raise FileExistsError(target)
        raise OSError(f"Could not move {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems without overwriting an existing target."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 2**26) -> bytes:
    """Read a small file after checking that it does not exceed `max_bytes`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raises `FileExistsError` if it already exists.

    With concurrent writers, exactly one succeeds. This relies on a single atomic storage operation: a hard link
    on local or mounted file systems, a conditional write on object stores that support it, or otherwise a
    non-overwriting rename, as on HDFS.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.hasPathCapability(hadoop_path, _CREATE_IF_ABSENT):
        try:
            return _write(
                fs.createFile(hadoop_path).must(_CREATE_IF_ABSENT, True).build(),
                content,
            )
        except Py4JJavaError as error:
            if fs.exists(hadoop_path):
                raise FileExistsError(path) from error
            raise

    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    _, temp_hadoop_path = _get_fs_and_path(spark, temp_path)
    try:
        _write(fs.create(temp_hadoop_path, False), content)
        if fs.getUri().getScheme() == "file":
            os.link(
                *(
                    fs.makeQualified(p).toUri().getPath()
                    for p in (temp_hadoop_path, hadoop_path)
                )
            )
        else:
            move(spark, temp_path, path)
    finally:
        # A cleanup failure must not make a successful write appear to have failed.
        with suppress(Py4JJavaError):
            fs.delete(temp_hadoop_path, False)


def _write(stream, content: bytes) -> None:
    with closing(stream):
        stream.write(content)


def new_scratch_path(spark: SparkSession, name_prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, the folder that all machines of the cluster share."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nichemap-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/nichemap/{name_prefix}-{uuid4().hex}"


class OwnFolder:
    """A uniquely named directory, in the shared scratch directory by default.

    Only directories created this way are ever explicitly deleted.
    """

    def __init__(
        self, spark: SparkSession, name_prefix: str, parent: str | None = None
    ):
        self._spark = spark
        self.path = (
            f"{parent}/{name_prefix}-{uuid4().hex}"
            if parent
            else new_scratch_path(spark, name_prefix)
        )

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name_prefix: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory so it is computed once and survives executor loss.

    The data is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, name_prefix)
    materialized_df = write_and_read(df, path)
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


def materialize_small_result(
    df: DataFrame, name_prefix: str, max_inline_rows: int = 1_000
) -> DataFrame:
    """Like `materialize`, but inline results of up to `max_inline_rows` rows in the query plan.

    Intended for narrow results that are usually small. Larger results are recomputed and written to storage.
    """
    head = df.limit(max_inline_rows + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if len(head) <= max_inline_rows
        else materialize(df, name_prefix)
    )
