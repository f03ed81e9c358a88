"""Checkpoint the stages of a long job so that an interrupted run resumes after its last completed stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from nichemap.llm.scratch import write_table
from nichemap.sources import storage


class StageFolder:
    """A checkpoint directory with one NAME.parquet table per completed stage, all built from the same `inputs`.

    Inputs are files or directories, fingerprinted by file path, size and modification time. Raises `ValueError`
    if the directory was created from different inputs, since its tables would be stale.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Sequence[str]):
        self._spark, self._path = spark, path
        marker_path = f"{path}/_inputs"
        fingerprint = _fingerprint_inputs(spark, inputs)
        if not storage.exists(spark, marker_path):
            if storage.list_names(spark, path):
                raise ValueError(
                    f"{path} holds files of unknown origin; choose a new folder"
                )
            storage.create_file_atomically(spark, marker_path, fingerprint)
        elif storage.read_bytes(spark, marker_path) != fingerprint:
            raise ValueError(
                f"{path} holds the results of other inputs; choose a new folder"
            )

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's checkpoint, first computing it and writing it atomically if it does not exist."""
        path = f"{self._path}/{name}.parquet"
        if not storage.exists(self._spark, path):
            staging_dir = storage.OwnFolder(self._spark, "_draft", self._path)
            try:
                write_table(compute(), staging_dir.path)
                storage.move(self._spark, staging_dir.path, path)
            finally:
                staging_dir.remove()
        return self._spark.read.parquet(path)


def _fingerprint_inputs(spark: SparkSession, inputs: Sequence[str]) -> bytes:
    """Return the file count and a checksum of the file metadata, without reading file contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(inputs))
    )
    count, checksum = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} {checksum}".encode()
