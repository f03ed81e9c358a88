"""Build a manifest of the Parquet files under a set of prefixes. Listing, validation and reads run on executors.

The manifest has one row per file, plus one per directory that cannot be listed:

- `prefix`, the prefix index, and `path`, relative to that prefix;
- `bytes`, `rows` and `row_groups`;
- either `layout`, the file's Spark schema as JSON, or `problem`, the reason it cannot be read.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, least, lit, sequence, substr
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampType

from nichemap.sources import storage
from nichemap.sources.task_files import TaskFolder

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "prefix": pa.int32(),
        "path": pa.string(),
        "bytes": pa.int64(),
        "problem": pa.string(),
    }
)
_MANIFEST_ARROW_SCHEMA = pa.schema(
    [
        *_LISTING_ARROW_SCHEMA,
        ("rows", pa.int64()),
        ("row_groups", pa.int32()),
        ("layout", pa.string()),
    ]
)
MANIFEST_SCHEMA = from_arrow_schema(_MANIFEST_ARROW_SCHEMA)

_BATCH_ROWS = 8_192

# Spark has no unsigned integer types, so read them as wider signed types.
_WIDER_TYPES = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
}


@dataclass(frozen=True)
class Prefix:
    """An existing directory or file. If `folder` is None, Spark lists it and passes whole files to the tasks."""

    name: str
    address: str
    folder: TaskFolder | None

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> "Prefix":
        """Resolve the prefix's URI and determine whether tasks can access it directly."""
        return cls(
            name,
            storage.resolve_uri(spark, name).rstrip("/"),
            TaskFolder.of(spark, name),
        )

    def covers(self, other: "Prefix") -> bool:
        """Return whether this prefix includes every file under `other`."""
        return f"{other.address}/".startswith(f"{self.address}/") and _is_visible(
            other.address[len(self.address) :]
        )

    def open(self, entry: dict) -> pa.NativeFile:
        """Open a file by its `path`, or from its `content` if tasks cannot access the storage directly."""
        return (
            self.folder.open(entry["path"])
            if self.folder
            else pa.BufferReader(entry["content"])
        )


def inspect_files(
    spark: SparkSession,
    prefixes: Sequence[Prefix],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build the manifest of all `.parquet` files recursively, decoding every page of `columns` (default: all).

    One task lists the top level of each prefix. Subdirectories are then distributed across tasks for recursive
    listing, and the files are repartitioned for validation.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    roots_df = spark.range(
        len(prefixes), numPartitions=max(len(prefixes), 1)
    ).selectExpr("id AS prefix", "'' AS path")
    entries_df = roots_df.mapInArrow(
        partial(_expand_folders, prefixes, recursive=False),
        from_arrow_schema(_LISTING_ARROW_SCHEMA),
    )
    entries_df = entries_df.repartition("path").mapInArrow(
        partial(_expand_folders, prefixes, recursive=True), entries_df.schema
    )
    file_dfs = [entries_df.repartition(num_partitions, "path")]
    file_dfs += [
        _read_binary_files(spark, prefixes, index)
        for index, prefix in enumerate(prefixes)
        if not prefix.folder
    ]
    return reduce(
        DataFrame.union,
        (
            df.mapInArrow(
                partial(_inspect_file_batches, prefixes, columns), MANIFEST_SCHEMA
            )
            for df in file_dfs
        ),
    )


def read_files(
    manifest_df: DataFrame,
    prefixes: Sequence[Prefix],
    prefix_index: int,
    schema_json: str,
    total_bytes: int,
) -> DataFrame:
    """Read a prefix's files that share a schema, keeping their types. Any error fails the task, which is retried."""
    spark = manifest_df.sparkSession
    schema = parse_layout(schema_json)
    files_df = manifest_df.where(
        (col("prefix") == prefix_index)
        & (col("layout") == schema_json)
        & (col("rows") > 0)
    )
    if prefixes[prefix_index].folder:
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        num_splits = least(ceil(col("bytes") / split_bytes), "row_groups")
        files_df = files_df.select(
            "path",
            num_splits.alias("splits"),
            explode(sequence(lit(0), num_splits - 1)).alias("split"),
        )
        num_partitions = max(
            math.ceil(total_bytes / split_bytes), spark.sparkContext.defaultParallelism
        )
        files_df = files_df.repartition(num_partitions, "path", "split")
    else:
        files_df = _read_binary_files(spark, prefixes, prefix_index).join(
            files_df, "path", "left_semi"
        )
    return _hide_size_estimate(files_df).mapInArrow(
        partial(_read_splits, prefixes[prefix_index], to_arrow_schema(schema)), schema
    )


def parse_layout(schema_json: str) -> StructType:
    """Parse a manifest `layout` value into a Spark schema."""
    return StructType.fromJson(json.loads(schema_json))


def _is_visible(path: str) -> bool:
    """Return whether a path passes Spark's hidden-file filter."""
    return not any(
        name.startswith(".") or (name.startswith("_") and "=" not in name)
        for name in path.split("/")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _expand_folders(
    prefixes: Sequence[Prefix], batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry (one with neither `bytes` nor `problem`) with its contents."""

    def expand_entry(entry: dict) -> list[dict]:
        folder = prefixes[entry["prefix"]].folder
        if entry.get("bytes") is not None or entry.get("problem"):
            return [entry]
        try:
            listing = folder.entries(entry["path"], recursive) if folder else {}
        except OSError as error:
            return [entry | {"problem": f"cannot be listed: {error}"}]
        return [
            entry | {"path": path, "bytes": info.size if info.is_file else None}
            for path, info in listing.items()
            if _is_visible(path)
            and (info.path.endswith(".parquet") if info.is_file else not recursive)
        ]

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [child for entry in batch.to_pylist() for child in expand_entry(entry)],
            _LISTING_ARROW_SCHEMA,
        )


def _read_binary_files(
    spark: SparkSession, prefixes: Sequence[Prefix], prefix_index: int
) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    root = unquote(prefixes[prefix_index].address).replace(":///", ":/", 1)
    return reader.load(prefixes[prefix_index].name).select(
        lit(prefix_index).alias("prefix"),
        substr("path", lit(len(root) + 2)).alias("path"),
        col("length").alias("bytes"),
        "content",
    )


def _inspect_file_batches(
    prefixes: Sequence[Prefix],
    columns: Sequence[str] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def inspect_file(entry: dict) -> dict:
        # Transient storage errors look like corrupt pages, so retry once before marking a file as unreadable.
        for _ in range(2):
            try:
                with prefixes[entry["prefix"]].open(entry) as source:
                    return _validate_and_describe_file(_open_parquet(source), columns)
            except (
                OSError,
                ValueError,
                pa.ArrowNotImplementedError,
                PySparkTypeError,
            ) as error:
                error_message = f"cannot be read: {' '.join(str(error).split())}"
        return {"problem": error_message}

    for batch in batches:
        entries = [
            entry
            | {"content": None}
            | ({} if entry.get("problem") else inspect_file(entry))
            for entry in _iter_rows([batch])
        ]
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_ARROW_SCHEMA)


def _open_parquet(source: pa.NativeFile) -> pq.ParquetFile:
    return pq.ParquetFile(
        source, coerce_int96_timestamp_unit="us", page_checksum_verification=True
    )


def _validate_and_describe_file(
    file: pq.ParquetFile, columns: Sequence[str] | None
) -> dict:
    selected_columns = {
        name.lower()
        for name in (file.schema_arrow.names if columns is None else columns)
    }
    int96_columns = {
        column.path for column in file.schema if column.physical_type == "INT96"
    }
    fields = [
        _to_spark_field(field, field.name in int96_columns)
        for field in file.schema_arrow
        if field.name.lower() in selected_columns
    ]
    file_schema = StructType(
        fields if columns is None else sorted(fields, key=lambda field: field.name)
    )
    row_count = sum(
        map(
            len,
            file.iter_batches(
                _BATCH_ROWS, columns=file_schema.names, use_threads=False
            ),
        )
    )
    if row_count != file.metadata.num_rows:
        raise pa.ArrowInvalid(f"{row_count} rows instead of {file.metadata.num_rows}")
    return {
        "rows": row_count,
        "row_groups": file.num_row_groups,
        "layout": file_schema.json(),
    }


def _to_spark_field(field: pa.Field, is_int96: bool) -> StructField:
    """Convert an Arrow field to Spark. Metadata flags nanosecond types, which Spark's native reader rejects."""
    data_type = from_arrow_type(
        _WIDER_TYPES.get(field.type, field.type), prefer_timestamp_ntz=True
    )
    metadata = {"unit": "ns"} if getattr(field.type, "unit", None) == "ns" else None
    return StructField(
        field.name, TimestampType() if is_int96 else data_type, metadata=metadata
    )


def _read_splits(
    prefix: Prefix, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in _iter_rows(batches):
        with prefix.open(split) as source:
            file = _open_parquet(source)
            row_groups = range(
                split.get("split", 0), file.num_row_groups, split.get("splits", 1)
            )
            for batch in file.iter_batches(
                _BATCH_ROWS, row_groups, schema.names, use_threads=False
            ):
                yield (
                    batch.select(schema.names).cast(schema, safe=False)
                    if schema
                    else batch
                )


def _hide_size_estimate(files_df: DataFrame) -> DataFrame:
    """Drop the size estimate so Spark does not broadcast the files' data based on the size of the file list."""
    spark = files_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            files_df._jdf.rdd(), files_df._jdf.schema()
        ),
        spark,
    )
