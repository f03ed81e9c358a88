"""Fault-tolerant reads and exactly-once appends for plain Parquet files."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    nanvl,
    nullif,
    substring_index,
    when,
)
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from nichemap.sources import storage
from nichemap.sources.manifest import Prefix, inspect_files, parse_layout, read_files
from nichemap.sources.schemas import require_columns
from nichemap.sources.task_files import TaskFolder, run_tasks

log = logging.getLogger(__name__)

# Maximum number of skipped files to log individually. Above this, they are all written to a report instead.
_MAX_LOGGED_FILES = 100


@dataclass(frozen=True)
class Skipped:
    """Skipped prefixes and files as (path, reason) pairs. `files` is unbounded, so it is kept as DataFrames."""

    prefixes: tuple[tuple[str, str], ...] = ()
    files: tuple[DataFrame, ...] = ()
    file_count: int = 0

    def __add__(self, other: "Skipped") -> "Skipped":
        return Skipped(
            self.prefixes + other.prefixes,
            self.files + other.files,
            self.file_count + other.file_count,
        )

    def __len__(self) -> int:
        return len(self.prefixes) + self.file_count

    def __iter__(self) -> Iterator[tuple[str, str]]:
        return chain(
            self.prefixes,
            chain.from_iterable(df.toLocalIterator() for df in self.files),
        )


@dataclass(frozen=True)
class Scan:
    """The result of a scan: the readable rows and the skipped inputs."""

    rows: DataFrame
    skipped: Skipped = Skipped()


def scan_parquet(
    spark: SparkSession,
    prefixes: Sequence[str],
    schema: StructType | None = None,
    *,
    required: Sequence[str] = (),
) -> Scan:
    """Recursively read all `.parquet` files under the prefixes and union them by column name.

    Missing columns are filled with nulls, but a `required` column missing from every file raises an error.
    Columns whose type differs from `schema` are cast, and values that cannot be cast become null. Without a
    schema, the file schemas are merged and their types must match.

    Missing, empty or unlistable prefixes, and files with corrupt data in any schema column, are skipped
    entirely, reported and listed in the result. Declare only the columns the job uses to avoid needless skips.

    Executors first validate all files (see `manifest`), and the driver collects only one row per prefix and
    file schema. Prefixes whose files all match the schema use Spark's native reader, with filter pushdown and
    pruning; the rest are read through the manifest. Both paths fail on read errors, so transient storage
    failures are retried instead of silently truncating a file's data.
    """
    resolved_prefixes, skipped_prefixes = _resolve_prefixes(spark, prefixes)
    groups, manifest_df = [], None
    if resolved_prefixes:
        manifest_df = storage.materialize(
            inspect_files(spark, resolved_prefixes, schema and schema.names), "manifest"
        )
        aggregations = F.count("*").alias("files"), F.sum("bytes").alias("bytes")
        groups = manifest_df.groupBy("prefix", "layout").agg(*aggregations).collect()

    file_schemas = {
        schema_json: parse_layout(schema_json)
        for schema_json in sorted({group.layout for group in groups} - {None})
    }
    schema = _merge_schemas(file_schemas.values()) if schema is None else schema
    if file_schemas:
        require_columns(
            ", ".join(prefixes),
            (
                name
                for file_schema in file_schemas.values()
                for name in file_schema.names
            ),
            required,
        )

    dfs = []
    for prefix_index, prefix in enumerate(resolved_prefixes):
        bytes_by_schema = {
            group.layout: group.bytes
            for group in groups
            if group.prefix == prefix_index
        }
        if not bytes_by_schema:
            skipped_prefixes.append((prefix.name, "no Parquet files"))
        elif all(
            schema_json and _matches_schema(file_schemas[schema_json], schema)
            for schema_json in bytes_by_schema
        ):
            dfs.append(_build_parquet_reader(spark, schema).parquet(prefix.name))
        else:
            dfs += [
                _cast_to_schema(
                    read_files(
                        manifest_df,
                        resolved_prefixes,
                        prefix_index,
                        schema_json,
                        bytes_by_schema[schema_json],
                    ),
                    schema,
                )
                for schema_json in bytes_by_schema
                if schema_json
            ]

    for prefix, reason in skipped_prefixes:
        log.warning("Skipped %s: %s", prefix, reason)
    skipped = Skipped(tuple(skipped_prefixes))
    if bad_file_count := sum(group.files for group in groups if not group.layout):
        skipped += _report_skipped_files(manifest_df, resolved_prefixes, bad_file_count)
    return Scan(
        reduce(DataFrame.union, dfs) if dfs else empty_table(spark, schema), skipped
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_present(
    spark: SparkSession, folder: str, schema: StructType, **options: object
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if nothing has been written to it yet."""
    if storage.list_names(spark, folder):
        return _build_parquet_reader(spark, schema).options(**options).parquet(folder)
    return empty_table(spark, schema)


def append_once(
    df: DataFrame,
    folder: str,
    load_id: str,
    partition_by: Sequence[str] = (),
    map_partition_path: Callable[[str], str] = str,
) -> bool:
    """Append rows to a Parquet directory exactly once, even if the load is interrupted or retried.

    Rows are written to a hidden staging directory, and a marker file commits that attempt. Executors then move
    the files directly into their partition directories, where any reader can see them, with filenames that
    identify the load and task. A retry finds the marker and moves only the remaining files.
    `map_partition_path` maps a partition's relative path to its final path.

    Returns whether this call computed the rows.
    """
    spark = df.sparkSession
    marker_path = f"{folder}/_loads/{load_id}"
    attempt_dir = storage.OwnFolder(spark, "attempt", f"{folder}/_staging")
    is_new = not storage.exists(spark, marker_path)
    if is_new:
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(attempt_dir.path)
        storage.create_file_atomically(
            spark, marker_path, attempt_dir.path.rpartition("/")[2].encode()
        )

    def get_final_path(path: str) -> str:
        partition, slash, name = path.rpartition("/")
        return f"{map_partition_path(partition + slash)}load-{load_id}-{name}"

    staging = f"_staging/{storage.read_bytes(spark, marker_path).decode()}"
    if storage.exists(spark, f"{folder}/{staging}"):
        _move_files(spark, folder, staging, get_final_path)
    attempt_dir.remove()
    return is_new


def _move_files(
    spark: SparkSession, folder: str, staging: str, final_path: Callable[[str], str]
) -> None:
    """Move staged files on the executors, or sequentially on the driver if tasks cannot access the storage."""
    if task_folder := TaskFolder.of(spark, folder):
        # Ignore missing files: when a task is retried, its failed attempt may already have moved some of them.
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        files_df = reader.load(f"{folder}/{staging}").select(
            substring_index("path", f"/{staging}/", -1)
        )
        run_tasks(
            files_df.mapInArrow(
                partial(_move_file_batches, task_folder, staging, final_path),
                files_df.schema,
            )
        )
    else:
        for path in list(storage.walk_files(spark, f"{folder}/{staging}")):
            storage.move(
                spark, f"{folder}/{staging}/{path}", f"{folder}/{final_path(path)}"
            )


def _move_file_batches(
    folder: TaskFolder,
    staging: str,
    final_path: Callable[[str], str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            folder.move(f"{staging}/{path}", final_path(path))
        yield batch


def _build_parquet_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    ).schema(schema)


def _resolve_prefixes(
    spark: SparkSession, names: Sequence[str]
) -> tuple[list[Prefix], list[tuple[str, str]]]:
    """Return the existing prefixes with overlaps removed, and (name, reason) pairs for inaccessible ones."""
    resolved, skipped = [], []
    for name in dict.fromkeys(names):
        try:
            if not storage.exists(spark, name):
                skipped.append((name, "missing"))
                continue
            prefix = Prefix.of(spark, name)
            if not prefix.folder:
                _build_parquet_reader(spark, StructType()).parquet(name)
        except (Py4JJavaError, PySparkException) as error:
            cause = error.java_exception if isinstance(error, Py4JJavaError) else error
            skipped.append((name, f"cannot be listed: {str(cause).splitlines()[0]}"))
            continue
        if not any(other.covers(prefix) for other in resolved):
            resolved = [
                *(other for other in resolved if not prefix.covers(other)),
                prefix,
            ]
    return resolved, skipped


def _report_skipped_files(
    manifest_df: DataFrame, prefixes: Sequence[Prefix], count: int
) -> Skipped:
    root = lit([unquote(prefix.address) for prefix in prefixes])[col("prefix")]
    path = concat_ws("/", root, nullif("path", lit("")))
    skipped_df = manifest_df.where(col("problem").isNotNull()).select(
        path.alias("path"), col("problem").alias("reason")
    )
    if count <= _MAX_LOGGED_FILES:
        for row in skipped_df.collect():
            log.warning("Skipped %s: %s", *row)
    else:
        skipped_df.write.json(
            report_path := storage.new_scratch_path(
                manifest_df.sparkSession, "skipped-files"
            )
        )
        log.warning("Skipped the %d files that %s lists", count, report_path)
    return Skipped(files=(skipped_df,), file_count=count)


def _merge_schemas(file_schemas: Iterable[StructType]) -> StructType:
    fields = {}
    for field in chain.from_iterable(file_schemas):
        existing = fields.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        if existing.dataType != field.dataType:
            raise TypeError(
                f"Files store {field.name} as {existing.dataType} and as {field.dataType}; give a schema"
            )
    return StructType(list(fields.values()))


def _matches_schema(file_schema: StructType, schema: StructType) -> bool:
    expected_types = {field.name.lower(): field.dataType for field in schema}
    return all(
        expected_types[field.name.lower()] == field.dataType and not field.metadata
        for field in file_schema
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to `schema`, filling missing ones with nulls.

    Integers are cast to strings with all their digits, even if a writer stored them as floats because of nulls.
    """
    column_indices = {name.lower(): index for index, name in enumerate(df.columns)}

    def cast_column(field: StructField) -> Column:
        if (index := column_indices.get(field.name.lower())) is None:
            return lit(None).cast(field.dataType)
        value = df[index]
        if (
            isinstance(df.schema[index].dataType, FractionalType)
            and field.dataType == StringType()
        ):
            integer_value = value.try_cast("decimal(38, 0)")
            return when(integer_value == value, integer_value.cast("string")).otherwise(
                nanvl(value, lit(None)).cast("string")
            )
        return value.try_cast(field.dataType)

    return df.select(*(cast_column(field).alias(field.name) for field in schema))
