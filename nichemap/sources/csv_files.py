"""Read and write CSV compatible with spreadsheets and pandas: UTF-8, a header row, and quotes escaped by doubling."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, monotonically_increasing_id, to_json
from pyspark.sql.types import ArrayType, StructType

from nichemap.sources.parquet_files import empty_table
from nichemap.sources.schemas import TEXT, require_columns, build_schema

ROW_ID = "row_id"

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_array_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV to a new directory. Arrays are serialized as JSON; null and '' both become an empty field."""
    serialized_df = rows.withColumns(
        {name: to_json(name) for name in _get_array_columns(rows.schema)}
    )
    serialized_df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def write_sheet(rows: DataFrame, path: str) -> None:
    """Write CSV with an unnamed leading index column: `row_id` if present, otherwise a generated unique id."""
    row_id = col(ROW_ID) if ROW_ID in rows.columns else monotonically_increasing_id()
    write_csv(
        rows.select(
            row_id.alias(""), *(name for name in rows.columns if name != ROW_ID)
        ),
        path,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` by name, treating an unnamed first column as `row_id`.

    Empty fields are read as null, while 'NA' and 'null' remain strings. Arrays may be JSON or Python literals.
    Missing columns, malformed rows and mismatched headers across files raise an error.
    """
    # Spark can auto-detect the line separator, but then rewrites the carriage returns inside captions.
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line is None:
        return empty_table(spark, schema)
    line_sep = "\r\n" if first_line.value.endswith("\r") else "\n"
    header = next(csv.reader([first_line.value]))
    column_names = [header[0] or ROW_ID, *header[1:]]
    require_columns(path, column_names, schema.names)

    array_cols = _get_array_columns(schema)
    scalar_types = {
        field.name: field.dataType for field in schema if field.name not in array_cols
    }
    file_schema = build_schema(
        **{
            raw_name: scalar_types.get(name.lower(), TEXT)
            for raw_name, name in zip(header, column_names)
        }
    )
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep=line_sep,
        mode="FAILFAST",
        enforceSchema=False,
    )
    parsed_arrays = {
        name: from_json(name, schema[name].dataType, {"mode": "FAILFAST"})
        for name in array_cols
    }
    return (
        reader.schema(file_schema)
        .csv(path)
        .toDF(*column_names)
        .select(*schema.names)
        .withColumns(parsed_arrays)
    )
