"""Helpers for applying vectorized functions to DataFrames."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nichemap.functions.columns import unique_column_name
from nichemap.llm.arrays import run_offsets
from nichemap.llm.texts import BLOCK_BYTES, Texts

INTERVALS_TYPE = "array<struct<start: long, end: long>>"


def to_utf8_bytes(text_column: str) -> Column:
    """Convert a text column to valid UTF-8 bytes. Nulls become empty, and invalid sequences become U+FFFD."""
    return coalesce(make_valid_utf8(col(text_column).cast("string")), lit("")).cast(
        "binary"
    )


def select_id_and_text(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select a long `id` and a binary `text`, dropping rows with a null id."""
    return docs_df.select(
        col(id_column).cast("long").alias("id"),
        to_utf8_bytes(text_column).alias("text"),
    ).where("id IS NOT NULL")


def with_computed_columns(
    df: DataFrame,
    schema_ddl: str,
    compute: Callable[..., Sequence[np.ndarray | pa.Array]],
    text: Column,
    *extra_columns: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` by calling `compute(texts, *extra_columns)` on each block of rows.

    Existing columns with the same names are replaced. Only the input columns are serialized to Python, and only
    once, regardless of how many output columns are selected or filtered on.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_in_blocks(
        batches: Iterator[Tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            text_array, *extra_arrays = batch if isinstance(batch, tuple) else (batch,)
            for block_rows, block in Texts.of(text_array).blocks(block_bytes):
                columns = compute(
                    block, *(column[block_rows] for column in extra_arrays)
                )
                yield pa.StructArray.from_arrays(columns, arrow_type.names).cast(
                    arrow_type
                )

    return with_struct_fields(
        df, arrow_udf(compute_in_blocks, schema)(text, *extra_columns), schema.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct into columns, replacing any with the same names. Filters do not re-evaluate it."""
    rename_map = {unique_column_name(df, f"new_{name}"): name for name in names}
    return (
        df.select("*", inline(array(struct)).alias(*rename_map))
        .drop(*names)
        .withColumnsRenamed(rename_map)
    )


def bucket_count(df: DataFrame, row_size: Column, bucket_size: int) -> int:
    """Return the number of hash buckets needed for the total `row_size`, with at least one per shuffle partition."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return max(
        math.ceil(total_size / bucket_size),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `compute(batch, offsets)` on batches of complete groups, each sorted by `sort_keys`.

    Unlike `applyInArrow`, a single call handles thousands of small groups. Group keys must be non-null integers,
    and the caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in group_keys))[:-1]
            if offsets[-1]:
                yield from compute(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from compute(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *sort_keys)
        .mapInArrow(process_partition, schema)
    )
