"""Pack tokenised documents into fixed-size training sequences with little padding and no unnecessary splits."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from nichemap.functions.columns import unique_column_name
from nichemap.llm import arrays
from nichemap.llm.bpe import ENCODING_BLOCK_BYTES, Vocabulary
from nichemap.llm.frames import to_utf8_bytes
from nichemap.llm.packing_plan import Slots, plan_packing
from nichemap.llm.scratch import store
from nichemap.llm.texts import Texts
from nichemap.models.workers import broadcast_loader
from nichemap.operators.relational import add_row_number


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text in full, append `eos_token_id`, and split it into chunks only if it exceeds `capacity`.

    When a document is split, every chunk after the first is full. Returns only the id, `piece` (0-based chunk
    index), `start` (token offset in the document), `length` and `ids` (little-endian uint32 token ids).
    A null or empty text produces a single one-token chunk. Every row is chunked independently, including
    duplicates and rows with a null id. Empty input produces an empty result.
    """
    load_vocabulary = broadcast_loader(lambda: vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in Texts.of(batch["text"]).blocks(ENCODING_BLOCK_BYTES):
                encoded = load_vocabulary().encode(texts)
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                token_ids = np.insert(
                    encoded.values.to_numpy(), offsets[1:], eos_token_id
                ).astype("<u4")
                full_chunk_counts, remainders = np.divmod(np.diff(offsets), capacity)
                row_indices, chunk_indices = arrays.enumerate_runs(
                    full_chunk_counts + 1
                )
                ends = remainders[row_indices] + 1 + chunk_indices * capacity
                lengths = np.minimum(ends, capacity)
                chunk_tokens = arrays.to_binary_array(
                    arrays.counts_to_offsets(lengths), token_ids
                )
                columns = [
                    batch["id"][block].take(row_indices),
                    chunk_indices.astype(np.int32),
                    ends - lengths,
                    lengths,
                    chunk_tokens,
                ]
                yield pa.record_batch(
                    columns, ["id", "piece", "start", "length", "ids"]
                )

    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    chunks = texts.mapInArrow(
        chunk_batches, "id long, piece int, start long, length long, ids binary"
    )
    return chunks.withColumnRenamed("id", id_column)


def pack(
    chunks: DataFrame,
    capacity: int = 2048,
    num_groups: int = 128,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` based on its `length`, replacing those columns if present.

    Only the histogram of chunk lengths is passed to the planner (see `packing_plan`). Chunks are numbered in
    parallel, by length and then by `order_by`, and each row number maps to a slot in the plan. A higher `num_groups`
    reduces rounding but increases planning time.

    Sequences are numbered from 0 and filled without gaps. Duplicate rows get separate slots. Rows whose length is
    null or not between 1 and `capacity` get a null `sequence_id` and `offset`. Empty input produces an empty result.
    """
    row_id_column = unique_column_name(chunks, "row")
    stored_chunks = store(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_column, monotonically_increasing_id()
        ),
        "pieces",
    )
    lengths = stored_chunks.where(col("length").between(1, capacity))
    lengths = lengths.select("length", struct(*order_by, row_id_column).alias("order"))
    slots = sorted(
        plan_packing(
            dict(lengths.groupBy("length").count().collect()), capacity, num_groups
        )
    )

    plan = dict(
        zip(Slots._fields, np.array(slots, np.int64).reshape(-1, len(Slots._fields)).T)
    )
    plan["first_number"] = arrays.counts_to_offsets(plan["count"])[:-1]
    numbered = add_row_number(lengths, ["length", "order"], "number")
    slot_index = col("number") - col("first_number")
    assignments = numbered.join(
        broadcast(chunks.sparkSession.createDataFrame(pa.table(plan))), "length"
    )
    assignments = assignments.where(
        (slot_index >= 0) & (slot_index < col("count"))
    ).select(
        col("order")[row_id_column].alias(row_id_column),
        (
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("offset") + slot_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )
    # A shuffle hash join holds only the assignments in memory. The chunks, which may carry tokens, are streamed unsorted.
    return stored_chunks.join(
        assignments.hint("shuffle_hash"), row_id_column, "left"
    ).drop(row_id_column)


def assemble_sequences(
    packed_chunks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per training sequence: `sequence_id`, `doc_ids`, their `offsets` and the concatenated `ids`."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", col(id_column).alias("id"), "ids"))
    )
    sequences = (
        packed_chunks.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_tokens: concat(acc, chunk_tokens)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        token_ids.alias("ids"),
    )
