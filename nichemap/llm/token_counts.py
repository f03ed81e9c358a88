"""Token totals by source, language and tokenizer version, maintained incrementally from deltas."""

import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, zeroifnull
from pyspark.sql.types import StructType

from nichemap.functions.columns import unique_column_name
from nichemap.llm.bpe import ENCODING_BLOCK_BYTES, Vocabulary
from nichemap.llm.frames import to_utf8_bytes, with_computed_columns
from nichemap.llm.scratch import Scratch
from nichemap.models.workers import broadcast_loader
from nichemap.sources.parquet_files import empty_table
from nichemap.sources.versions import Version

GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_NUMBER = re.compile("0|[1-9][0-9]*")


def count_tokens(
    docs: DataFrame, vocabularies: Sequence[Vocabulary], text: str = "text"
) -> DataFrame:
    """Return one row per input row and vocabulary, adding `tokenizer` (its version) and the full text's `n_tokens`.

    Existing columns with these names are replaced. Null or empty text has 0 tokens, duplicate rows are kept, and
    empty input produces empty output.
    """
    load_vocabularies = broadcast_loader(lambda: vocabularies)
    count_columns = [
        unique_column_name(docs, f"count_{index}") for index in range(len(vocabularies))
    ]
    counts = with_computed_columns(
        docs,
        ", ".join(f"{name} long" for name in count_columns),
        lambda texts: [
            vocabulary.encode(texts).value_lengths()
            for vocabulary in load_vocabularies()
        ],
        to_utf8_bytes(text),
        block_bytes=ENCODING_BLOCK_BYTES,
    )
    versions = lit([vocabulary.version for vocabulary in vocabularies])
    exploded_counts = inline(arrays_zip(versions, array(*count_columns))).alias(
        "tokenizer", "n_tokens"
    )
    return (
        counts.drop("tokenizer", "n_tokens")
        .select("*", exploded_counts)
        .drop(*count_columns)
    )


def deltas_for_inserts(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents, given rows with the group keys and `n_tokens`."""
    return counts.select(*GROUP_KEYS, lit(1).alias("n_documents"), "n_tokens")


def deltas_for_deletes(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given their last recorded counts."""
    return counts.select(
        *GROUP_KEYS, lit(-1).alias("n_documents"), (-col("n_tokens")).alias("n_tokens")
    )


def deltas_for_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose token count, source or language has changed."""
    return deltas_for_deletes(before).union(deltas_for_inserts(after))


@dataclass(frozen=True)
class TokenLedger:
    """Token totals stored in a directory. A commit reads its deltas and one row per group, never the full corpus.

    New totals are published atomically with their batch id, which makes commits idempotent. A batch replayed after
    an interruption or stream restart is counted exactly once, and batches may arrive in any order.
    """

    spark: SparkSession
    root: str

    def totals(self) -> DataFrame:
        """Return the group keys, `n_documents` and `n_tokens`, omitting groups where both totals are 0."""
        return self._totals(Version.latest(self.spark, self.root))

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply signed deltas and return True, or return False if the batch was already committed.

        Can be passed directly to `foreachBatch`. A null key forms its own group and a null count is treated as 0.
        Duplicate rows are all counted, extra columns are ignored, and an empty batch only records its id.
        """
        aggregated = None
        with Scratch(self.spark, "deltas") as scratch:
            while True:
                version = Version.latest(self.spark, self.root)
                batch_ids = _BatchIds(
                    version.content.get("batches", []), version.content.get("runs", [])
                )
                if str(batch_id) in batch_ids:
                    return False
                aggregated = (
                    scratch.store(_aggregate_deltas(deltas))
                    if aggregated is None
                    else aggregated
                )
                data_dir = version.new_data_name()
                _aggregate_deltas(
                    self._totals(version).union(aggregated)
                ).write.parquet(f"{self.root}/{data_dir}")
                batch_ids = batch_ids.including(str(batch_id))
                # Optimistic concurrency: if another writer committed first, retry against its totals.
                with suppress(FileExistsError):
                    version.publish_next(
                        {
                            "totals": data_dir,
                            "batches": batch_ids.names,
                            "runs": batch_ids.runs,
                        }
                    )
                    return True

    def _totals(self, version: Version) -> DataFrame:
        if not version.number:
            return empty_table(self.spark, StructType.fromDDL(_TOTALS_SCHEMA))
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.root}/{version.content['totals']}"
        )


@dataclass(frozen=True)
class _BatchIds:
    """A set of batch ids. Consecutive numbers are stored as [first, last] ranges, so a stream needs only one entry."""

    names: list[str]
    runs: list[list[int]]

    def __contains__(self, batch_id: str) -> bool:
        in_range = _NUMBER.fullmatch(batch_id) and any(
            first <= int(batch_id) <= last for first, last in self.runs
        )
        return bool(in_range) or batch_id in self.names

    def including(self, batch_id: str) -> "_BatchIds":
        """Return a new set with `batch_id` added. The id must not already be present."""
        if not _NUMBER.fullmatch(batch_id):
            return _BatchIds([*self.names, batch_id], self.runs)
        ranges = []
        for first, last in sorted([*self.runs, [int(batch_id)] * 2]):
            if ranges and ranges[-1][1] + 1 == first:
                ranges[-1][1] = last
            else:
                ranges.append([first, last])
        return _BatchIds(self.names, ranges)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    grouped = deltas.groupBy(
        *(col(key).cast("string").alias(key) for key in GROUP_KEYS)
    )
    totals = grouped.agg(
        *(
            zeroifnull(F.sum(name)).cast("long").alias(name)
            for name in ("n_documents", "n_tokens")
        )
    )
    return totals.where((col("n_documents") != 0) | (col("n_tokens") != 0))
