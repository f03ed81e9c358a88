"""Shuffle records that are too small and too numerous to store as one Spark row each.

A record is an element of a structured numpy array whose first field is a 64-bit `id`. Each task packs its records into
one compressed row per hash bucket. On a large corpus, buckets outnumber a task's in-memory records, which would leave
one record per row. Records are therefore shuffled in multiple hops, each resolving one more digit of the bucket id.
Each row then holds a fixed fraction of the packed batch, and the cost per gigabyte stays constant.

Every hop writes the records to disk again. To keep disk usage per gigabyte constant too, a corpus that needs several
hops is processed in the same number of waves, each covering a subset of the keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from nichemap.llm.arrays import (
    to_binary_array,
    mix64,
    counts_to_offsets,
    run_offsets,
    iter_bounded_slices,
    stable_argsort,
)
from nichemap.llm.texts import Texts

PACKED_SCHEMA = "bucket long, count long, content binary"

# Maps 64-bit keys to a boolean mask that selects the keys in one wave.
WaveFilter = Callable[[np.ndarray], np.ndarray]

# Approximate number of records to unpack at a time, regardless of bucket size.
_RECORDS_AT_ONCE = 2**19


@dataclass(frozen=True)
class Parcel:
    """A batch of records, each with a routing hash that determines its bucket and an optional text payload."""

    records: np.ndarray
    routes: np.ndarray
    texts: pa.BinaryArray | None = None

    @classmethod
    def concat(cls, parts: Sequence["Parcel"]) -> "Parcel":
        """Concatenate parcels into one."""
        texts = (
            None
            if parts[0].texts is None
            else pa.concat_arrays([part.texts for part in parts])
        )
        return cls(
            concat([part.records for part in parts]),
            np.concatenate([part.routes for part in parts]),
            texts,
        )

    def __len__(self) -> int:
        return len(self.records)

    def where(self, mask: np.ndarray) -> "Parcel":
        """Filter the parcel by a boolean mask."""
        texts = None if self.texts is None else self.texts.filter(mask)
        return Parcel(self.records.compress(mask), self.routes[mask], texts)


@dataclass(frozen=True)
class Router:
    """Partitions records by routing hash into `fan_out ** hops` buckets per wave.

    An intermediate group holds as many records as `lane_buckets` final buckets.
    """

    dtype: np.dtype
    fan_out: int
    hops: int
    with_texts: bool = False
    lane_buckets: int = 1

    @classmethod
    def of(
        cls, dtype: np.dtype, min_buckets: int, max_fan_out: int, **options: int
    ) -> "Router":
        """Create a router with at least `min_buckets` buckets in total, in the fewest hops `max_fan_out` allows."""
        hops = next(
            hops for hops in count(1) if hops * max_fan_out**hops >= min_buckets
        )
        return cls(
            dtype,
            min(math.ceil((min_buckets / hops) ** (1 / hops)), max_fan_out),
            hops,
            **options
        )

    def pack(
        self, parcel: Parcel, hop: int = 1, parent_bucket: int = 0
    ) -> pa.RecordBatch:
        """Serialize to `PACKED_SCHEMA` rows for a hop, delta-encoding ids and transposing bytes to aid compression."""
        remaining_routes, digits = np.divmod(
            parcel.routes.astype(np.uint64, copy=False), self.fan_out
        )
        digits = digits.astype(np.min_scalar_type(self.fan_out))
        order = np.argsort(digits, kind="stable")
        offsets = run_offsets(digits[order])
        records = parcel.records.take(order)
        id_deltas = np.diff(records["id"], prepend=0)
        id_deltas[offsets[:-1]] = records["id"][offsets[:-1]]
        records["id"] = id_deltas

        fields, text_payloads = [records], [b""] * (len(offsets) - 1)
        if hop < self.hops:
            fields.append(
                (remaining_routes % self._buckets_after(hop)).astype(
                    self._onward_type(hop)
                )[order]
            )
        if self.with_texts:
            texts = Texts.of(parcel.texts.take(order))
            fields.append(np.diff(texts.offsets).astype("<u4"))
            text_payloads = map(
                np.ndarray.tobytes, np.split(texts.data, texts.offsets[offsets[1:-1]])
            )
        byte_matrix = np.hstack(
            [field.view(np.uint8).reshape(-1, field.itemsize) for field in fields]
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        contents = [
            compress(byte_matrix[a:b].T.copy().tobytes() + payload)
            for (a, b), payload in zip(pairwise(offsets), text_payloads)
        ]
        buckets = parent_bucket * self.fan_out + digits[order[offsets[:-1]]].astype(
            np.int64
        )
        return pa.record_batch(
            {
                "bucket": buckets,
                "count": np.diff(offsets),
                "content": pa.array(contents, "binary"),
            }
        )

    def unpack(self, batches: Iterable[pa.RecordBatch], hop: int) -> Iterator[Parcel]:
        """Deserialize a hop's `pack` output into parcels of bounded size, with routes for the remaining hops only."""
        for batch in batches:
            for row_slice in iter_bounded_slices(
                counts_to_offsets(batch["count"].to_numpy()), _RECORDS_AT_ONCE
            ):
                yield self._parcel(batch[row_slice], hop)

    def gather(
        self,
        rows: DataFrame,
        bucket_fn: Callable[[Iterator[Parcel]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed rows to their final buckets and apply `bucket_fn` to each bucket's parcels.

        Intermediate groups are salted with a `lane` derived from the source partition. Earlier hops have fewer
        resolved digits and use more lanes, so intermediate group size does not grow with the corpus either.
        """
        for hop in range(1, self.hops):
            salted = rows.withColumn(
                "lane",
                spark_partition_id()
                % -(-self._buckets_after(hop) // self.lane_buckets),
            )
            rows = salted.groupBy("bucket", "lane").applyInArrow(
                self._relay(hop), PACKED_SCHEMA
            )

        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return bucket_fn(self.unpack(batches, self.hops))

        return rows.groupBy("bucket").applyInArrow(process_bucket, schema)

    def in_waves(
        self,
        wave_fn: Callable[[WaveFilter], DataFrame],
        store: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Union all wave results. With multiple waves, each is stored and its shuffle data dropped before the next."""
        waves = [
            wave_fn(partial(_in_wave, number, self.hops)) for number in range(self.hops)
        ]
        return reduce(DataFrame.union, map(store, waves)) if self.hops > 1 else waves[0]

    def addressed(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records for `deliver`, routing them by the hash of their id."""
        return self.pack(Parcel(records, mix64(records["id"])))

    def deliver(self, rows: DataFrame) -> DataFrame:
        """Group packed records by id, returning one row per `id` with all its `records`."""

        def group_by_id(parcels: Iterator[Parcel]) -> Iterator[pa.RecordBatch]:
            records = concat([parcel.records for parcel in parcels])
            records = records.take(stable_argsort(mix64(records["id"])))
            offsets = run_offsets(records["id"])
            yield pa.record_batch(
                {
                    "id": records["id"][offsets[:-1]],
                    "records": to_binary_array(offsets, records),
                }
            )

        return self.gather(rows, group_by_id, "id long, records binary")

    def _relay(self, hop: int) -> Callable:
        def repack_for_next_hop(
            group_key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for parcel in self.unpack(batches, hop):
                yield self.pack(parcel, hop + 1, group_key[0].as_py())

        return repack_for_next_hop

    def _parcel(self, rows: pa.RecordBatch, hop: int) -> Parcel:
        dtypes = [
            self.dtype,
            *[self._onward_type(hop)] * (hop < self.hops),
            *[np.dtype("<u4")] * self.with_texts,
        ]
        field_offsets = counts_to_offsets([dtype.itemsize for dtype in dtypes])
        counts = rows["count"].to_numpy()
        offsets = counts_to_offsets(counts)
        decompress = zstandard.ZstdDecompressor().decompress
        byte_matrix = np.empty((offsets[-1], field_offsets[-1]), np.uint8)
        text_payloads = []
        for (a, b), content in zip(
            pairwise(offsets), map(decompress, rows["content"].to_pylist())
        ):
            byte_matrix[a:b].T[:] = np.frombuffer(
                content, np.uint8, (b - a) * field_offsets[-1]
            ).reshape(-1, b - a)
            text_payloads.append(content[(b - a) * field_offsets[-1] :])

        records, *extra_fields = (
            byte_matrix[:, a:b].ravel().view(dtype)
            for dtype, (a, b) in zip(dtypes, pairwise(field_offsets))
        )
        prefix_sums = counts_to_offsets(records["id"])
        records["id"] = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], counts)
        routes = (
            extra_fields[0] if hop < self.hops else np.zeros(len(records), np.uint8)
        )
        text_bytes = np.frombuffer(b"".join(text_payloads), np.uint8)
        return Parcel(
            records,
            routes,
            (
                to_binary_array(counts_to_offsets(extra_fields[-1]), text_bytes)
                if self.with_texts
                else None
            ),
        )

    def _buckets_after(self, hop: int) -> int:
        return self.fan_out ** (self.hops - hop)

    def _onward_type(self, hop: int) -> np.dtype:
        return np.min_scalar_type(self._buckets_after(hop))


def _in_wave(number: int, waves: int, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys in wave `number`. Uses the high bits because the low bits may select the bucket."""
    return (keys >> 48) * waves >> 16 == number


def unpack_record_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `deliver` into (row index per record, records). Null values yield no records."""
    packed = Texts.of(column)
    return np.repeat(
        np.arange(len(packed)), np.diff(packed.offsets) // dtype.itemsize
    ), packed.data.view(dtype)


def concat(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays of the same dtype as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def from_columns(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from one column of values per field."""
    return np.rec.fromarrays(columns, dtype=dtype).view(dtype, np.ndarray)
