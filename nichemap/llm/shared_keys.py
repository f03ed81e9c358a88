"""Find 64-bit keys that occur in multiple documents, where each document has roughly one key per word.

One Spark row per key would take several times the size of the text. Keys are therefore packed (see `records`), at
about nine bytes each, and shuffled from blocks of documents to buckets of the same size.

A key shared by many documents is a hot key, flagged as `crowded`. To avoid skew, a block that detects one sends only
the entry with the lowest id to the key's bucket. The rest are known duplicates and can go through any bucket. Even a
key found in a third of all documents thus adds just one entry per block to its bucket, and a bucket retains only one
entry per hot key while the rest stream through.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from nichemap.llm import records
from nichemap.llm.arrays import mix64, run_offsets, stable_argsort
from nichemap.llm.frames import bucket_count
from nichemap.llm.records import Parcel, Router, WaveFilter
from nichemap.llm.scratch import Scratch
from nichemap.llm.texts import Texts

# Maps texts to three arrays: each key's row index (ascending), the key, and a second hash that selects its bucket.
KeyExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]

DOC_KEY_DTYPE = np.dtype([("id", "<i8"), ("key", "<u8"), ("crowded", "u1")])

# Values of `crowded` during the shuffle: not known to be hot, hot with the lowest id so far, hot with a higher id.
_UNKNOWN, _LEADS, _FOLLOWS = range(3)

# Each block and each bucket holds the keys for this many bytes of text.
_TEXT_BYTES = 2**22
_MAX_FAN_OUT = 4_096
_FOLD_KEYS = 2**20
_CROWD_IN_BLOCK = 64


def find_shared_keys(
    docs: DataFrame,
    key_extractor: KeyExtractor,
    scratch: Scratch,
    include_first: bool = False,
    crowd: int = 5_000,
) -> DataFrame:
    """Return each document's keys that also occur under a lower id, as `id` and `records` of `DOC_KEY_DTYPE`.

    `docs` must have a non-null long `id` and a binary `text`. With `include_first`, a shared key is also
    reported for the lowest id that contains it. A key may be listed more than once.

    A key is flagged as hot (`crowded`) in all of its documents or in none, and always if it occurs in at least
    `crowd` documents.
    """
    counter = KeyCount.of(
        bucket_count(docs, octet_length("text"), _TEXT_BYTES),
        key_extractor,
        include_first,
        crowd,
    )
    # Sort deterministically so that a retried task builds the same blocks as the failed attempt.
    sorted_docs = docs.sortWithinPartitions("id", F.hash("text"))

    def process_wave(wave_filter: WaveFilter) -> DataFrame:
        packed = sorted_docs.mapInArrow(
            partial(counter.deal, wave_filter), records.PACKED_SCHEMA
        )
        return counter.router.gather(packed, counter.settle, records.PACKED_SCHEMA)

    return counter.router.deliver(counter.router.in_waves(process_wave, scratch.store))


def is_shared(
    shared: pa.Array, rows: np.ndarray, keys: np.ndarray, crowded: bool = False
) -> np.ndarray:
    """Return whether `find_shared_keys` reported each key for its row. With `crowded`, match only hot keys."""
    entry_rows, entries = records.unpack_record_column(shared, DOC_KEY_DTYPE)
    entry_mask = entries["crowded"] >= crowded
    row_salts = mix64(np.arange(len(shared)))
    sorted_keys = np.sort((entries["key"] + row_salts[entry_rows])[entry_mask])
    probe_indices = np.flatnonzero(
        np.bincount(entry_rows[entry_mask], minlength=len(shared)).astype(bool)[rows]
    )
    probe_keys = keys[probe_indices] + row_salts[rows[probe_indices]]
    is_match = np.zeros(len(keys), bool)
    is_match[probe_indices] = (
        sorted_keys.take(np.searchsorted(sorted_keys, probe_keys), mode="clip")
        == probe_keys
    )
    return is_match


@dataclass(frozen=True)
class KeyCount:
    """The map (per-block) and reduce (per-bucket) steps of the distributed key count."""

    router: Router
    keys_of: KeyExtractor
    include_first: bool
    crowd: int

    @classmethod
    def of(
        cls,
        num_buckets: int,
        key_extractor: KeyExtractor,
        include_first: bool,
        crowd: int,
    ) -> "KeyCount":
        """Create a counter for a corpus partitioned into `num_buckets` buckets."""
        return cls(
            Router.of(DOC_KEY_DTYPE, num_buckets, _MAX_FAN_OUT),
            key_extractor,
            include_first,
            crowd,
        )

    def deal(
        self, wave_filter: WaveFilter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract key entries and pack them for the shuffle. Documents must be sorted by id."""
        for batch in batches:
            for block_rows, block in Texts.of(batch["text"]).blocks(_TEXT_BYTES):
                chunks = []
                for chunk_rows, texts in block.blocks():
                    key_rows, keys, bucket_hashes = self.keys_of(texts)
                    in_wave = wave_filter(keys)
                    chunks.append(
                        (
                            batch["id"].to_numpy()[block_rows][chunk_rows][
                                key_rows[in_wave]
                            ],
                            keys[in_wave],
                            bucket_hashes[in_wave],
                        )
                    )
                yield self.router.pack(_entries(*map(np.concatenate, zip(*chunks))))

    def settle(self, parcels: Iterator[Parcel]) -> Iterator[pa.RecordBatch]:
        """Yield a bucket's shared-key entries, routed back to their documents."""
        buffer, num_retained = [], 0
        for parcel in parcels:
            buffer.append(parcel.records)
            if sum(map(len, buffer)) > max(_FOLD_KEYS, 2 * num_retained):
                entries, is_first, is_duplicate = _classify_entries(
                    records.concat(buffer), self.crowd
                )
                is_hot = entries["crowded"] > 0
                yield self.router.addressed(entries.compress(is_hot & is_duplicate))
                buffer = [entries.compress(~is_hot | is_first)]
                num_retained = len(buffer[0])
        entries, is_first, is_duplicate = _classify_entries(
            records.concat(buffer), self.crowd
        )
        yield self.router.addressed(
            entries.compress(is_duplicate | (is_first & self.include_first))
        )


def _entries(ids: np.ndarray, keys: np.ndarray, bucket_hashes: np.ndarray) -> Parcel:
    """Build one entry per distinct (key, document id) pair in a block."""
    order = stable_argsort(keys)
    counts = np.diff(run_offsets(keys[order]))
    repeated = order[np.repeat(counts > 1, counts)]
    distinct = repeated[run_offsets(keys[repeated], ids[repeated])[:-1]]
    offsets = run_offsets(keys[distinct])
    doc_counts = np.diff(offsets)

    hot_flags = np.full(len(keys), _UNKNOWN, np.uint8)
    route_by_key = np.ones(len(keys), bool)
    hot_flags[distinct[np.repeat(doc_counts >= _CROWD_IN_BLOCK, doc_counts)]] = _FOLLOWS
    hot_flags[distinct[offsets[:-1][doc_counts >= _CROWD_IN_BLOCK]]] = _LEADS
    route_by_key[repeated] = False
    route_by_key[distinct] = hot_flags[distinct] != _FOLLOWS

    hot_duplicates = np.flatnonzero(hot_flags == _FOLLOWS)
    selected = np.concatenate([np.flatnonzero(route_by_key), hot_duplicates])
    entries = records.from_columns(
        DOC_KEY_DTYPE, ids[selected], keys[selected], hot_flags[selected]
    )
    return Parcel(
        entries,
        np.concatenate([bucket_hashes[route_by_key], mix64(ids[hot_duplicates])]),
    )


def _classify_entries(
    entries: np.ndarray, crowd: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries with hot keys flagged, plus masks for each shared key's first entry and its higher ids."""
    keys = entries["key"].copy()
    hot_flags = entries["crowded"].copy()
    is_first = np.zeros(len(entries), bool)
    is_duplicate = hot_flags == _FOLLOWS
    order = stable_argsort(keys)
    order = order[~is_duplicate[order]]
    counts = np.diff(run_offsets(keys[order]))
    order = order[np.repeat(counts > 1, counts) | (hot_flags[order] == _LEADS)]

    offsets = run_offsets(keys[order])
    ids = entries["id"][order]
    starts, counts = offsets[:-1], np.diff(offsets)
    runs = np.repeat(np.arange(len(counts)), counts)
    has_higher_id = ids != np.minimum.reduceat(ids, starts)[runs]
    is_hot = (counts >= crowd) | np.logical_or.reduceat(
        hot_flags[order] == _LEADS, starts
    )
    first_indices = order[~has_higher_id][run_offsets(runs[~has_higher_id])[:-1]]

    is_first[first_indices] = is_hot | np.logical_or.reduceat(has_higher_id, starts)
    is_duplicate[order], hot_flags[order] = has_higher_id, np.where(
        is_hot[runs], _LEADS, _UNKNOWN
    )
    entries["crowded"] = hot_flags
    return entries, is_first, is_duplicate
