"""Short document fragments, stored in a `Parcel` with their bytes as texts and their source locations as records."""

import numpy as np
import pyarrow as pa

from nichemap.llm import arrays, records, suffix_arrays
from nichemap.llm.records import Parcel
from nichemap.llm.texts import Texts

# `variant` is a hash of the full text, used to distinguish different texts that share an id.
LOCATION_DTYPE = np.dtype(
    [("id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("length", "<i4")]
)


def cut(
    text_locations: np.ndarray,
    texts: Texts,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    routing_keys: np.ndarray,
) -> Parcel:
    """Extract byte ranges of `texts.data` as fragments. `text_locations[i]` is the source location of text i."""
    content = suffix_arrays.unpad_rows(
        suffix_arrays.to_padded_rows(texts.data, starts, ends - starts)
    )
    locations = moved(
        text_locations.take(rows), starts - texts.offsets[rows], ends - starts
    )
    return Parcel(
        locations,
        routing_keys,
        arrays.to_binary_array(arrays.counts_to_offsets(ends - starts), content),
    )


def settled(places: np.ndarray) -> Parcel:
    """Wrap confirmed match locations in a `Parcel`. They need no text payload and can go to any bucket."""
    return Parcel(places, arrays.mix64(places["id"]), pa.repeat(b"", len(places)))


def distinct(fragments: Parcel) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct texts, the minimum id for each, and each fragment's index into those texts."""
    encoded = fragments.texts.dictionary_encode()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, encoded.indices.to_numpy(), fragments.records["id"].copy())
    return Texts.of(encoded.dictionary), min_ids, encoded.indices.to_numpy()


def split_duplicates(fragments: Parcel) -> tuple[Parcel, np.ndarray]:
    """Return the fragments with the minimum id per text, and the locations of exact duplicates with higher ids."""
    _, min_ids, text_indices = distinct(fragments)
    is_duplicate = fragments.records["id"] > min_ids[text_indices]
    return fragments.where(~is_duplicate), fragments.records.compress(is_duplicate)


def moved(places: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the locations shifted forward by `offsets` bytes, with the given `lengths`."""
    return records.from_columns(
        LOCATION_DTYPE,
        places["id"],
        places["variant"],
        places["start"] + offsets,
        lengths,
    )
