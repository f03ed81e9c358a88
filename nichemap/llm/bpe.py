"""Byte-level byte-pair encoding and decoding with a given vocabulary."""

import base64
import hashlib
import heapq
import json
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from nichemap.llm import arrays
from nichemap.llm.frames import to_utf8_bytes, with_computed_columns
from nichemap.llm.texts import Texts
from nichemap.llm.word_splitting import WordSplitter
from nichemap.models.workers import broadcast_loader
from nichemap.sources import storage

# Text is encoded in blocks of this size. BPE merges run once per distinct word in a block.
ENCODING_BLOCK_BYTES = 2**21

_DECODING_BLOCK_IDS = 2**19
_SHORT_WORD_BYTES = 128
_NO_MERGE = np.iinfo(np.int32).max
_DELETED = -1


class Vocabulary:
    """A BPE vocabulary and its merge rules, with methods to encode and decode one block of texts.

    `merges` maps a pair of adjacent token ids to (rank, merged id). Words in `whole_words` map directly to one
    token without merging. `special_tokens` is the subset of those that is split out of the text first.
    """

    def __init__(
        self,
        version: str,
        tokens: Mapping[bytes, int],
        merges: Mapping[tuple[int, int], tuple[int, int]],
        special_tokens: Mapping[bytes, int],
        whole_words: Mapping[bytes, int],
    ):
        self.version = version
        self._splitter = WordSplitter(list(special_tokens))
        self._whole_words = pa.array(whole_words.keys(), pa.binary()), np.array(
            [*whole_words.values(), _DELETED]
        )
        id_to_token = {
            token_id: token
            for token, token_id in [*tokens.items(), *special_tokens.items()]
        }
        self._spellings = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [tokens[bytes([byte])] for byte in range(256)], np.int32
        )

        ranks, merged_ids = np.array(list(merges.values()), np.int32).reshape(-1, 2).T
        self._pairs = pd.Index([left << 32 | right for left, right in merges], np.int64)
        self._pair_ranks = np.append(ranks, np.int32(_NO_MERGE))
        self._merged_by_rank = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged_by_rank[ranks] = merged_ids
        self._byte_pair_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        offsets = self._splitter.word_offsets(texts)
        words = arrays.to_binary_array(offsets, texts.data).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return arrays.to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(offsets, texts.offsets)], ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        empty_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        token_bytes = Texts.of(
            self._spellings.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        offsets = token_bytes.offsets[
            arrays.counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = arrays.to_binary_array(offsets, token_bytes.data)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _encode_words(self, column: pa.BinaryArray) -> pa.ListArray:
        """Encode each word. `token_ids` has one entry per byte: the id of the token starting there, or `_DELETED`."""
        words = Texts.of(column)
        starts = words.offsets[:-1]
        lengths = np.diff(words.offsets)
        token_ids = self._byte_ids[words.data]

        lookup_words, lookup_ids = self._whole_words
        whole_word_ids = lookup_ids[
            pc.index_in(column, lookup_words).fill_null(-1).to_numpy()
        ]
        is_whole_word = whole_word_ids != _DELETED
        token_ids[np.repeat(is_whole_word, lengths)] = _DELETED
        token_ids[starts[is_whole_word]] = whole_word_ids[is_whole_word]

        byte_ranks = self._byte_pair_ranks[
            words.data[:-1].astype(np.int32) << 8 | words.data[1:]
        ]
        is_short = lengths <= _SHORT_WORD_BYTES
        self._merge_short_words(
            token_ids,
            byte_ranks,
            starts[is_short & ~is_whole_word],
            lengths[is_short & ~is_whole_word],
        )
        for start, length in zip(
            starts[~is_short & ~is_whole_word], lengths[~is_short & ~is_whole_word]
        ):
            self._merge_long_word(
                token_ids[start : start + length],
                byte_ranks[start : start + length - 1],
            )

        token_starts = np.flatnonzero(token_ids != _DELETED)
        return arrays.to_list_array(
            np.searchsorted(token_starts, words.offsets), token_ids[token_starts]
        )

    def _merge_short_words(
        self,
        token_ids: np.ndarray,
        byte_ranks: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Apply vectorised BPE merges to short words, updating `token_ids` in place.

        Each word has a row of token boundaries and a row of ranks for its adjacent pairs. Each iteration finds
        the lowest rank per row, removes that boundary and recomputes the two neighbouring ranks. Every remaining
        row is then one token shorter, so words of that byte length are added to the batch.
        """
        max_length = int(lengths.max(initial=1))
        bounds = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.int32)
        for width in range(max_length, 1, -1):
            new_bounds = starts[lengths == width, None] + np.arange(width)
            bounds = np.concatenate([bounds, new_bounds], dtype=np.int32)
            ranks = np.concatenate([ranks, byte_ranks[new_bounds[:, :-1]]])

            merge_pos = ranks.argmin(axis=1)
            rows = np.flatnonzero(
                ranks[np.arange(len(merge_pos)), merge_pos] != _NO_MERGE
            )
            merge_pos = merge_pos[rows]
            token_ids[bounds[rows, merge_pos]] = self._merged_by_rank[
                ranks[rows, merge_pos]
            ]
            token_ids[bounds[rows, merge_pos + 1]] = _DELETED

            keep_mask = np.zeros(bounds.shape, bool)
            keep_mask[rows] = True
            keep_mask[rows, merge_pos + 1] = False
            bounds = bounds[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask[:, 1:]].reshape(len(rows), width - 2)
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                pair_pos = pair_pos[rows]
                ranks[rows, pair_pos] = self._ranks(
                    token_ids[bounds[rows, pair_pos]],
                    token_ids[bounds[rows, pair_pos + 1]],
                )

    def _merge_long_word(self, token_ids: np.ndarray, byte_ranks: np.ndarray) -> None:
        """Apply BPE merges to one long word in place, using a heap because repeated scans take quadratic time."""
        ids = token_ids.tolist()
        ranks = [*byte_ranks.tolist(), _NO_MERGE]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right] = int(self._merged_by_rank[rank]), _DELETED
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            ranks[right] = ranks[pos] = ranks[prev_pos[pos]] = _NO_MERGE
            for left in (prev_pos[pos], pos):
                if (
                    left >= 0
                    and next_pos[left] < len(ids)
                    and (pair := ids[left] << 32 | ids[next_pos[left]]) in self._pairs
                ):
                    ranks[left] = int(self._pair_ranks[self._pairs.get_loc(pair)])
                    heapq.heappush(heap, (ranks[left], left))
        token_ids[:] = ids


def load_vocabulary(filename: str, folder: str | None = None) -> Vocabulary:
    """Read a byte-level BPE `tokenizer.json`, or a `.tiktoken` rank file that goes with the same word pattern.

    `folder` is local or on any storage that Spark reaches, and defaults to the variable TOKENIZER_DIR. The
    version is the file's name with a digest of its content. Other kinds of tokenizer raise `ValueError`.
    """
    path = f"{folder or os.environ['TOKENIZER_DIR']}/{filename}"
    content = (
        Path(path).read_bytes()
        if os.path.isfile(path)
        else storage.read_bytes(SparkSession.active(), path)
    )
    version = f"{Path(filename).stem}@{hashlib.sha256(content).hexdigest()[:8]}"
    return (
        _from_ranks(version, content)
        if filename.endswith(".tiktoken")
        else _from_json(version, json.loads(content))
    )


def _from_json(version: str, config: dict) -> Vocabulary:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{version} is not a plain byte-level BPE tokenizer")

    # The file stores printable Latin-1 bytes as themselves and maps the rest to code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unicode_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    vocab = model["vocab"]
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    tokens = {
        name.translate(unicode_to_byte).encode("latin-1"): token_id
        for name, token_id in vocab.items()
        if name.encode() not in special_tokens
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = {
        (vocab[left], vocab[right]): (rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    return Vocabulary(
        version,
        tokens,
        merges,
        special_tokens,
        tokens | special_tokens if model.get("ignore_merges") else special_tokens,
    )


def _from_ranks(version: str, content: bytes) -> Vocabulary:
    """Parse a tiktoken rank file. A token's id is also its rank, and any pair that concatenates to it is a merge."""
    tokens = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    merges = {
        (tokens[token[:split_pos]], tokens[token[split_pos:]]): (rank, rank)
        for token, rank in tokens.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in tokens and token[split_pos:] in tokens
    }
    return Vocabulary(version, tokens, merges, {}, tokens)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `ids` column with the token ids of each text, without a shuffle.

    Null and empty texts yield an empty array, and identical texts yield identical ids. No special tokens are
    added, but any that appear literally in a text are encoded as their id. Merges of equal rank are applied
    leftmost first. Texts are never truncated, and empty input yields empty output.
    """
    get_vocabulary = broadcast_loader(lambda: vocabulary)
    return with_computed_columns(
        docs,
        "ids array<int>",
        lambda texts: [get_vocabulary().encode(texts)],
        to_utf8_bytes(text_col),
        block_bytes=ENCODING_BLOCK_BYTES,
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array is treated as empty. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_vocabulary = broadcast_loader(lambda: vocabulary)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.iter_bounded_slices(
                batch.offsets.to_numpy(), _DECODING_BLOCK_IDS
            ):
                yield get_vocabulary().decode(batch[row_slice])

    return arrow_udf(decode_ids, "string")(ids)
