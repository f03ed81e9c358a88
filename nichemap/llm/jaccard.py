"""Jaccard similarity self-join and near-duplicate removal using MinHash LSH over word shingles.

1. Exact duplicates are collapsed into one canonical document, the one with the lowest id.
2. Canonical documents that match on a MinHash band share an LSH bucket. Large buckets are split into blocks, and
   each pair of blocks forms a tile, so no task holds more than two blocks.
3. Within a tile, candidate pairs are pruned using the posterior computed from their signatures (see `minhash`).
4. Text is joined in only for documents with a remaining candidate pair, which is verified by exact Jaccard similarity.

Candidate pairs exist only as arrays inside a task. Exact link counts still take time linear in the number of
links, so n distinct, mutually similar texts cost n * n / 2 comparisons, spread across the executors. Cluster
assignment alone takes O(n) comparisons: see `cluster_near_duplicates`.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from nichemap.functions.columns import unique_column_name
from nichemap.llm import arrays, minhash
from nichemap.llm.components import local_connected_components, connected_components
from nichemap.llm.frames import select_id_and_text, map_groups, with_computed_columns
from nichemap.llm.minhash import SIGNATURE_VALUES, Similarity
from nichemap.llm.scratch import Scratch, store
from nichemap.llm.texts import Texts
from nichemap.operators.partitioning import lookup_join
from nichemap.operators.relational import first_per_key

# Approximate maximum number of documents and shingles per block.
BLOCK_DOCUMENTS = 1024
_BLOCK_SHINGLES = 2**19

_PAIRS_AT_ONCE = 2**18
_SHINGLES_AT_ONCE = 2048
_BUCKET_KEYS = ["band", "bucket"]
_TILE_KEYS = (*_BUCKET_KEYS, "part")

# Builds a tile's output batch from (document ids, duplicate counts, left indices, right indices, similarities).
_ReportFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch
]


def cluster_with_link_counts(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster similar documents and return one row per document with its id, `class_id` and `n_links`.

    `n_links` is the number of other documents linked to it, including exact duplicates. `class_id` is the lowest
    id in its connected component. Words are split on ASCII whitespace and are not normalised; shingles are
    compared by their 64-bit hashes.

    A text shorter than the shingle width forms a single shingle. Null and blank texts have no links.
    Rows are deduplicated by id, keeping the text with the lowest SHA-256. Rows with a null id are dropped, as
    are all other columns. Texts are never truncated, and empty input produces an empty result.
    """
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        lsh = _SimilarityJoin(docs, similarity, id_column, text, scratch)
        link_stats = lsh.tallies(lsh.all_tiles())
        degrees = link_stats.groupBy("id").agg(F.sum("links").alias("links"))
        roots = connected_components(_links_to_roots(link_stats), scratch)
        clusters = (
            lsh.originals.join(degrees, "id", "left")
            .join(roots, "id", "left")
            .select(
                "digest",
                coalesce("root", "id").alias("class_id"),
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            )
        )
        assignments = lsh.with_copies(clusters).select(
            col("id").alias(id_column),
            coalesce("class_id", "id").alias("class_id"),
            zeroifnull("n_links").alias("n_links"),
        )
        return store(assignments, "classes")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the same id and `class_id` as `cluster_with_link_counts`, edge cases included, without link counts.

    Pairs already known to be in the same cluster cannot change the result, so large groups of near-duplicates
    need no all-pairs comparison. Each bucket is first compared against one of its blocks, which connects most
    of such a group. Documents outside the bucket's largest cluster are then compared against the whole bucket.
    """
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        lsh = _SimilarityJoin(docs, similarity, id_column, text, scratch)
        roots = connected_components(
            _links_to_roots(lsh.tallies(lsh.tiles_of_first_block())), scratch
        )
        if (remaining_tiles := lsh.undecided_tiles(roots)) is not None:
            roots = connected_components(
                roots.union(_links_to_roots(lsh.tallies(remaining_tiles))), scratch
            )
        clusters = lsh.originals.join(roots, "id", "left").select(
            "digest", coalesce("root", "id").alias("class_id")
        )
        class_id = coalesce("class_id", "id").alias("class_id")
        return store(
            lsh.with_copies(clusters).select(col("id").alias(id_column), class_id),
            "classes",
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return the links underlying `cluster_with_link_counts` as two DataFrames.

    The first has one row per linked pair of distinct texts: `left_id` < `right_id`, and `similarity`. Each text
    is identified by its canonical (lowest) id. The second maps each document id to that canonical `original_id`.
    """
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        lsh = _SimilarityJoin(docs, similarity, id_column, text, scratch)
        canonical_ids = lsh.originals.select("digest", col("id").alias("original_id"))
        original_id = coalesce("original_id", "id").alias("original_id")
        id_mapping = lsh.with_copies(canonical_ids).select(
            col("id").alias(id_column), original_id
        )
        pairs = lsh.links(
            lsh.all_tiles(),
            _build_pair_batch,
            "left_id long, right_id long, similarity double",
        )
        return store(pairs, "pairs"), store(id_mapping, "originals")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping all rows with the lowest id in each cluster. Columns are unchanged.

    Rows with a null id, null text or empty text are kept. See `cluster_with_link_counts` for details.
    """
    clusters = cluster_near_duplicates(
        docs.select(col(id_column).alias("doc_id"), col(text).alias("text")), similarity
    )
    join_key = unique_column_name(docs, "copy")
    duplicate_ids = clusters.where(col("doc_id") != col("class_id")).select(
        col("doc_id").alias(join_key)
    )
    return docs.join(duplicate_ids, col(id_column) == col(join_key), "left_anti")


def _digest(text: str) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


class _SimilarityJoin:
    """LSH self-join over the materialised MinHash sketches of a corpus."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        id_column: str,
        text: str,
        scratch: Scratch,
    ):
        self._similarity = similarity
        self._scratch = scratch
        self._texts = select_id_and_text(docs, id_column, text)
        sketch_fn = partial(_compute_sketches, width=similarity.words)
        sketches = with_computed_columns(
            self._texts, "shingles long, signature binary", sketch_fn, col("text")
        )
        sketches = sketches.select(
            "id", _digest("text").alias("digest"), "shingles", "signature"
        )
        self.documents = scratch.store(first_per_key(sketches, ["id"], ["digest"]))
        non_empty_docs = self.documents.where(col("shingles") > 0)
        self.originals = scratch.store(
            first_per_key(non_empty_docs, ["digest"], ["id"], count_as="copies")
        )

        band_bytes = 2 * similarity.band_values
        bands = [
            xxhash64(substring("signature", offset + 1, band_bytes))
            for offset in range(0, 2 * SIGNATURE_VALUES, band_bytes)
        ]
        self._entries = self.originals.select(
            "id", "shingles", posexplode(array(*bands)).alias(*_BUCKET_KEYS)
        )
        buckets = self._entries.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("size"),
            bit_xor(xxhash64("id")).alias("members"),
            ceil(_fractional_block_count()).alias("blocks"),
        )
        # Near-duplicates match on most bands. Deduplicate buckets by membership, as only the first can yield pairs.
        buckets = first_per_key(
            buckets.where(col("size") > 1), ["size", "members"], ["band"]
        )
        self._buckets = scratch.store(buckets.select(*_BUCKET_KEYS, "blocks"))

    def with_copies(self, digest_lookup: DataFrame) -> DataFrame:
        """Left join every document `id` to `digest_lookup`, which must have one row per `digest`."""
        return lookup_join(
            self.documents.select("id", "digest"), digest_lookup, ["digest"], "left"
        )

    def all_tiles(self) -> DataFrame:
        """Return tiles covering all pairs of documents within each bucket."""
        return self._tiles(self._seats(self._buckets), leading=col("blocks"))

    def tiles_of_first_block(self) -> DataFrame:
        """Return tiles pairing the first block of each bucket with every block in that bucket."""
        return self._tiles(self._seats(self._buckets), leading=lit(1))

    def undecided_tiles(self, roots: DataFrame) -> DataFrame | None:
        """Return tiles for pairs not covered by `tiles_of_first_block`, except within a bucket's largest cluster.

        `roots` holds the cluster assignments found so far. Returns None if no such pairs remain.
        """
        large_buckets = self._buckets.where(col("blocks") > 1)
        if large_buckets.isEmpty():
            return None
        members = (
            self._seats(self._scratch.store(large_buckets))
            .where(col("block") > 0)
            .join(roots, "id", "left")
        )
        members = self._scratch.store(
            members.select(
                *_BUCKET_KEYS, "id", "shingles", coalesce("root", "id").alias("root")
            )
        )
        cluster_sizes = members.groupBy(*_BUCKET_KEYS, "root").agg(
            _fractional_block_count().alias("load")
        )
        layouts = cluster_sizes.groupBy(*_BUCKET_KEYS).agg(
            F.max(struct("load", "root"))["root"].alias("largest"),
            ceil(F.max("load")).alias("inner"),
            when(count("*") > 1, ceil(F.sum("load") - F.max("load"))).alias("outer"),
        )
        layouts = self._scratch.store(layouts.where(col("outer").isNotNull()))
        if layouts.isEmpty():
            return None

        member_hash = xxhash64("id", "bucket")
        outer_blocks = col("outer")
        block = when(
            col("root") == col("largest"), outer_blocks + pmod(member_hash, "inner")
        ).otherwise(pmod(member_hash, outer_blocks))
        members = lookup_join(members, layouts, _BUCKET_KEYS).withColumns(
            {"block": block, "blocks": outer_blocks + col("inner")}
        )
        return self._tiles(members, leading=outer_blocks)

    def tallies(self, tiles: DataFrame) -> DataFrame:
        """Return `id`, `root` (lowest id in the local component) and the `links` count per tile and linked document."""
        return self._scratch.store(
            self.links(tiles, _aggregate_links, "id long, root long, links long")
        )

    def links(self, tiles: DataFrame, report: _ReportFn, schema: str) -> DataFrame:
        """Prune and verify each tile's candidate pairs, then apply `report` to the verified links."""
        candidates = map_groups(
            tiles,
            _TILE_KEYS,
            ["block", "id"],
            partial(_prune_tiles, similarity=self._similarity),
            "band int, bucket long, part long, id long, slot int, partners array<int>",
        )
        candidates = self._scratch.store(candidates)
        candidate_docs = self.originals.select("id", "digest", "copies").join(
            candidates.select("id").distinct(), "id"
        )
        texts = self._texts.join(candidate_docs.hint("shuffle_hash"), "id").where(
            _digest("text") <= col("digest")
        )
        texts = texts.select("id", "copies", "text").dropDuplicates(["id"])
        verify_fn = partial(_verify_tiles, similarity=self._similarity, report=report)
        return map_groups(
            candidates.join(texts.hint("merge"), "id"),
            _TILE_KEYS,
            ["slot"],
            verify_fn,
            schema,
        )

    def _seats(self, buckets: DataFrame) -> DataFrame:
        """Return the members of `buckets`, each assigned a `block` by hashing its id modulo the bucket's `blocks`."""
        return lookup_join(self._entries, buckets, _BUCKET_KEYS).withColumn(
            "block", pmod(xxhash64("id"), "blocks")
        )

    def _tiles(self, members: DataFrame, leading: Column) -> DataFrame:
        """Replicate members and their signatures per tile, pairing the first `leading` blocks with every block."""
        block = col("block")
        other_block = col("other")
        paired_blocks = sequence(
            lit(0), when(block < leading, col("blocks")).otherwise(leading) - 1
        )
        with_signatures = members.join(self.originals.select("id", "signature"), "id")
        return with_signatures.withColumn("other", explode(paired_blocks)).select(
            *_BUCKET_KEYS,
            "id",
            "signature",
            (
                least(block, other_block) * col("blocks") + greatest(block, other_block)
            ).alias("part"),
            when(block != other_block, block).otherwise(col("id")).alias("block"),
        )


def _fractional_block_count() -> Column:
    """Return an aggregate expression for the fractional number of blocks a group of canonical documents needs."""
    return greatest(count("*") / BLOCK_DOCUMENTS, F.sum("shingles") / _BLOCK_SHINGLES)


def _links_to_roots(link_stats: DataFrame) -> DataFrame:
    return link_stats.where(col("root") < col("id")).select("id", "root")


def _compute_sketches(texts: Texts, width: int) -> list:
    offsets, hashes = minhash.hash_shingles(texts, width)
    signature_offsets = np.arange(len(texts) + 1) * SIGNATURE_VALUES
    return [
        np.diff(offsets),
        arrays.to_binary_array(
            signature_offsets, minhash.compute_signatures(offsets, hashes).ravel()
        ),
    ]


def _prune_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield rows that still have a candidate pair, with their `slot` (index in the tile) and `partners` (later slots).

    Only rows from different blocks are paired. When a block is paired with itself, each row is its own block.
    """
    signatures = (
        Texts.of(rows["signature"]).data.view(np.uint16).reshape(-1, SIGNATURE_VALUES)
    )
    tile_indices, slots = arrays.enumerate_runs(np.diff(offsets))
    block_offsets = arrays.run_offsets(tile_indices, rows["block"].to_numpy())
    first_candidate = np.repeat(block_offsets[1:], np.diff(block_offsets))
    candidate_counts = offsets[tile_indices + 1] - first_candidate

    has_candidate = np.zeros(len(rows), bool)
    for chunk in arrays.iter_bounded_slices(
        arrays.counts_to_offsets(candidate_counts), _PAIRS_AT_ONCE
    ):
        left, positions = arrays.enumerate_runs(candidate_counts[chunk])
        left += chunk.start
        pairs = minhash.filter_by_first_matching_band(
            rows["band"].to_numpy(),
            signatures,
            left,
            first_candidate[left] + positions,
            similarity,
        )
        left, right = minhash.prune_candidate_pairs(signatures, *pairs, similarity)
        has_candidate[left] = has_candidate[right] = True
        candidate_slots = arrays.to_list_array(
            np.searchsorted(left, np.arange(chunk.start, chunk.stop + 1)),
            slots[right].astype(np.int32),
        )
        columns = {name: rows[name][chunk] for name in (*_TILE_KEYS, "id")}
        columns |= {"slot": slots[chunk].astype(np.int32), "partners": candidate_slots}
        yield pa.record_batch(columns).filter(has_candidate[chunk])


def _verify_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, similarity: Similarity, report: _ReportFn
) -> Iterator[pa.RecordBatch]:
    def iter_shingle_sets() -> Iterator[np.ndarray]:
        for _, texts in Texts.of(rows["text"]).blocks():
            shingle_offsets, hashes = minhash.hash_shingles(texts, similarity.words)
            for start, end in pairwise(shingle_offsets):
                sorted_hashes = np.sort(hashes[start:end])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]

    ids, copies, slots = (rows[name].to_numpy() for name in ("id", "copies", "slot"))
    candidate_offsets = rows["partners"].offsets.to_numpy()
    candidate_slots = rows["partners"].values.to_numpy()
    shingle_set_iter = iter_shingle_sets()
    output_batches = []
    for start, end in pairwise(offsets):
        shingle_sets = [next(shingle_set_iter) for _ in range(start, end)]
        left = np.repeat(
            np.arange(end - start), np.diff(candidate_offsets[start : end + 1])
        )
        right = np.searchsorted(
            slots[start:end],
            candidate_slots[candidate_offsets[start] : candidate_offsets[end]],
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = _count_common_shingles(shingle_sets, left, right)
        jaccard = intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
        is_match = jaccard >= similarity.threshold
        output_batches.append(
            report(
                ids[start:end],
                copies[start:end],
                left[is_match],
                right[is_match],
                jaccard[is_match],
            )
        )
        if len(output_batches[-1]) > BLOCK_DOCUMENTS or end == len(rows):
            yield pa.concat_batches(output_batches)
            output_batches = []


def _count_common_shingles(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, computed directly for a few pairs or by matrix multiplication for many."""
    if len(left) <= 4 * len(shingle_sets):
        return np.array(
            [
                len(
                    np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True)
                )
                for a, b in zip(left, right)
            ]
        )
    hashes = np.concatenate(shingle_sets)
    order = arrays.stable_argsort(hashes)
    doc_freqs = np.diff(arrays.run_offsets(hashes[order]))
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns, _ = arrays.enumerate_runs(doc_freqs[doc_freqs > 1])
    intersection_sizes = np.zeros(len(left), np.int64)
    for start, end in pairwise(arrays.run_offsets(columns // _SHINGLES_AT_ONCE)):
        incidence_matrix = np.zeros(
            (len(shingle_sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence_matrix[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T)[
            left, right
        ].astype(np.int64)
    return intersection_sizes


def _aggregate_links(
    ids: np.ndarray,
    copies: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    _: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate links into one row per linked document, with its link count and the lowest id in its component."""
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    columns = {
        "id": ids,
        "root": local_connected_components(ids, left, right),
        "links": link_counts.astype(np.int64),
    }
    return pa.record_batch(
        {name: column[link_counts > 0] for name, column in columns.items()}
    )


def _build_pair_batch(
    ids: np.ndarray,
    _: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    jaccard: np.ndarray,
) -> pa.RecordBatch:
    lower_ids = np.minimum(ids[left], ids[right])
    higher_ids = np.maximum(ids[left], ids[right])
    return pa.record_batch(
        {"left_id": lower_ids, "right_id": higher_ids, "similarity": jaccard}
    )
