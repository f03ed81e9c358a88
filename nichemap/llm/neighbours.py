"""Approximate maximum inner product search (MIPS) using shifted space-filling curves.

Rows and queries are sorted together along each of several Hilbert curves using Spark's range partitioning.
A query's candidates are the rows within a window around its position. Candidates from all curves are merged and
reranked by exact inner product.

The window size depends on the data, so it is calibrated: a sample of queries is answered by brute force, and the
smallest window that reaches the target recall is used. Clustered embeddings need only small windows, while
unstructured vectors need windows that cost as much as brute force.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    hypot,
    least,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from nichemap.functions.scores import vector_sum
from nichemap.llm import arrays
from nichemap.llm.frames import map_groups
from nichemap.llm.hilbert import AXES, Curves
from nichemap.llm.scratch import Scratch, store
from nichemap.models.workers import broadcast_loader
from nichemap.operators.partitioning import lookup_join
from nichemap.sources.parquet_files import empty_table

log = logging.getLogger(__name__)

# A task scores a block of consecutive rows against the queries routed to it. This roughly caps the number of each.
MAX_BLOCK = 4096
_MIN_BLOCK_SIZE = 64
_SCORES_PER_BATCH = 2**19
_PAIRS_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the approximate search. More `curves` allow smaller windows, but each shuffles all vectors once.

    The grids are fitted on `sample_rows` rows, and the window is calibrated on `probes` queries. Every row is indexed.

    Curves are searched in batches (of at least one) sized to keep the shuffled vectors within `bytes_at_once`. This
    does not affect the results, but limits disk usage for a large table to a few times its size.
    """

    curves: int = 16
    target_recall: float = 0.95
    sample_rows: int = 2000
    probes: int = 256
    seed: int = 0
    bytes_at_once: int = 2**28


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find the approximate top `k` rows by inner product for each query, excluding the row with the query's id.

    Returns `query_id`, `rank` (1-based), the row's id and `score`, which is exact in double precision. Ties are
    broken by lowest id. If there are at most `k` rows, all are returned for each query.

    Rows and queries are skipped if their id or vector is null, or the vector is empty, all zero, or has a
    null or non-finite component. Shorter vectors are zero-padded. Duplicate ids keep the vector that sorts
    first. Other columns are ignored. The result is empty if there are no rows or no queries.
    """
    with Scratch(rows.sparkSession, "neighbours") as scratch:
        # Ties are broken by id, so only the lowest k + 1 ids of identical vectors can appear in the results.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        rows = _prepare_vectors(rows, id_column, vector).withColumn(
            "copy", duplicate_rank
        )
        rows = scratch.store(rows.where(col("copy") <= k + 1).drop("copy"))
        queries = scratch.store(_prepare_vectors(queries, id_column, vector))
        query_sample = _collect_sample(queries, settings.probes)
        row_sample = _collect_sample(rows, settings.sample_rows)
        neighbours = _best(
            empty_table(rows.sparkSession, StructType.fromDDL(_PAIRS_SCHEMA)), k
        )
        if not len(query_sample) or not len(row_sample):
            return neighbours.withColumnRenamed("id", id_column)

        norm = aggregate("vector", lit(0.0), lambda acc, value: hypot(acc, value))
        count, width, max_norm = rows.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        curves = Curves.fit(
            _vectors_to_matrix(row_sample["vector"], width),
            max_norm,
            settings.curves,
            settings.seed,
        )
        vectors = rows.withColumn("asks", lit(False)).union(
            queries.withColumn("asks", lit(True))
        )
        ground_truth = scratch.store(_brute_force_search(rows, query_sample, k, width))
        curves_per_batch = max(settings.bytes_at_once // (4 * width * count), 1)
        with Scratch(rows.sparkSession, "places") as sort_scratch:
            # Sorting one key uses about as much space as shuffling 16 vector components.
            curve_batches = batched(
                range(settings.curves), curves_per_batch * max(width // 16, 1)
            )
            positions = reduce(
                DataFrame.union,
                (
                    _places(vectors, curves, curve_ids, count, sort_scratch)
                    for curve_ids in curve_batches
                ),
            )
            window = max(
                _estimate_window_size(settings.target_recall, ground_truth, positions),
                k + 1,
            )
            position_array = vector_sum("if(curve = {k}, place, 0)", settings.curves)
            positions = scratch.store(
                positions.repartition("id")
                .groupBy("asks", "id")
                .agg(position_array.alias("places"))
            )
        log.info(
            "%d of %d rows on either side give a recall of %.2f",
            window,
            count,
            settings.target_recall,
        )
        index = scratch.store(vectors.join(positions, ["asks", "id"]))
        scratch.discard(rows, queries, positions)

        for curve_ids in batched(range(settings.curves), curves_per_batch):
            pairs = _search_blocks(
                index, curve_ids, window, count, k, width, scratch
            ).union(neighbours.drop("rank"))
            previous_neighbours, neighbours = neighbours, scratch.store(_best(pairs, k))
            if curve_ids[0]:
                scratch.discard(previous_neighbours)
        return store(neighbours.withColumnRenamed("id", id_column), "neighbours")


def measure_recall(
    neighbours: DataFrame,
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sample_size: int = 1000,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Return the recall@k of `neighbours` against a brute-force search on up to `sample_size` queries."""
    query_sample = _collect_sample(
        _prepare_vectors(queries, id_column, vector), sample_size, seed=1
    )
    width = max(map(len, query_sample["vector"].to_pylist()), default=1)
    ground_truth = _brute_force_search(
        _prepare_vectors(rows, id_column, vector), query_sample, k, width
    )
    hits = neighbours.select(
        "query_id", col(id_column).alias("id"), lit(1).alias("hit")
    )
    recall = (
        ground_truth.join(hits, ["query_id", "id"], "left")
        .agg(avg(zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _prepare_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    rows = rows.select(
        col(id_column).cast("long").alias("id"), col(vector).alias("vector")
    )
    if rows.dtypes[1][1] != "array<float>":
        rows = rows.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_rows = rows.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _collect_sample(rows: DataFrame, size: int, seed: int = 0) -> pa.Table:
    return rows.orderBy(xxhash64("id", lit(seed))).limit(size).toArrow()


def _vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a zero-padded float64 matrix. Components past `width` only multiply zeros, so are dropped."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _places(
    vectors: DataFrame,
    curves: Curves,
    curve_ids: Sequence[int],
    count: int,
    scratch: Scratch,
) -> DataFrame:
    """Return `curve`, `asks`, `id` and `place` (number of preceding non-query rows) for consecutive `curve_ids`."""
    load_curves = broadcast_loader(lambda: curves)
    width = curves.projections.shape[1] - 1

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_query in (False, True):
                subset = batch.filter(
                    batch["asks"].to_numpy(zero_copy_only=False) == is_query
                )
                keys_per_curve = (
                    load_curves().keys(
                        _vectors_to_matrix(subset["vector"], width), is_query, curve_ids
                    )
                    if len(subset)
                    else []
                )
                for curve, keys in zip(curve_ids, keys_per_curve):
                    key = arrays.to_binary_array(
                        np.arange(len(subset) + 1) * AXES, keys.ravel()
                    )
                    columns = [
                        np.full(len(subset), curve),
                        key,
                        subset["asks"],
                        subset["id"],
                    ]
                    yield pa.record_batch(columns, ["curve", "key", "asks", "id"])

    def add_preceding_row_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = [0]
        for batch in batches:
            running_counts = running_counts[-1] + arrays.counts_to_offsets(
                ~batch["asks"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("before", pa.array(running_counts[:-1]))

    keys = scratch.store(
        vectors.mapInArrow(
            compute_keys, "curve long, key binary, asks boolean, id long"
        )
    )
    sort_columns = "curve", "key", "id", "asks"
    sorted_rows = keys.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_rows = sorted_rows.select(
        "curve", "asks", "id", spark_partition_id().alias("range")
    )
    local_positions = scratch.store(
        sorted_rows.mapInArrow(
            add_preceding_row_counts, f"{sorted_rows.schema.toDDL()}, before long"
        )
    )
    scratch.discard(keys)
    partition_sizes = dict(
        local_positions.groupBy("range").agg(count_if(~col("asks"))).collect()
    )
    partition_offsets = arrays.counts_to_offsets(
        np.array([partition_sizes.get(i, 0) for i in range(max(partition_sizes) + 1)])
    )
    position = (
        lit(partition_offsets)[col("range")]
        + col("before")
        - (col("curve") - curve_ids[0]) * count
    )
    return local_positions.select("curve", "asks", "id", position.alias("place"))


def _brute_force_search(
    rows: DataFrame, queries: pa.Table, k: int, width: int
) -> DataFrame:
    load_queries = broadcast_loader(lambda: queries)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest_in_block(batch, load_queries(), k, width)

    return _best(rows.mapInArrow(score_batches, _PAIRS_SCHEMA), k)


def _estimate_window_size(
    target_recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Return the `target_recall` quantile of true neighbour distances, measured along each pair's closest curve.

    `ground_truth` has at most `SearchSettings.probes` * k rows, which bounds the size of both broadcasts.
    """
    query_positions = positions.where("asks").select(
        "curve", col("id").alias("query_id"), col("place").alias("own")
    )
    pairs = positions.where(~col("asks")).join(
        broadcast(query_positions.join(broadcast(ground_truth), "query_id")),
        ["curve", "id"],
    )
    min_distances = pairs.groupBy("query_id", "id").agg(
        F.min(F.abs(col("place") - col("own"))).alias("distance")
    )
    return int(
        min_distances.agg(ceil(percentile("distance", target_recall))).first()[0] or 0
    )


def _search_blocks(
    index: DataFrame,
    curve_ids: Sequence[int],
    window: int,
    count: int,
    k: int,
    width: int,
    scratch: Scratch,
) -> DataFrame:
    """Score each query against the blocks its window overlaps. Blocks with too many queries are salted and replicated."""
    block_size = min(max(window, _MIN_BLOCK_SIZE), MAX_BLOCK)
    position = col("places")[col("curve")]
    radius = when(col("asks"), window).otherwise(0)
    first = greatest(position - radius, lit(0))
    last = least(position + radius, lit(count - 1))
    assignments = index.withColumn("curve", explode(lit(list(curve_ids))))
    assignments = assignments.withColumn(
        "block", explode(sequence(floor(first / block_size), floor(last / block_size)))
    ).drop("places")

    replica_counts = (
        assignments.where("asks")
        .groupBy("curve", "block")
        .agg(ceil(F.count("*") / MAX_BLOCK).alias("copies"))
    )
    assignments = lookup_join(
        assignments,
        scratch.store(replica_counts.where(col("copies") > 1)),
        ["curve", "block"],
        "left",
    )
    num_replicas = coalesce("copies", lit(1))
    salts = when(col("asks"), array(pmod(xxhash64("id"), num_replicas))).otherwise(
        sequence(lit(0), num_replicas - 1)
    )
    assignments = assignments.select(
        "curve", "block", explode(salts).alias("copy"), "asks", "id", "vector"
    )

    def score_blocks(
        blocks: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        row_counts = np.add.reduceat(
            ~blocks["asks"].to_numpy(zero_copy_only=False), offsets[:-1], dtype=np.int64
        )
        for start, query_start, end in zip(
            offsets, offsets[:-1] + row_counts, offsets[1:]
        ):
            yield from _nearest_in_block(
                blocks[start:query_start], blocks[query_start:end], k, width
            )

    return map_groups(
        assignments, ["curve", "block", "copy"], ["asks"], score_blocks, _PAIRS_SCHEMA
    )


def _nearest_in_block(
    rows: pa.Table, queries: pa.Table, k: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` rows by inner product for each query.

    Rounding in a matrix product varies by position, so it is only used to select candidates. These are rescored
    one component at a time, so that a pair has the same score in every block and identical vectors tie.
    """
    if not len(rows) or not len(queries):
        return
    ids = rows["id"].to_numpy()
    components = _vectors_to_matrix(rows["vector"], width).T.copy()
    max_magnitudes = np.abs(components).max(axis=1)
    batch_size = max(_SCORES_PER_BATCH // len(ids), 1)
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        query_ids = query_batch["id"].to_numpy()
        query_matrix = _vectors_to_matrix(query_batch["vector"], width)
        approx_scores = query_matrix @ components
        kth = max(len(ids) - k - 1, 0)
        cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] - 1e-12 * (
            np.abs(query_matrix) @ max_magnitudes
        )
        query_indices, row_indices = np.nonzero(
            ~(approx_scores < cutoffs[:, None]) & (ids != query_ids[:, None])
        )

        scores = np.zeros(len(query_indices))
        for query_component, row_component in zip(query_matrix.T, components):
            scores += query_component[query_indices] * row_component[row_indices]
        top_k = np.lexsort((ids[row_indices], -scores, query_indices))[
            arrays.enumerate_runs(np.bincount(query_indices))[1] < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_indices[top_k]],
                "id": ids[row_indices[top_k]],
                "score": scores[top_k],
            }
        )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` ranked pairs per query, deduplicating pairs found on multiple curves."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        pairs.select("query_id", rank.alias("rank"), "id", "score")
        .where(col("rank") <= k)
        .distinct()
    )
