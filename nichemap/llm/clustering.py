"""K-means clustering of embeddings, using exact integer arithmetic and Orchard's nearest-centroid search.

Vectors are never shuffled. The centroids are broadcast, and each pass emits one partial sum per task, centroid and
dimension. Integer addition is order-independent, so partitioning and task retries do not affect the result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    when,
    zeroifnull,
)

from nichemap.functions.columns import all_not_null
from nichemap.llm.arrays import run_offsets
from nichemap.llm.frames import with_struct_fields
from nichemap.llm.grid import (
    QuantizationGrid,
    sum_over_batches,
    restore_nulls,
    widen_if_needed,
)
from nichemap.llm.orchard import NearestCentroids, OrchardIndex
from nichemap.models.workers import broadcast_loader, matrix_to_list_array

# Each worker stores the centroids plus 12 bytes per centroid pair. These limits cap that at 200 MB.
MAX_CLUSTERS = 4_096
MAX_CENTROID_VALUES = 2**22

_SEARCH_ROWS = 2_048


@dataclass(frozen=True, eq=False)
class Centroids:
    """Quantized cluster centroids, one per row of `points`. The row index is the cluster id."""

    grid: QuantizationGrid
    points: np.ndarray

    def assign(self, df: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Add the nearest `cluster` (lowest id on ties) and the squared `distance` to it in quantized space.

        Existing columns with these names are replaced. All rows are kept, including duplicates. Both columns are
        null if the vector fails `QuantizationGrid.usable` or there are no centroids. `distance` is also null if it
        overflows int64.
        """
        grid, load_index = self.grid, self._index

        @arrow_udf("cluster int, distance long")
        def nearest_centroid(vectors: pa.Array) -> pa.Array:
            clusters, distances, _ = _find_nearest_centroids(
                load_index, grid.points(vectors)
            )
            overflow_mask = distances > np.iinfo(np.int64).max
            distances = pa.array(
                np.where(overflow_mask, 0, distances).astype(np.int64),
                mask=overflow_mask,
            )
            fields = [
                restore_nulls(vectors, column)
                for column in (pa.array(clusters, pa.int32()), distances)
            ]
            return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

        valid_vector = when(lit(len(self.points) > 0), grid.usable(vector_column))
        return with_struct_fields(
            df, nearest_centroid(valid_vector), ["cluster", "distance"]
        )

    def moved(self, df: DataFrame, vector_column: str = "embedding") -> "Centroids":
        """Run one k-means iteration and return the updated centroids.

        Each centroid becomes the mean of its assigned vectors, rounded down. Empty clusters keep their centroid.
        """
        grid = self.grid
        load_index = self._index
        shape = (len(self.points), self.grid.dimensions + 1)

        def compute_sums_and_counts(batch: pa.RecordBatch) -> np.ndarray:
            points = grid.points(batch[0])
            clusters = _find_nearest_centroids(load_index, points).clusters
            order = np.argsort(clusters)
            starts = run_offsets(clusters[order])[:-1]
            terms = widen_if_needed(
                np.column_stack([points[order], np.ones_like(order)]),
                2**62 / len(batch),
            )
            totals = np.zeros(shape, terms.dtype)
            totals[clusters[order[starts]]] = np.add.reduceat(terms, starts)
            return totals

        vectors_df = df.select(grid.usable(vector_column).alias("vector"))
        sums, counts = np.hsplit(
            sum_over_batches(vectors_df, compute_sums_and_counts, shape, exact=True),
            [-1],
        )
        return Centroids(
            grid,
            np.where(counts > 0, sums // np.maximum(counts, 1), self.points).astype(
                np.int64
            ),
        )

    def describe(self, assigned_df: DataFrame) -> DataFrame:
        """Summarize the output of `assign` as one row per `cluster` with its `centroid`, `size` and `inertia`.

        Inertia is the sum of squared distances, or null if that overflows int64.
        """
        distance = coalesce(col("distance").cast("decimal(28, 0)"), lit(Decimal(2**63)))
        totals_df = assigned_df.groupBy("cluster").agg(
            count("*").alias("size"), F.sum(distance).alias("inertia")
        )
        centroids = pa.table(
            {
                "cluster": np.arange(len(self.points), dtype=np.int32),
                "centroid": matrix_to_list_array(self.points),
            }
        )
        summary_df = assigned_df.sparkSession.createDataFrame(centroids).join(
            totals_df, "cluster", "left"
        )
        return summary_df.withColumns(
            {name: zeroifnull(name).try_cast("long") for name in ("size", "inertia")}
        )

    @cached_property
    def _index(self) -> Callable[[], OrchardIndex]:
        return broadcast_loader(partial(OrchardIndex, self.points))


def fit_centroids(
    df: DataFrame,
    grid: QuantizationGrid,
    clusters: int = 16,
    passes: int = 3,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Centroids:
    """Fit k-means in up to `passes` iterations, initialized from the vectors with the lowest SHA-256 of 'SEED:ID'.

    Vectors that fail `QuantizationGrid.usable` are ignored, and duplicate rows are counted separately. Rows with a
    null id are included, but are used as initial centroids only if there are too few other rows. The number of
    centroids is capped at the number of valid vectors, so empty input produces none.
    """
    if not 0 < clusters <= min(MAX_CLUSTERS, MAX_CENTROID_VALUES // grid.dimensions):
        raise ValueError(
            f"There can be 1 to {MAX_CLUSTERS} centroids, with {MAX_CENTROID_VALUES} values in all"
        )
    id_hash = sha2(concat(lit(f"{seed}:"), col(id_column).cast("string")), 256)
    candidates_df = df.select(
        id_hash.alias("draw"), grid.usable(vector_column).alias("vector")
    ).where(all_not_null("vector"))
    initial_sample = (
        candidates_df.orderBy(asc_nulls_last("draw"), "vector")
        .limit(clusters)
        .toArrow()
    )

    centroids = Centroids(grid, grid.points(initial_sample["vector"]))
    for _ in range(passes if len(initial_sample) else 0):
        previous = centroids
        centroids = centroids.moved(df, vector_column)
        if np.array_equal(previous.points, centroids.points):
            break
    return centroids


def _find_nearest_centroids(
    load_index: Callable[[], OrchardIndex], points: np.ndarray
) -> NearestCentroids:
    """Find each point's nearest centroid, searching in blocks to keep the visited-centroid masks small."""
    blocks = [
        load_index().nearest(points[start : start + _SEARCH_ROWS])
        for start in range(0, len(points), _SEARCH_ROWS)
    ]
    return (
        NearestCentroids(*map(np.concatenate, zip(*blocks)))
        if blocks
        else NearestCentroids(*np.empty((3, 0), np.int64))
    )
